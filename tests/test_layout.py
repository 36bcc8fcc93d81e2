"""Clustering, z-ordering and compaction keep rows and meet their layout laws."""

import os

import pytest
import pyspark.sql.functions as F

from swaplake.operators import layout
from swaplake.schemas import SILVER
from swaplake.sources.tables import read_dataset


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_range_clustering_law(spark, sf001, scratch):
    events = read_dataset(spark, sf001, "market_events")
    layout.cluster_by_range(events, "eventType", 16).write.parquet(f"{scratch}/c")
    out = spark.read.parquet(f"{scratch}/c")
    assert same_rows(events, out)
    ranges = [
        (r.min_value, r.max_value, r.nulls, r.rows)
        for r in layout.file_ranges(out, "eventType").collect()
    ]
    with_nulls = [r for r in ranges if r[2] > 0]
    assert len(with_nulls) <= 1
    bounded = sorted((lo, hi) for lo, hi, _, _ in ranges if lo is not None)
    for (lo1, hi1), (lo2, hi2) in zip(bounded, bounded[1:]):
        assert hi1 <= lo2


def test_zorder_keeps_rows_and_narrows_lookups(spark, sf001, scratch):
    events = read_dataset(spark, sf001, "market_events")
    events.repartition(16).write.parquet(f"{scratch}/plain")
    layout.zorder_by(events, ["customer_id", "event_time"], 16).write.parquet(f"{scratch}/z")
    plain, z = spark.read.parquet(f"{scratch}/plain"), spark.read.parquet(f"{scratch}/z")
    assert same_rows(events, z)
    some = events.where(F.col("customer_id").isNotNull()).orderBy("event_id").first()
    for col, value in (("customer_id", some.customer_id), ("event_time", some.event_time)):
        assert layout.files_covering(z, col, value) < layout.files_covering(plain, col, value)


def test_lookup_opens_only_files_that_can_hold_the_value(spark, scratch):
    path, index = f"{scratch}/t", f"{scratch}/ranges"
    rows = spark.range(1000).select("id", (F.col("id") % 2).alias("part"))
    rows.repartitionByRange(5, "id").write.partitionBy("part").parquet(path)
    schema = "id long, part int"
    layout.index_values(spark.read.schema(schema).parquet(path), "id", index)
    holding = {r.file for r in spark.read.parquet(index).where("min_value <= 500 AND max_value >= 500").collect()}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet") and not any(f.endswith(name) and os.path.basename(folder) in f for f in holding):
                with open(f"{folder}/{name}", "r+b") as file:
                    times = os.stat(file.fileno())
                    file.write(b"made unreadable for the test")
                os.utime(f"{folder}/{name}", ns=(times.st_atime_ns, times.st_mtime_ns))
    table = spark.read.schema(schema).parquet(path)
    assert [tuple(r) for r in layout.rows_with_value(table, "id", 500, index).collect()] == [(500, 0)]
    # A file that came after the index is searched too.
    spark.createDataFrame([(500,), (3,)], "id long").coalesce(1).write.parquet(f"{path}/part=7")
    table = spark.read.schema(schema).parquet(path)
    found = layout.rows_with_value(table, "id", 500, index).collect()
    assert sorted(tuple(r) for r in found) == [(500, 0), (500, 7)]


def test_compaction_law(spark, sf001, scratch):
    ledger = read_dataset(spark, sf001, "swap_ledger")
    path = f"{scratch}/silver"
    ledger.repartition(40).write.partitionBy("txn_date").parquet(path)
    per_file = 50
    layout.compact_partitions(spark.read.schema(SILVER).parquet(path), path, "txn_date", per_file)
    out = spark.read.schema(SILVER).parquet(path).select(*SILVER.fieldNames())
    assert same_rows(ledger, out)
    files = out.groupBy("txn_date", F.col("_metadata.file_path").alias("f")).count()
    stats = files.groupBy("txn_date").agg(F.count("*").alias("files"), F.max("count").alias("biggest"),
                                          F.sum("count").alias("rows")).collect()
    for r in stats:
        assert r.biggest <= per_file
        assert r.files == -(-r.rows // per_file)


def test_zorder_on_a_string_and_a_number(spark, sf001, scratch):
    events = read_dataset(spark, sf001, "market_events")
    layout.zorder_by(events, ["network", "amount"], 8).write.parquet(f"{scratch}/zs")
    out = spark.read.parquet(f"{scratch}/zs")
    assert same_rows(events, out)
    assert layout.files_covering(out, "network", "arbor") < 8


def test_zorder_tells_values_with_a_common_beginning_apart(spark, scratch):
    name = F.when(F.col("id") % 50 == 0, None).otherwise(F.format_string("a long common beginning %05d", (F.col("id") * 7919) % 4000))
    rows = spark.range(4000).select("id", name.alias("name"))
    layout.zorder_by(rows, ["name", "id"], 16).write.parquet(f"{scratch}/z")
    out = spark.read.parquet(f"{scratch}/z")
    assert same_rows(rows, out)
    assert layout.files_covering(out, "name", "a long common beginning 02001") <= 8


def test_stopped_compaction_loses_no_row(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    rows = spark.range(100).select("id", F.format_string("d%d", F.col("id") % 3).alias("day"))
    rows.repartition(8).write.partitionBy("day").parquet(path)
    table = spark.read.schema("id long, day string").parquet(path)
    write = layout.write_groups

    def stop_midway(new, target, *options):
        if target == path:
            write(new.where("day = 'd0' AND id < 30"), target, *options)
            raise InterruptedError
        write(new, target, *options)

    monkeypatch.setattr(layout, "write_groups", stop_midway)
    with pytest.raises(InterruptedError):
        layout.compact_partitions(table, path, "day", 20)
    monkeypatch.undo()
    layout.compact_partitions(table, path, "day", 20)
    after = spark.read.schema("id long, day string").parquet(path)
    assert same_rows(after, rows)
    assert after.select("_metadata.file_path").distinct().count() == 6


def test_compaction_keeps_completion_markers(spark, scratch):
    path = f"{scratch}/marked"
    for day in ("d1", "d2"):
        spark.range(10).repartition(4).write.parquet(f"{path}/d={day}")
    os.remove(f"{path}/d=d2/_SUCCESS")
    layout.compact_partitions(spark.read.parquet(path), path, "d", 100)
    assert os.path.exists(f"{path}/d=d1/_SUCCESS")
    assert not os.path.exists(f"{path}/d=d2/_SUCCESS")

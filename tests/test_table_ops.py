"""Partition writes and keyed merges on a small table, by name and by path."""

import uuid

import pytest

from swaplake.operators import partitions
from swaplake.operators.checks import KeyViolation
from swaplake.operators.partitions import (
    PartitionMismatch,
    create_if_missing,
    empty_partitions,
    overwrite_partitions,
    replace_partition,
)
from swaplake.operators.upsert import change_feed, match_classes, merge, rows_after_merge
from swaplake.sources.tables import read_table

SCHEMA = "k bigint, v string, d string"
BASE = [(1, "a", "d1"), (2, "b", "d2"), (3, "c", "d2")]


@pytest.fixture(params=["name", "path"])
def table(request, spark, scratch):
    if request.param == "path":
        target = f"{scratch}/t"
    else:
        db = f"ops_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
        target = f"{db}.t"
    create_if_missing(spark.createDataFrame(BASE, SCHEMA), target, "d")
    return target


def rows(spark, target):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMA)
    return sorted(tuple(r) for r in read_table(spark, target, schema=schema).collect())


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_create_if_missing_is_a_no_op_when_present(spark, table):
    assert create_if_missing(frame(spark, [(9, "x", "d9")]), table, "d") is False
    assert rows(spark, table) == sorted(BASE)


def test_replace_partition(spark, table):
    replace_partition(frame(spark, [(9, "x", "d2")]), table, "d", "d2")
    assert rows(spark, table) == [(1, "a", "d1"), (9, "x", "d2")]


def test_replace_partition_with_nothing_empties_it(spark, table):
    replace_partition(frame(spark, []), table, "d", "d2")
    assert rows(spark, table) == [(1, "a", "d1")]


def test_replace_partition_rejects_rows_of_another_day(spark, table):
    with pytest.raises(PartitionMismatch):
        replace_partition(frame(spark, [(9, "x", "d1")]), table, "d", "d2")
    assert rows(spark, table) == sorted(BASE)


def test_overwrite_present_partitions_binds_by_name(spark, table):
    data = frame(spark, [(9, "x", "d2"), (8, "y", "d3")]).select("d", "v", "k")
    overwrite_partitions(data, table, "d")
    assert rows(spark, table) == [(1, "a", "d1"), (8, "y", "d3"), (9, "x", "d2")]


def test_overwrite_with_nothing_changes_nothing(spark, table):
    overwrite_partitions(frame(spark, []), table, "d")
    assert rows(spark, table) == sorted(BASE)


@pytest.mark.parametrize("times", [1, 2])
def test_merge_updates_and_inserts(spark, table, scratch, times):
    for _ in range(times):
        merge(frame(spark, [(2, "x", "d2"), (4, "y", "d3")]), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == [(1, "a", "d1"), (2, "x", "d2"), (3, "c", "d2"), (4, "y", "d3")]


def test_merge_moves_a_key_and_clears_its_old_partition(spark, table, scratch):
    result = merge(frame(spark, [(1, "x", "d2")]), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == [(1, "x", "d2"), (2, "b", "d2"), (3, "c", "d2")]
    assert set(result.touched) == {"d1", "d2"} and result.emptied == ("d1",)


def test_merge_with_nothing_changes_nothing(spark, table, scratch):
    merge(frame(spark, []), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == sorted(BASE)


@pytest.mark.parametrize("bad", [[(2, "x", "d2"), (2, "y", "d3")], [(None, "x", "d2")]])
def test_merge_rejects_null_or_repeated_keys(spark, table, scratch, bad):
    with pytest.raises(KeyViolation):
        merge(frame(spark, bad), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == sorted(BASE)


def test_merge_creates_a_missing_table(spark, scratch):
    target = f"{scratch}/new"
    result = merge(frame(spark, BASE), target, ["k"], "d", f"{scratch}/staging")
    assert result.created and rows(spark, target) == sorted(BASE)


def test_merge_agrees_with_a_dictionary_model(spark, scratch):
    import random

    rnd = random.Random(5)
    target = f"{scratch}/model"
    model = {}
    for step in range(4):
        keys = rnd.sample(range(30), 10)
        batch = [(k, f"v{step}", f"d{rnd.randrange(4)}") for k in keys]
        merge(frame(spark, batch), target, ["k"], "d", f"{scratch}/staging")
        model.update({k: (k, v, d) for k, v, d in batch})
        assert rows(spark, target) == sorted(model.values())


def test_match_classes(spark):
    target = frame(spark, BASE + [(None, "n", "d1")])
    source = frame(spark, [(2, "x", "d3"), (4, "y", "d3")])
    got = sorted(tuple(r) for r in match_classes(target, source, ["k"], "d").collect())
    assert got == [
        (1, "kept", "d1", None),
        (2, "updated", "d2", "d3"),
        (3, "kept", "d2", None),
        (4, "inserted", None, "d3"),
    ]


def test_merge_rewrite_scan_prunes_partitions(spark, scratch):
    from swaplake.operators.partitions import read_partitioned
    from swaplake.operators.upsert import rows_after_merge

    target = f"{scratch}/pruned"
    create_if_missing(frame(spark, BASE), target, "d")
    current = read_partitioned(spark, target, "d")
    plan = rows_after_merge(current, frame(spark, [(2, "x", "d2")]), ["k"], "d", ["d2"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in text and "d2" in text


def test_merge_leaves_untouched_partition_files_alone(spark, scratch):
    import os

    target = f"{scratch}/files"
    create_if_missing(frame(spark, BASE), target, "d")
    before = sorted(os.listdir(f"{target}/d=d1"))
    merge(frame(spark, [(2, "x", "d2"), (4, "y", "d3")]), target, ["k"], "d", f"{scratch}/staging")
    assert sorted(os.listdir(f"{target}/d=d1")) == before


def test_replace_partition_takes_a_typed_day(spark, scratch):
    import datetime as dt

    target = f"{scratch}/days"
    create_if_missing(spark.createDataFrame([(1, "a", "2025-03-05"), (2, "b", "2025-03-06")], SCHEMA), target, "d")
    replace_partition(spark.createDataFrame([(9, "x", "2025-03-05")], SCHEMA), target, "d", dt.date(2025, 3, 5))
    assert rows(spark, target) == [(2, "b", "2025-03-06"), (9, "x", "2025-03-05")]


def test_merge_keeps_moves_and_replaces_rows_of_the_null_partition(spark, table, scratch):
    overwrite_partitions(frame(spark, [(4, "d", None), (5, "e", None), (6, "f", None)]), table, "d")
    merge(frame(spark, [(4, "D", None), (5, "E", "d1"), (1, "A", None)]), table, ["k"], "d", f"{scratch}/staging")
    got = {r.k: (r.v, r.d) for r in read_table(spark, table).selectExpr("k", "v", "CAST(d AS STRING) AS d").collect()}
    assert got == {1: ("A", None), 2: ("b", "d2"), 3: ("c", "d2"), 4: ("D", None), 5: ("E", "d1"), 6: ("f", None)}
    merge(frame(spark, [(k, "z", "d3") for k in (1, 4, 6)]), table, ["k"], "d", f"{scratch}/staging")
    assert sorted(r.k for r in read_table(spark, table).where("d = 'd3'").collect()) == [1, 4, 6]
    assert read_table(spark, table).count() == 6


def test_a_stopped_merge_is_finished_by_the_next_one(spark, table, scratch, monkeypatch):
    write = partitions.write_partitions

    def stop_midway(new, target, column):
        write(new.where("k = 2"), target, column)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_partitions", stop_midway)
        with pytest.raises(RuntimeError):
            merge(frame(spark, [(2, "new", "d2"), (1, "moved", "d3")]), table, ["k"], "d", f"{scratch}/staging")
    merge(frame(spark, [(7, "z", "d4")]), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == [(1, "moved", "d3"), (2, "new", "d2"), (3, "c", "d2"), (7, "z", "d4")]
    replace_partition(frame(spark, [(8, "y", "d2")]), table, "d", "d2")
    assert rows(spark, table) == [(1, "moved", "d3"), (7, "z", "d4"), (8, "y", "d2")]


@pytest.mark.parametrize("later", [[(8, "y", "d2")], []])
def test_a_stopped_merge_does_not_undo_a_later_write(spark, table, scratch, monkeypatch, later):
    def stop(new, target, column):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_partitions", stop)
        with pytest.raises(RuntimeError):
            merge(frame(spark, [(2, "new", "d2"), (1, "moved", "d3")]), table, ["k"], "d", f"{scratch}/staging")
    if later:
        overwrite_partitions(frame(spark, later), table, "d")
    else:
        empty_partitions(spark, table, "d", ["d2"])
    merge(frame(spark, [(7, "z", "d4")]), table, ["k"], "d", f"{scratch}/staging")
    assert rows(spark, table) == [(1, "moved", "d3"), (7, "z", "d4"), *later]


def test_a_stopped_replacement_is_finished_by_the_next_write(spark, table, monkeypatch):
    write = partitions.write_partition

    def stop_midway(new, target, column, value):
        write(new.limit(0), target, column, value)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_partition", stop_midway)
        with pytest.raises(RuntimeError):
            replace_partition(frame(spark, [(8, "y", "d2"), (9, "x", "d2")]), table, "d", "d2")
    replace_partition(frame(spark, [(4, "e", "d1")]), table, "d", "d1")
    assert rows(spark, table) == [(4, "e", "d1"), (8, "y", "d2"), (9, "x", "d2")]


def test_target_rows_outside_the_scope_of_a_merge_stay(spark, table, scratch):
    source = frame(spark, [(1, "new", "d1"), (2, "new", "d2")])
    merge(source, table, ["k"], "d", f"{scratch}/staging", scope="d = 'd2'")
    assert rows(spark, table) == [(1, "a", "d1"), (1, "new", "d1"), (2, "new", "d2"), (3, "c", "d2")]


def _killed(target):
    """What the loss of the process leaves of a first write: folders, and no file that readers see."""
    import os

    os.makedirs(f"{target}/_temporary/0/task_0/d=d1")
    open(f"{target}/_temporary/0/task_0/d=d1/part-0.parquet", "wb").close()
    os.makedirs(f"{target}/d=d1/_temporary/0")


def test_leftovers_of_a_killed_first_write_are_no_table(spark, scratch):
    for name, write in {
        "merged": lambda t: merge(frame(spark, BASE), t, ["k"], "d", f"{scratch}/staging"),
        "created": lambda t: create_if_missing(frame(spark, BASE), t, "d"),
        "overwritten": lambda t: overwrite_partitions(frame(spark, BASE), t, "d"),
    }.items():
        target = f"{scratch}/{name}"
        _killed(target)
        write(target)
        assert rows(spark, target) == sorted(BASE)
    _killed(f"{scratch}/replaced")
    replace_partition(frame(spark, BASE[:1]), f"{scratch}/replaced", "d", "d1")
    assert rows(spark, f"{scratch}/replaced") == BASE[:1]


def test_a_stopped_first_write_is_finished_by_the_next_one(spark, scratch, monkeypatch):
    write = partitions.write_partitions

    def stop_midway(new, target, column):
        write(new.where("k = 2"), target, column)
        raise RuntimeError("stopped")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS first_writes LOCATION '{scratch}/first_writes'")
    for target in (f"{scratch}/first", "first_writes.first"):
        with monkeypatch.context() as patch:
            patch.setattr(partitions, "write_partitions", stop_midway)
            with pytest.raises(RuntimeError):
                merge(frame(spark, BASE), target, ["k"], "d", f"{scratch}/staging")
        merge(frame(spark, [(2, "new", "d3")]), target, ["k"], "d", f"{scratch}/staging")
        assert rows(spark, target) == [(1, "a", "d1"), (2, "new", "d3"), (3, "c", "d2")]


def test_merge_keys_are_not_sent_to_every_executor(spark):
    current, source = frame(spark, BASE), frame(spark, [(2, "new", "d1")])
    merged = rows_after_merge(current, source, ["k"], "d", ["d1", "d2"])
    feed = change_feed(current, source, ["k"], ["v", "d"], "d")
    for result in (merged, feed):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [(1, "a", "d1"), (2, "new", "d1"), (3, "c", "d2")]

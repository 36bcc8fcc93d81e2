"""File layout: clustering, z-ordering and compaction of Parquet tables.

None of these change rows; they change which file a row sits in, so that
Parquet min/max statistics let point lookups skip files.

* `cluster_by_range`: a range shuffle on one column, then a sort inside each
  task.  Range bounds are sampled, and equal values always go to the same
  task, so file ranges overlap at most at a shared boundary and NULLs sit in
  one file.
* `zorder_by`: maps each column to a quantile bucket, interleaves the bucket
  bits into one Z-value and range-clusters on that, so lookups on either
  column touch few files.
* `index_values`, `rows_with_value`: a stored table of each file's value range
  chooses the files of a lookup before any of them is opened.
* `compact_partitions`: rewrites each partition into the least number of
  files of at most ``rows_per_file`` rows, with balanced tasks.

A named table is rewritten into a new location and switched over with one
``ALTER TABLE ... SET LOCATION``, so readers see the old or the new files.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaplake.operators.partitions import finish_swaps, noted_swap
from swaplake.session import ensure_checkpoint_dir
from swaplake.sources.fs import delete_own, has_marker, list_dirs, put_marker
from swaplake.sources.scratch import scratch_folder


def cluster_by_range(df: DataFrame, column: str, files: int) -> DataFrame:
    """Rows range-partitioned on ``column`` into ``files`` tasks and sorted within each.

    The range key is ``column`` plus a hash of the whole row, so a value
    holding a large share of the rows is split over neighbouring tasks
    (their files then share that boundary value) instead of landing in one.
    NULLs get a task of their own, so they sit together in one file.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tiebreak")
    nulls = df.where(F.col(column).isNull()).repartition(1)
    values = (
        df.where(F.col(column).isNotNull())
        .select("*", tiebreak)
        .repartitionByRange(max(files - 1, 1), column, "_tiebreak")
        .sortWithinPartitions(column, "_tiebreak")
        .drop("_tiebreak")
    )
    return nulls.union(values)


#: Shares into which text values are cut before they are bucketed.
TEXT_SHARES = 256


def _text_place(df: DataFrame, column: str):
    """The number of the share, of about equally many rows, that a text value falls into.

    Whole values are compared, so a long common beginning does no harm.  Only
    the first value of each share comes to the driver.
    """
    shares = df.where(F.col(column).isNotNull()).select(column).repartitionByRange(TEXT_SHARES, column)
    firsts = shares.groupBy(F.spark_partition_id()).agg(F.min(column).alias("first")).collect()
    bounds = sorted(r["first"] for r in firsts)

    def place(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else float(bisect_right(bounds, v)) for v in values.to_pylist()], pa.float64())

    return F.arrow_udf(place, "double")(F.col(column))


def _sortable(df: DataFrame, column: str):
    """A numeric key with the column's order, for quantile bucketing."""
    t = df.schema[column].dataType.typeName()
    c = F.col(column)
    if t in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if t == "date":
        return F.unix_date(c).cast("double")
    if t in ("string", "binary"):
        return _text_place(df, column)
    return c.cast("double")


def zorder_by(df: DataFrame, columns: Sequence[str], files: int, bits: int = 10) -> DataFrame:
    """Rows clustered on the Z-order (bit interleaving) of the columns' quantile buckets.

    Each column's bucket comes from approximate quantiles (one distributed
    pass, up to ``2**bits`` buckets, spread over the full bit range); NULLs
    get bucket 0.  The Z-value is built
    with shifts and bitwise ORs and then range-clustered like one column.
    """
    buckets = 2**bits
    staged = df.select("*", *[_sortable(df, c).alias(f"_z{i}") for i, c in enumerate(columns)])
    top = buckets - 1
    for i in range(len(columns)):
        disc = QuantileDiscretizer(
            numBuckets=buckets, inputCol=f"_z{i}", outputCol=f"_b{i}", handleInvalid="keep", relativeError=1e-4
        )
        model = disc.fit(staged)
        found = max(len(model.getSplits()) - 1, 1)
        staged = model.transform(staged)
        # Spread the buckets found (few, for a column with few values) over the
        # whole bit range, so every column weighs equally in the interleaving.
        staged = staged.withColumn(
            f"_b{i}",
            F.when(F.col(f"_z{i}").isNull(), F.lit(0).cast("long")).otherwise(
                F.floor((F.col(f"_b{i}") + 1) * top / found).cast("long")
            ),
        )
    n = len(columns)
    z = F.lit(0).cast("long")
    for bit in range(bits + 1):
        for i in range(n):
            b = F.shiftright(F.col(f"_b{i}"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * n + (n - 1 - i)))
    zed = staged.withColumn("_zorder", z)
    out = zed.repartitionByRange(files, "_zorder").sortWithinPartitions("_zorder")
    return out.drop("_zorder", *[f"_z{i}" for i in range(n)], *[f"_b{i}" for i in range(n)])


def exact_file_groups(df: DataFrame, partition_column: str, rows_per_file: int) -> DataFrame:
    """Tag every row with a file group: full groups of ``rows_per_file`` rows, then one remainder.

    Row positions within a partition are computed without sorting a whole
    partition in one task: rows are numbered inside each (partition value,
    input split) pair, and each pair's offset comes from a running sum over
    the small table of per-pair counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_split", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    # Both ids depend on how the input is split, so pin them before reusing the rows.
    tagged = tagged.checkpoint()
    local = Window.partitionBy(partition_column, "_split").orderBy("_mono")
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    counts = tagged.groupBy(partition_column, "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(partition_column).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        partition_column, "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    ).checkpoint()
    grouped = numbered.join(offsets, [partition_column, "_split"]).withColumn(
        "_group", F.floor((F.col("_offset") + F.col("_local")) / rows_per_file)
    )
    return grouped.drop("_split", "_mono", "_local", "_offset")


def compact_partitions(df: DataFrame, path: str, partition_column: str, rows_per_file: int) -> None:
    """Rewrite a partitioned dataset in place with the least files of at most ``rows_per_file`` rows.

    Each file group holds exactly ``rows_per_file`` rows except one remainder
    per partition.  Groups are hash-spread over tasks; a task holding several
    groups of one partition writes them as one stream that
    ``maxRecordsPerFile`` cuts at group size, so the file count per partition
    is still the number of groups.

    ``df`` is the dataset at ``path``, which is read again once earlier writes
    that were stopped are finished.  The new files are first written to the
    shared folder; if the replacement is stopped, the next write to the table,
    or the next compaction, completes it from there.
    Partitions that had Spark's completion marker get it again at the end.
    """
    spark = df.sparkSession
    finish_swaps(spark, path)
    df = spark.read.schema(df.schema).parquet(path)
    folders = [f"{path.rstrip('/')}/{name}" for name in list_dirs(spark, path)]
    complete = [folder for folder in folders if has_marker(spark, folder)]
    staged = scratch_folder(spark, "compacted")
    write_groups(exact_file_groups(df, partition_column, rows_per_file), staged, partition_column, rows_per_file)
    kept = spark.read.schema(df.schema).parquet(staged)
    with noted_swap(spark, staged, kept.schema, path, partition_column, []):
        write_groups(kept.withColumn("_group", F.col("_metadata.file_name")), path, partition_column, rows_per_file)
    for folder in complete:
        put_marker(spark, folder)
    delete_own(spark, staged)


def write_groups(rows: DataFrame, path: str, partition_column: str, rows_per_file: int) -> None:
    """Replace the partitions present in ``rows``, with one file for each full ``_group``."""
    (
        rows.repartition(partition_column, "_group")
        .sortWithinPartitions(partition_column, "_group")
        .drop("_group")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(partition_column)
        .parquet(path)
    )


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame, new_location: str) -> None:
    """Write ``rows`` to ``new_location`` and switch ``table`` to it in one catalog step."""
    rows.write.parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


FILE_STATS_COLUMNS = ("file", "rows", "min_value", "max_value", "nulls")


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file: rows, least and greatest ``column`` value and NULL count."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
        F.count_if(F.col(column).isNull()).alias("nulls"),
    )


def index_values(df: DataFrame, column: str, path: str) -> None:
    """Store the range of ``column`` in each data file of ``df`` in the new table ``path``.

    Build it after the table is rewritten, while nothing writes to the table.
    """
    changed = F.unix_millis("_metadata.file_modification_time")
    times = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(changed).alias("changed"))
    file_ranges(df, column).join(times, "file").write.parquet(path)


def rows_with_value(df: DataFrame, column: str, value, index: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``value``, from the files that can hold it by ``index``.

    Spark tests a file's path and time while it plans the scan, so other files
    are never opened, not even for their footers.  Files newer than all those
    in the index are read too, so rows added since are found.  Only the paths of
    files that can hold the value reach the driver, which lists the files anyway.
    """
    ranges = df.sparkSession.read.parquet(index)
    newest = ranges.agg(F.coalesce(F.max("changed"), F.lit(0))).first()[0]
    holding = ranges.where(F.lit(value).between(F.col("min_value"), F.col("max_value"))).select("file")
    readable = F.col("_metadata.file_path").isin([r.file for r in holding.toLocalIterator()]) | (
        F.unix_millis("_metadata.file_modification_time") > newest
    )
    return df.where(readable & (F.col(column) == F.lit(value)))


def files_covering(df: DataFrame, column: str, value) -> int:
    """Number of data files whose [min, max] range of ``column`` includes ``value``."""
    stats = file_ranges(df, column)
    return stats.where((F.col("min_value") <= F.lit(value)) & (F.col("max_value") >= F.lit(value))).count()

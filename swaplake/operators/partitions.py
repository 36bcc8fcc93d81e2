"""Partition-level writes on Parquet tables addressed by name or by path.

Plain Parquet has no transaction log, so these operations give the rows a
table format would give, not its isolation: they assume a single writer, and
a reader can observe a partition while it is being replaced.  Each operation
validates its input before the first file is written.

A replacement can be stopped while the old files are already gone and the new
ones not yet all there.  So the new rows are staged first, and a note in the
table's ``_swaps`` folder, which readers skip, says where they are until they
are in place.  The next write to the table finishes what a note describes.
The first write of a table goes the same way.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swaplake.sources.fs import delete_own, has_data_files, has_marker, list_dirs, put_marker
from swaplake.sources.scratch import scratch_folder
from swaplake.sources.tables import is_path

#: Folder name that Spark gives the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionMismatch(ValueError):
    """Input rows fall outside the partition being replaced."""


def partition_last(df: DataFrame, column: str) -> DataFrame:
    """Move ``column`` to the end, keeping the order of the rest."""
    return df.select(*[c for c in df.columns if c != column], column)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def table_exists(spark: SparkSession, target: str) -> bool:
    """True when the named table exists, or the path holds data files: what a stopped write leaves is no table."""
    if not is_path(target):
        return spark.catalog.tableExists(target)
    return has_data_files(spark, target)


def table_columns(spark: SparkSession, target: str) -> list[str]:
    if is_path(target):
        return spark.read.parquet(target).columns
    return spark.table(target).columns


def read_partitioned(spark: SparkSession, target: str, partition_column: str) -> DataFrame:
    """Read a table by name or path with its partition column as text.

    Without a schema, Spark infers a day-like partition directory value as a
    DATE; the tables here keep partition values as they were written.
    """
    if not is_path(target):
        return spark.table(target)
    inferred = spark.read.parquet(target).schema
    fixed = StructType(
        [
            StructField(f.name, StringType(), True) if f.name == partition_column else f
            for f in inferred.fields
        ]
    )
    return spark.read.schema(fixed).parquet(target)


def create_if_missing(df: DataFrame, target: str, partition_column: str) -> bool:
    """Create a partitioned table from ``df`` when none exists.  Returns True if created.

    A Parquet table stores its partition column last; the input is written
    in that order.  The rows are staged first, so a stopped creation is finished
    by the next write to the table.
    """
    spark = df.sparkSession
    finish_swaps(spark, target)
    if table_exists(spark, target):
        return False
    rows = partition_last(df, partition_column)
    staged = scratch_folder(spark, "table")
    rows.write.partitionBy(partition_column).parquet(staged)
    if not is_path(target):
        columns = rows._jdf.schema().toDDL()
        spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet PARTITIONED BY (`{partition_column}`)")
    kept = spark.read.schema(rows.schema).parquet(staged)
    with noted_swap(spark, staged, rows.schema, target, partition_column, []):
        write_partitions(kept, target, partition_column)
    delete_own(spark, staged)
    return True


def partition_text(value) -> str | None:
    """A partition value as it appears in the directory name: dates in ISO form, NULL as None."""
    if value is None:
        return None
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def _literal(value) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_path(root: str, column: str, value) -> str:
    return f"{root.rstrip('/')}/{column}={NULL_PARTITION if value is None else value}"


def check_partition(df: DataFrame, column: str, value) -> int:
    """Count the rows and fail unless every one has ``column`` equal to ``value``."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col(column).eqNullSafe(F.lit(value))).alias("outside"),
    ).first()
    if stats["outside"]:
        raise PartitionMismatch(
            f"{stats['outside']} input rows have {column} other than {value!r}; nothing was written"
        )
    return stats["n"]


def replace_partition(df: DataFrame, target: str, column: str, value, *, verify: bool = True) -> int | None:
    """Replace exactly the partition ``column = value`` with ``df``; keep all others.

    Every input row must lie in the partition (checked before writing; a
    violation raises `PartitionMismatch` and changes nothing).  An empty
    input empties the partition.  Only that partition's files are rewritten.
    For a path target the partition directory is written directly and ends
    with Spark's ``_SUCCESS`` marker, so an interrupted replacement can be
    recognised from the table itself.  Returns the number of rows written.

    ``verify=False`` skips the check (and the extra pass over the input it
    costs) when the caller's read already fixes every row's partition value;
    the row count is then not known here and None is returned.

    The new rows are computed and staged in the shared folder before the old
    partition is touched, so an input that fails to read leaves it as it was.
    """
    spark = df.sparkSession
    value = partition_text(value)
    rows = check_partition(df, column, value) if verify else None
    finish_swaps(spark, target)
    existed = table_exists(spark, target)
    if not existed and not is_path(target):
        create_if_missing(df, target, column)
        return rows
    schema = read_partitioned(spark, target, column).schema if existed else df.schema
    staged = scratch_folder(spark, "partition")
    part = partition_path(staged, column, value)
    df.select(*[c for c in schema.fieldNames() if c != column]).write.parquet(part)
    with noted_swap(spark, staged, schema, target, column, [value]):
        write_partition(spark.read.parquet(part), target, column, value)
    delete_own(spark, staged)
    return rows


def write_partition(rows: DataFrame, target: str, column: str, value) -> None:
    """Overwrite one partition with ``rows``, which lack the partition column."""
    if is_path(target):
        rows.write.mode("overwrite").parquet(partition_path(target, column, value))
        return
    view = f"partition_rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {target} PARTITION ({column} = {_literal(value)}) SELECT * FROM {view}"
        )
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def _swaps_folder(spark: SparkSession, target: str) -> str:
    if not is_path(target):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {target}")
        target = details.where("col_name = 'Location'").first()["data_type"]
    return f"{target.rstrip('/')}/_swaps"


@contextlib.contextmanager
def noted_swap(
    spark: SparkSession, staged: str, schema: StructType, target: str, column: str, values: Sequence
) -> Iterator[None]:
    """Keep a note beside the table while partitions ``values`` are replaced by those of the dataset ``staged``.

    The note stays when the block fails; then ``staged`` must stay too.
    """
    note = f"{_swaps_folder(spark, target)}/{uuid.uuid4().hex}"
    texts = F.array(*[F.lit(partition_text(v)) for v in values]).cast("array<string>")
    spark.range(1).coalesce(1).select(
        F.lit(staged).alias("staged"),
        F.lit(column).alias("column"),
        texts.alias("values"),
        F.lit(json.dumps(schema.jsonValue())).alias("schema"),
    ).write.parquet(note)
    yield
    delete_own(spark, note)


def finish_swaps(spark: SparkSession, target: str) -> None:
    """Complete replacements of partitions of ``target`` that were stopped midway.

    A note without Spark's ``_SUCCESS`` was itself stopped, before any
    partition was touched.  Finished notes are marked and left in place.
    """
    if not is_path(target) and not spark.catalog.tableExists(target):
        return
    folder = _swaps_folder(spark, target)
    for name in list_dirs(spark, folder):
        note = f"{folder}/{name}"
        if has_marker(spark, note) and not has_marker(spark, note, "_FINISHED"):
            swap = spark.read.parquet(note).first()
            rows = spark.read.schema(StructType.fromJson(json.loads(swap["schema"]))).parquet(swap["staged"])
            swap_partitions(rows, target, swap["column"], swap["values"])
            put_marker(spark, note, "_FINISHED")


def swap_partitions(rows: DataFrame, target: str, column: str, values: Sequence) -> tuple:
    """Make partitions ``values`` hold exactly ``rows``, in the table's column order; return those left empty."""
    write_partitions(rows, target, column)
    present = {partition_text(r[0]) for r in rows.select(column).distinct().collect()}
    emptied = tuple(v for v in values if partition_text(v) not in present)
    schema = rows.drop(column).schema
    for value in emptied:
        write_partition(rows.sparkSession.createDataFrame([], schema), target, column, value)
    return emptied


def overwrite_partitions(df: DataFrame, target: str, column: str) -> None:
    """Replace every partition present in ``df`` and keep partitions it does not mention.

    Columns bind by name (the partition column goes last).  An empty input
    leaves the table unchanged; a new partition value is created.  The write
    uses Spark's dynamic partition overwrite, which stages new files and
    swaps each touched partition at commit.
    """
    spark = df.sparkSession
    if create_if_missing(df, target, column):
        return
    write_partitions(df.select(*table_columns(spark, target)), target, column)


def write_partitions(rows: DataFrame, target: str, column: str) -> None:
    """Dynamic overwrite of the partitions present in ``rows``, whose columns are in the table's order."""
    if is_path(target):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(target)
        )
        return
    with session_conf(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(target, overwrite=True)


def empty_partitions(spark: SparkSession, target: str, column: str, values: Sequence) -> None:
    """Leave the named partitions with no rows."""
    if not values:
        return
    finish_swaps(spark, target)
    schema = (spark.read.parquet(target) if is_path(target) else spark.table(target)).drop(column).schema
    for value in values:
        write_partition(spark.createDataFrame([], schema), target, column, value)

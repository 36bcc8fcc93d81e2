"""Delete customers from every stored table, without leaving their rows in replaced files.

Only partitions that hold rows of the customers are written again, from staged
rows that no longer contain them, so a stopped run leaves no copy elsewhere and
is finished by the next write.  Change feeds keep the keys they list, without
the customers' replaced rows: restoring an earlier state then gives it as if the
customers had never been there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.operators.partitions import finish_swaps, noted_swap, partition_path, read_partitioned, swap_partitions, table_exists
from swaplake.sources.fs import delete_own, has_marker, put_marker
from swaplake.sources.scratch import scratch_folder
from swaplake.sources.tables import is_path

REPORT = "table_name string, rows_removed long, rows_kept long"


def rewrite_where(
    spark: SparkSession, target: str, column: str, hit: Column, change: Callable[[DataFrame], DataFrame]
) -> tuple[int, int]:
    """Write the partitions that have rows with ``hit`` again after ``change``; return the numbers of rows with and without it.

    Completion markers of partitions stay.  Partition values alone come to the driver.
    """
    finish_swaps(spark, target)
    if not table_exists(spark, target):
        return 0, 0
    current = read_partitioned(spark, target, column)
    hit = F.coalesce(hit, F.lit(False))
    counts = current.groupBy(column).agg(F.count_if(hit).alias("hits"), F.count("*").alias("n")).collect()
    values = [r[column] for r in counts if r["hits"]]
    if values:
        marked = [v for v in values if is_path(target) and has_marker(spark, partition_path(target, column, v))]
        among = F.col(column).isin([v for v in values if v is not None])
        if None in values:
            among = among | F.col(column).isNull()
        staged = scratch_folder(spark, "erased")
        change(current.where(among)).select(*current.columns).write.partitionBy(column).parquet(staged)
        rows = spark.read.schema(current.schema).parquet(staged).select(*current.columns)
        with noted_swap(spark, staged, current.schema, target, column, values):
            swap_partitions(rows, target, column, values)
        for value in marked:
            put_marker(spark, partition_path(target, column, value))
        delete_own(spark, staged)
    hits = sum(r["hits"] for r in counts)
    return hits, sum(r["n"] for r in counts) - hits


def erase_customers(
    spark: SparkSession,
    customers: Sequence[int],
    tables: Mapping[str, tuple[str, str]],
    *,
    quarantine: str | None = None,
    changes: str | None = None,
) -> DataFrame:
    """Delete all rows of ``customers`` and report, per table, how many went and stayed.

    ``tables`` gives each reported table's name or path and its partition
    column.  ``quarantine`` and the feeds in ``changes`` are cleared too.  A
    NULL customer belongs to nobody.  A second run removes nothing.
    """
    theirs = F.col("customer_id").isin(list(customers))
    others = lambda rows: rows.where(~F.coalesce(theirs, F.lit(False)))
    report = [(name, *rewrite_where(spark, target, column, theirs, others)) for name, (target, column) in tables.items()]
    if quarantine:
        rewrite_where(spark, quarantine, "txn_date", theirs, others)
    if changes:
        own = lambda row: F.coalesce(row["customer_id"].isin(list(customers)), F.lit(False))
        without = lambda rows: rows.withColumn("replaced", F.filter("replaced", lambda row: ~own(row)))
        rewrite_where(spark, changes, "run", F.exists("replaced", own), without)
    return spark.createDataFrame(report, REPORT)

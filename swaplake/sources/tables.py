"""Stored tables addressed by catalog name or by directory path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_path(target: str) -> bool:
    """A target with a '/' or a URI scheme is a directory; anything else is a table name."""
    return "/" in target or ":" in target


def read_dataset(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet dataset ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(
    spark: SparkSession,
    target: str,
    days: Iterable[str] | None = None,
    *,
    schema: StructType | None = None,
    partition_column: str = "txn_date",
) -> DataFrame:
    """Scan a partitioned table by name or path, optionally only some partitions.

    A path is read with ``schema`` when given, so a day-like partition value
    stays text instead of being inferred as a date, and columns come back in
    the declared order.  ``days`` becomes an ``IN`` filter on the bare
    partition column, which Spark turns into partition pruning: other days'
    files are never listed for reading.
    """
    if is_path(target):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(target)
        if schema is not None:
            df = df.select(*schema.fieldNames())
    else:
        df = spark.table(target)
        if schema is not None:
            df = df.select(*schema.fieldNames())
    if days is not None:
        df = df.where(F.col(partition_column).isin([str(d) for d in days]))
    return df

"""Schema gates, key discovery and sized writes over the swap tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.operators.checks import (
    KEY_REPORT,
    ROW_COUNT_REPORT,
    checked_sized_write,
    discover_key,
    schema_report,
    sized_write,
)
from swaplake.schemas import SILVER
from swaplake.session import work_folder
from swaplake.sources.tables import read_dataset

SWAP_TABLES = ("swap_landing", "swap_ledger", "market_events", "ingest_requests")


def silver_schema_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-by-column comparison of swap_ledger and market_events with the silver schema."""
    reports = []
    for name in ("swap_ledger", "market_events"):
        df = read_dataset(spark, tables_dir, name)
        reports.append(
            schema_report(spark, df, SILVER).select(F.lit(name).alias("table_name"), "*")
        )
    return reports[0].unionByName(reports[1])


def primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest NULL-free unique column set of each swap table (NULL when none)."""
    rows = []
    for name in SWAP_TABLES:
        rows.append((name, discover_key(read_dataset(spark, tables_dir, name))))
    return spark.createDataFrame(rows, KEY_REPORT)


def tiered_rewrites(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite each swap table with a file count chosen from its row count.

    The swap ledger keeps its ``txn_date`` partitioning, with at most that
    many files per partition.
    """
    out = out_dir or work_folder(spark, "tiered")
    rows = []
    for name in SWAP_TABLES:
        df = read_dataset(spark, tables_dir, name)
        part = "txn_date" if name == "swap_ledger" else None
        files = sized_write(df, f"{out}/{name}", partition_column=part)
        rows.append((name, spark.read.parquet(f"{out}/{name}").count(), files))
    return spark.createDataFrame(rows, ROW_COUNT_REPORT)


def validated_ledger_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write swap_ledger only if it matches the silver schema, sized by its row count; read it back."""
    target = f"{out_dir or work_folder(spark, 'validated')}/silver"
    ledger = read_dataset(spark, tables_dir, "swap_ledger")
    checked_sized_write(ledger, target, SILVER, partition_column="txn_date")
    return spark.read.schema(SILVER).parquet(target).select(*SILVER.fieldNames())


SHARED_TABLES = ("orders", "lineitem", "events")


def shared_table_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys discovered on the shared order, line-item and event tables."""
    rows = [(name, discover_key(read_dataset(spark, tables_dir, name))) for name in SHARED_TABLES]
    return spark.createDataFrame(rows, KEY_REPORT)

"""Per-record jobs: path lineage, payload fields and the silver row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.functions import execution as X
from swaplake.functions.lineage import path_day, path_network
from swaplake.operators.flatten import select_rename, swap_amounts, to_silver
from swaplake.operators.lineage import (
    load_stamp,
    with_explicit_lineage,
    with_ingestion_date,
)
from swaplake.operators.partitions import partition_last
from swaplake.plans import inputs
from swaplake.schemas import SILVER_COLUMNS


def _m():
    return F.col("market_execution_json")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.landing(spark, tables_dir)


def landed_file_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network of each distinct landed file path."""
    files = _raw(spark, tables_dir).select("file_path").distinct()
    return files.select("file_path", path_network("file_path").alias("network"))


def landed_file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder day of each distinct landed file path."""
    files = _raw(spark, tables_dir).select("file_path").distinct()
    return files.select("file_path", path_day("file_path").alias("txn_date"))


def explicit_lineage_stamp(spark: SparkSession, tables_dir: str, date_part: str = "2025-03-14") -> DataFrame:
    """Every landing row stamped with a caller-given date and path segment 4 as file name."""
    df = _raw(spark, tables_dir).select("file_path", "id")
    return with_explicit_lineage(df, dt.date.fromisoformat(date_part)).select(
        "file_path", "id", "input_file_name", "date_part"
    )


def _per_record(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return _raw(spark, tables_dir).select("file_path", "id", *cols)


def record_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and destination amounts of every landed record, as landed."""
    return swap_amounts(_raw(spark, tables_dir), "file_path", "id")


def record_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every landed record as an exact UTC instant."""
    return _per_record(spark, tables_dir, X.transaction_time(F.col("date")).alias("transaction_time"))


def record_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution plan of every landed record: 'pool' or 'order_book'."""
    return _per_record(spark, tables_dir, X.execution_plan(_m()).alias("execution_plan"))


def record_first_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-hop pool of each split swap of every landed record."""
    return _per_record(spark, tables_dir, X.first_hop_pools(_m()).alias("pool_id"))


def record_first_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First filled order of each hybrid split result of every landed record."""
    return _per_record(spark, tables_dir, X.first_order_fills(_m()).alias("order_book_id"))


def record_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and whole-number amount of the first protocol fee of every landed record."""
    return _per_record(
        spark,
        tables_dir,
        X.protocol_fee_token(_m()).alias("protocol_fee_token"),
        X.protocol_fee_amount(_m()).alias("protocol_fee_amount"),
    )


def record_swap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split swaps or split results of every landed record."""
    return _per_record(spark, tables_dir, X.swap_count(_m()).alias("swap_count"))


def _bronze_rows(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Landing rows with the bronze lineage columns, derived from the recorded file paths."""
    return _raw(spark, tables_dir).withColumn("load_timestamp", load_stamp(at))


def bronze_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze columns the silver step needs, ``id`` renamed to ``transaction_id``."""
    return select_rename(_bronze_rows(spark, tables_dir)).drop(X.PAYLOAD)


def flattened_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver row per landed record (no dedup), twelve columns in table order."""
    return to_silver(_bronze_rows(spark, tables_dir)).select(*SILVER_COLUMNS)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each (network, transaction_id), silver columns except load_timestamp."""
    return inputs.latest(spark, tables_dir)


def ledger_with_ingestion_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row stamped with the run's start time."""
    return with_ingestion_date(inputs.ledger(spark, tables_dir))


def ledger_network_last(spark: SparkSession, tables_dir: str, column: str = "network") -> DataFrame:
    """Ledger rows with ``column`` moved to the end."""
    return partition_last(inputs.ledger(spark, tables_dir), column)


def event_type_values(spark: SparkSession, tables_dir: str, column: str = "eventType") -> DataFrame:
    """Distinct values of one market-events column, NULL included."""
    from swaplake.operators.checks import distinct_values

    return distinct_values(inputs.market_events(spark, tables_dir), column)


# Reference SQL (DuckDB) for the per-record jobs.
LANDED_FILE_NETWORKS_SQL = r"""
SELECT DISTINCT file_path, regexp_extract(file_path, 'unstructured_data/(.*?)/txn_date', 1) AS network
FROM swap_landing
"""

LANDED_FILE_DAYS_SQL = r"""
SELECT DISTINCT file_path, regexp_extract(file_path, 'txn_date=([0-9-]*)', 1) AS txn_date
FROM swap_landing
"""

EXPLICIT_LINEAGE_SQL = """
SELECT file_path, id, string_split(file_path, '/')[5] AS input_file_name, DATE '2025-03-14' AS date_part
FROM swap_landing
"""

RECORD_AMOUNTS_SQL = """
SELECT file_path, id, market_execution_json.source_amount AS source_amount,
       market_execution_json.destination_amount AS destination_amount
FROM swap_landing
"""

RECORD_TIMES_SQL = inputs.LANDING_VIEWS_SQL + "SELECT file_path, transaction_id AS id, transaction_time FROM flat"
RECORD_PLANS_SQL = inputs.LANDING_VIEWS_SQL + "SELECT file_path, transaction_id AS id, execution_plan FROM flat"
RECORD_FIRST_HOPS_SQL = inputs.LANDING_VIEWS_SQL + "SELECT file_path, transaction_id AS id, pool_id FROM flat"
RECORD_FIRST_FILLS_SQL = inputs.LANDING_VIEWS_SQL + "SELECT file_path, transaction_id AS id, order_book_id FROM flat"
RECORD_FEES_SQL = inputs.LANDING_VIEWS_SQL + (
    "SELECT file_path, transaction_id AS id, protocol_fee_token, protocol_fee_amount FROM flat"
)
RECORD_SWAP_COUNTS_SQL = inputs.LANDING_VIEWS_SQL + "SELECT file_path, transaction_id AS id, swap_count FROM flat"
LATEST_TRANSACTIONS_SQL = inputs.LATEST_TRANSACTIONS_SQL

LEDGER_NETWORK_LAST_SQL = """
SELECT transaction_id, customer_id, transaction_time, execution_plan, pool_id, order_book_id,
       protocol_fee_token, protocol_fee_amount, swap_count, txn_date, load_timestamp, network
FROM swap_ledger
"""

EVENT_TYPE_VALUES_SQL = "SELECT DISTINCT eventType AS value FROM market_events"

"""The input tables of the swap jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from swaplake.operators.dedup import latest_records, latest_silver
from swaplake.operators.lineage import landing_records
from swaplake.sources.tables import read_dataset


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records, one row per JSON record, with network and folder day from the path."""
    return landing_records(read_dataset(spark, tables_dir, "swap_landing"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver transaction table as it stands before a run."""
    return read_dataset(spark, tables_dir, "swap_ledger")


def market_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dataset(spark, tables_dir, "market_events")


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dataset(spark, tables_dir, "ingest_requests")


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the latest landed version of each (network, transaction_id)."""
    return latest_silver(landing(spark, tables_dir))


def latest_projection(spark: SparkSession, tables_dir: str, **columns: Column) -> DataFrame:
    """Latest landed record per non-null (network, id), carrying only ``columns``.

    The columns are computed from the raw record before the dedup, so the
    shuffle moves only the fields a report uses, never the whole payload.
    """
    keep = [c.alias(name) for name, c in columns.items()]
    rows = landing(spark, tables_dir).select("network", "id", "txn_date", "landed_at", *keep)
    return latest_records(rows)


# Reference SQL (DuckDB) over the raw tables, used to test the jobs: landing
# records with their path lineage, their silver rows, and the latest version
# of each (network, transaction_id).  Each report's reference SQL appends its
# own query to these common table expressions.
LANDING_VIEWS_SQL = r"""
WITH rec AS (
  SELECT *,
    regexp_extract(file_path, 'unstructured_data/(.*?)/txn_date', 1) AS network,
    regexp_extract(file_path, 'txn_date=([0-9-]*)', 1) AS txn_date,
    market_execution_json AS m
  FROM swap_landing
), flat AS (
  SELECT file_path, landed_at, network, txn_date, m,
    id AS transaction_id,
    customer_id,
    date,
    to_timestamp(date) AS transaction_time,
    CASE WHEN m.pool IS NOT NULL THEN 'pool' ELSE 'order_book' END AS execution_plan,
    list_transform(m.pool.split_swaps, lambda s: s.swap_route[1].pool_id) AS pool_id,
    list_transform(m.hybrid.SplitSwapResults, lambda r: r.order_book_filled_order_ids[1]) AS order_book_id,
    (CASE WHEN m.pool IS NOT NULL THEN m.pool.protocol_fees ELSE m.protocol_fees END)[1].token AS protocol_fee_token,
    TRY_CAST(NULLIF(regexp_extract(
      (CASE WHEN m.pool IS NOT NULL THEN m.pool.protocol_fees ELSE m.protocol_fees END)[1].amount,
      '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS protocol_fee_amount,
    (CASE WHEN m.pool IS NOT NULL THEN m.pool.protocol_fees ELSE m.protocol_fees END)[1].amount AS fee_text,
    CAST(CASE WHEN m.hybrid IS NOT NULL THEN len(m.hybrid.SplitSwapResults)
              ELSE len(m.pool.split_swaps) END AS INTEGER) AS swap_count
  FROM rec
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY network, transaction_id ORDER BY txn_date DESC, landed_at DESC) AS rn
    FROM flat WHERE transaction_id IS NOT NULL)
  WHERE rn = 1
)
"""

LATEST_TRANSACTIONS_SQL = LANDING_VIEWS_SQL + """
SELECT transaction_id, customer_id, transaction_time, execution_plan, pool_id, order_book_id,
       protocol_fee_token, protocol_fee_amount, swap_count, network, txn_date
FROM latest
"""

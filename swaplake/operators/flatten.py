"""Flatten nested raw swap records into the twelve-column silver row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.functions import execution as X
from swaplake.schemas import SILVER_COLUMNS

M = X.PAYLOAD


def select_rename(bronze: DataFrame) -> DataFrame:
    """Pick the bronze columns the silver step needs; ``id`` becomes ``transaction_id``.

    ``market_execution_json`` is carried right after ``date`` so the derived
    columns can read it; the swap amounts are lifted out as text.
    """
    m = F.col(M)
    return bronze.select(
        F.col("id").alias("transaction_id"),
        "customer_id",
        "date",
        M,
        m["source_amount"].alias("source_amount"),
        m["destination_amount"].alias("destination_amount"),
        "network",
        "txn_date",
        "load_timestamp",
    )


def swap_amounts(df: DataFrame, *carry: str) -> DataFrame:
    """Source and destination amounts, exactly as landed."""
    m = F.col(M)
    return df.select(
        *carry,
        m["source_amount"].alias("source_amount"),
        m["destination_amount"].alias("destination_amount"),
    )


def silver_columns(id_column: str = "id") -> list:
    """The silver derivations over a record with ``id``, ``customer_id``, ``date`` and the payload."""
    m = F.col(M)
    return [
        F.col(id_column).alias("transaction_id"),
        F.col("customer_id"),
        X.transaction_time(F.col("date")).alias("transaction_time"),
        X.execution_plan(m).alias("execution_plan"),
        X.first_hop_pools(m).alias("pool_id"),
        X.first_order_fills(m).alias("order_book_id"),
        X.protocol_fee_token(m).alias("protocol_fee_token"),
        X.protocol_fee_amount(m).alias("protocol_fee_amount"),
        X.swap_count(m).alias("swap_count"),
    ]


def to_silver(bronze: DataFrame, *extra: str) -> DataFrame:
    """One silver row per bronze row, in one projection (no shuffle, no dedup).

    ``extra`` columns (such as ``landed_at``) are kept after the twelve silver
    columns; ``load_timestamp`` is NULL when the input has none.
    """
    load = F.col("load_timestamp") if "load_timestamp" in bronze.columns else F.lit(None).cast("timestamp")
    return bronze.select(
        *silver_columns(),
        F.col("network"),
        F.col("txn_date"),
        load.alias("load_timestamp"),
        *extra,
    )


def silver_only(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)

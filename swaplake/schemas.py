"""Declared schemas of the raw, bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEE = StructType([StructField("token", StringType()), StructField("amount", StringType())])

# The execution payload of one swap.  `pool` is set for pool-routed swaps,
# `hybrid` when order-book orders filled it; either, both or neither.
MARKET_EXECUTION = StructType(
    [
        StructField("source_amount", StringType()),
        StructField("destination_amount", StringType()),
        StructField("protocol_fees", ArrayType(FEE)),
        StructField(
            "pool",
            StructType(
                [
                    StructField(
                        "split_swaps",
                        ArrayType(
                            StructType(
                                [
                                    StructField(
                                        "swap_route",
                                        ArrayType(StructType([StructField("pool_id", LongType())])),
                                    )
                                ]
                            )
                        ),
                    ),
                    StructField("protocol_fees", ArrayType(FEE)),
                ]
            ),
        ),
        StructField(
            "hybrid",
            StructType(
                [
                    StructField(
                        "SplitSwapResults",
                        ArrayType(
                            StructType(
                                [StructField("order_book_filled_order_ids", ArrayType(LongType()))]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

# One landed JSON record.
RAW = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("date", LongType()),
        StructField("market_execution_json", MARKET_EXECUTION),
    ]
)

# Lineage columns that the ingest adds to every raw record.  `landed_at` is
# the landed file's modification time; the silver step uses it to pick the
# latest delivery of a transaction within one folder day.
LINEAGE = StructType(
    [
        StructField("input_file_name", StringType()),
        StructField("network", StringType()),
        StructField("txn_date", StringType()),
        StructField("load_timestamp", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

BRONZE = StructType(RAW.fields + LINEAGE.fields)

SILVER = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("transaction_time", TimestampType()),
        StructField("execution_plan", StringType()),
        StructField("pool_id", ArrayType(LongType())),
        StructField("order_book_id", ArrayType(LongType())),
        StructField("protocol_fee_token", StringType()),
        StructField("protocol_fee_amount", LongType()),
        StructField("swap_count", IntegerType()),
        StructField("network", StringType()),
        StructField("txn_date", StringType()),
        StructField("load_timestamp", TimestampType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]
SILVER_KEYS = ("network", "transaction_id")
PARTITION_COLUMN = "txn_date"

GOLD = StructType(
    [
        StructField("txn_date", StringType()),
        StructField("customer_id", LongType()),
        StructField("transaction_count", LongType()),
        StructField("pool_count", LongType()),
        StructField("order_book_count", LongType()),
        StructField("swap_total", LongType()),
        StructField("network_count", LongType()),
    ]
)

# Gold as stored: each row also carries a mergeable sketch of its distinct networks.
GOLD_STORED = StructType([*GOLD.fields, StructField("networks", BinaryType())])

__all__ = [
    "BRONZE",
    "GOLD",
    "GOLD_STORED",
    "LINEAGE",
    "MARKET_EXECUTION",
    "PARTITION_COLUMN",
    "RAW",
    "SILVER",
    "SILVER_COLUMNS",
    "SILVER_KEYS",
]

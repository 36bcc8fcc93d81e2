"""Event-time windowed counts of streamed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.functions.execution import transaction_time


def network_hourly_counts(stream: DataFrame, watermark: str = "6 hours") -> DataFrame:
    """Transactions per network in one-hour event-time windows.

    Records later than the watermark are dropped; a window is emitted once
    the watermark passes its end (append mode), so each row is final.
    Records without an event time fall in no window.
    """
    timed = stream.select("network", "id", "customer_id", transaction_time(F.col("date")).alias("event_time"))
    return (
        timed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy("network", F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("customer_id", 0.02).alias("customers_estimate"),
        )
        .select(
            "network",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "transactions",
            "customers_estimate",
        )
    )

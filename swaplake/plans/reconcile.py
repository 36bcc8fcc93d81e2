"""Row and key counts of bronze against silver, per folder day and network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bronze_silver_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per (txn_date, network) in either table: bronze rows, keys and NULL keys, silver rows.

    Both sides are aggregated before the full outer join, so the join is
    between two small per-day summaries.  Silver rows can exceed bronze keys
    because a merge never deletes.
    """
    b = bronze.groupBy("txn_date", "network").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("id").alias("bronze_keys"),
        F.count_if(F.col("id").isNull()).alias("null_keys"),
    )
    s = silver.groupBy("txn_date", "network").agg(F.count(F.lit(1)).alias("silver_rows"))
    joined = b.join(s, ["txn_date", "network"], "full_outer")
    return joined.select(
        "txn_date",
        "network",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("bronze_rows", "bronze_keys", "null_keys", "silver_rows")],
    )

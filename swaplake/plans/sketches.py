"""Approximate and sampled reports that stay cheap at any data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.functions.time import utc_day
from swaplake.plans import inputs


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per UTC day and network, exact row count.

    A DataSketches HLL sketch per group (``2**lg_k`` registers, about 0.8%
    relative standard error at the default; exact for small groups).  The
    sketches are mergeable, so weekly or per-network rollups can union them
    instead of re-reading transactions.
    """
    latest = inputs.latest(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull()
    )
    return latest.groupBy(utc_day(F.col("transaction_time")).alias("day"), "network").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_fee_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fee amount per normalized fee token.

    ``percentile_approx`` returns amounts present in the group, with a rank
    error of at most n / ``accuracy``.
    """
    latest = inputs.latest(spark, tables_dir)
    fees = latest.select(
        F.upper(F.trim("protocol_fee_token")).alias("token"), "protocol_fee_amount"
    ).where(F.col("token").isNotNull() & F.col("protocol_fee_amount").isNotNull())
    q = F.percentile_approx("protocol_fee_amount", [0.5, 0.9, 0.99], accuracy)
    return fees.groupBy("token").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "token",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_pools(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter first-hop pools per network: pools holding at least ``min_share`` of split swaps.

    Counts are exact: a partially aggregated count per (network, pool) keeps
    one counter per pool and task, spills when memory runs short and
    absorbs popular pools map-side.  The per-network total is a second
    aggregate over those counts.
    """
    latest = inputs.latest(spark, tables_dir)
    hops = latest.select("network", F.explode("pool_id").alias("pool_id")).where(
        F.col("pool_id").isNotNull()
    )
    counts = hops.groupBy("network", "pool_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("network").agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, "network")
        .where(F.col("n") >= F.col("total") * min_share)
        .select("network", "pool_id", F.col("n").cast("double").alias("split_swaps_estimate"))
    )


def key_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose key hashes below ``fraction``: reproducible and independent of other rows.

    Whether a key is chosen depends only on the key and the seed, so reruns
    and added keys never change an earlier choice.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.where(h < int(round(fraction * buckets)))


def sampled_fee_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of latest transactions, chosen by key only."""
    latest = inputs.latest(spark, tables_dir)
    return key_sample(latest, ["network", "transaction_id"], fraction, seed)

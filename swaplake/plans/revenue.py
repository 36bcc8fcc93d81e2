"""Protocol fees valued in the reference currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaplake.operators.quantiles import exact_median
from swaplake.plans import inputs


def protocol_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee transactions per folder day and network, how many have no price yet, and the value of the others.

    Fees are in many tokens.  What customers were charged for them in the
    reference currency implies a rate; a token's rate on a day is the median of
    that day's, or of the latest earlier day that has any.  Fees are totalled
    per day, network and token before they are valued, so the rates meet a few
    rows only.
    """
    fees = inputs.latest(spark, tables_dir).where("protocol_fee_token IS NOT NULL AND protocol_fee_amount > 0")
    fees = fees.select(
        "txn_date", "network", "transaction_id", F.upper(F.trim("protocol_fee_token")).alias("token"), "protocol_fee_amount"
    )
    # NaN counts as greater than infinity.
    charges = inputs.market_events(spark, tables_dir).where(
        (F.lower("eventType") == "feecharged") & (F.col("amount") > 0) & (F.col("amount") < float("inf"))
    )
    implied = charges.select("network", "transaction_id", "amount").join(fees, ["network", "transaction_id"])
    implied = implied.withColumn("rate", F.col("amount") / F.col("protocol_fee_amount"))
    rates = exact_median(implied, ["token", "txn_date"], "rate")
    totals = fees.groupBy("txn_date", "network", "token").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.col("protocol_fee_amount").cast("decimal(38,0)")).alias("total")
    )
    so_far = Window.partitionBy("token").orderBy("txn_date")
    priced = totals.join(rates, ["token", "txn_date"], "left").withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
    return priced.groupBy("txn_date", "network").agg(
        F.sum("transactions").alias("fee_transactions"),
        F.sum(F.when(F.col("rate").isNull(), F.col("transactions")).otherwise(0)).alias("unpriced"),
        F.coalesce(F.sum(F.col("total").cast("double") * F.col("rate")), F.lit(0.0)).alias("revenue"),
    )


# Reference SQL (DuckDB): every fee is valued by itself.
PROTOCOL_REVENUE_SQL = inputs.LANDING_VIEWS_SQL + """
, f AS (SELECT txn_date, network, transaction_id, upper(trim(protocol_fee_token)) AS token, protocol_fee_amount AS fee
        FROM latest WHERE protocol_fee_token IS NOT NULL AND protocol_fee_amount > 0),
r AS (SELECT f.token, f.txn_date, median(e.amount / f.fee) AS rate
      FROM market_events e JOIN f ON f.network = e.network AND f.transaction_id = e.transaction_id
      WHERE lower(e.eventType) = 'feecharged' AND e.amount > 0 AND isfinite(e.amount) GROUP BY ALL)
SELECT f.txn_date, f.network, count(*) AS fee_transactions, count(*) FILTER (WHERE r.rate IS NULL) AS unpriced,
       coalesce(sum(f.fee * r.rate), 0) AS revenue
FROM f ASOF LEFT JOIN r ON f.token = r.token AND f.txn_date >= r.txn_date GROUP BY ALL
"""

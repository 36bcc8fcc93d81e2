"""Customer and time activity reports over the latest version of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaplake.functions.time import utc_day, utc_hour
from swaplake.plans import inputs


def _customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and swaps per (customer, UTC day); partial aggregation absorbs hot customers."""
    latest = inputs.latest(spark, tables_dir)
    rows = latest.where(F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull())
    return rows.groupBy("customer_id", utc_day(F.col("transaction_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("txn"),
        F.coalesce(F.sum("swap_count"), F.lit(0)).cast("bigint").alias("swaps"),
    )


def customer_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and active day, transactions and swaps in the 7 days ending that day.

    Rows are first reduced to one per (customer, day), so the range window
    sorts at most one row per active day of a customer, however many
    transactions a market maker places.
    """
    daily = _customer_days(spark, tables_dir)
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "customer_id",
        "day",
        F.sum("txn").over(w).cast("bigint").alias("txn_7d"),
        F.sum("swaps").over(w).cast("bigint").alias("swaps_7d"),
    )


def new_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose first transaction falls on each UTC day, and the running total.

    The running total is a window over the per-day result, which holds one
    row per calendar day and so stays small at any data volume.
    """
    latest = inputs.latest(spark, tables_dir)
    first = (
        latest.where(F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(utc_day(F.col("transaction_time"))).alias("day"))
    )
    per_day = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_customers"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day",
        "new_customers",
        F.sum("new_customers").over(running).cast("bigint").alias("cumulative_customers"),
    )


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, distinct customers and pool share per network and UTC event hour."""
    latest = inputs.latest(spark, tables_dir).where(F.col("transaction_time").isNotNull())
    return latest.groupBy("network", utc_hour(F.col("transaction_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        (F.count_if(F.col("execution_plan") == "pool") / F.count(F.lit(1))).alias("pool_share"),
    )


def customer_skew_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by transaction count and the share of all transactions each holds.

    Counts are a partial aggregate per customer; the ranking is a top-k over
    that result, and the total is a scalar subquery over the same counts.
    """
    latest = inputs.latest(spark, tables_dir).where(F.col("customer_id").isNotNull())
    counts = latest.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    total = counts.select(F.sum("transactions")).scalar()
    ranked = counts.orderBy(F.desc("transactions"), F.asc("customer_id")).limit(top)
    w = Window.orderBy(F.desc("transactions"), F.asc("customer_id"))
    return ranked.select(
        F.row_number().over(w).alias("rank"),
        "customer_id",
        "transactions",
        (F.col("transactions") / total).alias("share"),
    )


def execution_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How swaps were executed (pools only, order book only, both, neither, no payload)."""
    m = F.col("market_execution_json")
    flags = inputs.latest_projection(
        spark,
        tables_dir,
        no_m=m.isNull(),
        has_pool=m["pool"].isNotNull(),
        has_hybrid=m["hybrid"].isNotNull(),
    )
    return flags.groupBy("txn_date", "network").agg(
        F.count_if(F.col("has_pool") & ~F.col("has_hybrid")).alias("pool_only"),
        F.count_if(~F.col("has_pool") & F.col("has_hybrid")).alias("hybrid_only"),
        F.count_if(F.col("has_pool") & F.col("has_hybrid")).alias("both"),
        F.count_if(~F.col("no_m") & ~F.col("has_pool") & ~F.col("has_hybrid")).alias("neither"),
        F.count_if(F.col("no_m")).alias("no_payload"),
    )


def fee_totals_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protocol fees per folder day, network and normalized token (trimmed, upper case).

    Totals are DECIMAL(38,0): amounts are whole 64-bit numbers and their sum
    can exceed 64 bits.
    """
    latest = inputs.latest(spark, tables_dir).where(F.col("protocol_fee_token").isNotNull())
    return latest.groupBy(
        "txn_date", "network", F.upper(F.trim("protocol_fee_token")).alias("token")
    ).agg(
        F.count(F.lit(1)).alias("fee_rows"),
        F.coalesce(F.sum(F.col("protocol_fee_amount").cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)")
        .alias("fee_total"),
        F.count_if(F.col("protocol_fee_amount").isNull()).alias("unreadable_amounts"),
    )


def weekly_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each starting week that are active again in the weeks after.

    Weeks run from Monday to Sunday in UTC.  The windows run over a customer's
    active weeks and over the per-week result, never over transactions.
    """
    week = F.trunc("day", "week")
    weeks = _customer_days(spark, tables_dir).select("customer_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_id"))
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_after", size.alias("cohort_size"), "active_customers")


CUBE = ("txn_date", "network", "execution_plan", "token")


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, customers and swaps for every subset of day, network, plan and fee token.

    ``grouped_by`` names the subset.  Transactions are first reduced to one row
    per customer and finest group, so only those are repeated for each subset.
    """
    latest = inputs.latest(spark, tables_dir).withColumn("token", F.upper(F.trim("protocol_fee_token")))
    finest = latest.groupBy(*CUBE, "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("swap_count").alias("swaps")
    )
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return finest.cube(*CUBE).agg(
        names.alias("grouped_by"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("swaps"), F.lit(0)).alias("swap_total"),
    ).select("grouped_by", *CUBE, "transactions", "customers", "swap_total")


# Reference SQL (DuckDB) for the activity reports.
_DAY = "DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)"

WEEKLY_CUSTOMER_RETENTION_SQL = inputs.LANDING_VIEWS_SQL + f"""
, w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM latest
        WHERE customer_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, cohort_size, count(*) AS active_customers
FROM w JOIN c USING (customer_id) JOIN s USING (cohort_week) GROUP BY ALL
"""

ACTIVITY_CUBE_SQL = inputs.LANDING_VIEWS_SQL + """
, l AS (SELECT txn_date, network, execution_plan, upper(trim(protocol_fee_token)) AS token, customer_id, swap_count
        FROM latest)
SELECT concat_ws(',', CASE WHEN grouping(txn_date) = 0 THEN 'txn_date' END, CASE WHEN grouping(network) = 0 THEN 'network' END,
         CASE WHEN grouping(execution_plan) = 0 THEN 'execution_plan' END,
         CASE WHEN grouping(token) = 0 THEN 'token' END) AS grouped_by,
       txn_date, network, execution_plan, token, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(swap_count), 0) AS BIGINT) AS swap_total
FROM l GROUP BY CUBE (txn_date, network, execution_plan, token)
"""

CUSTOMER_ROLLING_7D_SQL = inputs.LANDING_VIEWS_SQL + f"""
, d AS (
  SELECT customer_id, {_DAY} AS day, count(*) AS n, coalesce(sum(swap_count), 0) AS s
  FROM latest WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT a.customer_id, a.day, CAST(sum(b.n) AS BIGINT) AS txn_7d, CAST(sum(b.s) AS BIGINT) AS swaps_7d
FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.customer_id, a.day
"""

NEW_CUSTOMERS_PER_DAY_SQL = inputs.LANDING_VIEWS_SQL + f"""
, f AS (SELECT customer_id, min({_DAY}) AS day FROM latest
        WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id),
p AS (SELECT day, count(*) AS new_customers FROM f GROUP BY day)
SELECT day, new_customers,
       CAST(sum(new_customers) OVER (ORDER BY day) AS BIGINT) AS cumulative_customers
FROM p
"""

HOURLY_ACTIVITY_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT network, to_timestamp(floor(date / 3600) * 3600) AS hour, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE execution_plan = 'pool') / count(*) AS pool_share
FROM latest WHERE date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SKEW_REPORT_SQL = inputs.LANDING_VIEWS_SQL + """
, c AS (SELECT customer_id, count(*) AS transactions FROM latest WHERE customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY transactions DESC, customer_id) AS INTEGER) AS rank,
             customer_id, transactions, transactions / sum(transactions) OVER () AS share FROM c)
SELECT * FROM r WHERE rank <= 20
"""

EXECUTION_PLAN_MIX_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT txn_date, network,
  count(*) FILTER (WHERE m.pool IS NOT NULL AND m.hybrid IS NULL) AS pool_only,
  count(*) FILTER (WHERE m.pool IS NULL AND m.hybrid IS NOT NULL) AS hybrid_only,
  count(*) FILTER (WHERE m.pool IS NOT NULL AND m.hybrid IS NOT NULL) AS both,
  count(*) FILTER (WHERE m IS NOT NULL AND m.pool IS NULL AND m.hybrid IS NULL) AS neither,
  count(*) FILTER (WHERE m IS NULL) AS no_payload
FROM latest GROUP BY ALL
"""

FEE_TOTALS_BY_TOKEN_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT txn_date, network, upper(trim(protocol_fee_token)) AS token, count(*) AS fee_rows,
       CAST(coalesce(sum(protocol_fee_amount), 0) AS DECIMAL(38, 0)) AS fee_total,
       count(*) FILTER (WHERE protocol_fee_amount IS NULL) AS unreadable_amounts
FROM latest WHERE protocol_fee_token IS NOT NULL GROUP BY ALL
"""


def network_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder day and network: transactions, distinct customers, swaps and plan mix.

    The network-level companion of the gold table, over the latest version
    of each transaction.
    """
    latest = inputs.latest(spark, tables_dir)
    return latest.groupBy("txn_date", "network").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("swap_count"), F.lit(0)).cast("bigint").alias("swap_total"),
        F.count_if(F.col("execution_plan") == "pool").alias("pool_transactions"),
        F.count_if(F.col("execution_plan") == "order_book").alias("order_book_transactions"),
        F.count_if(F.col("protocol_fee_token").isNull()).alias("without_fee"),
    )


NETWORK_DAILY_SUMMARY_SQL = inputs.LANDING_VIEWS_SQL + """
SELECT txn_date, network, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(swap_count), 0) AS BIGINT) AS swap_total,
       count(*) FILTER (WHERE execution_plan = 'pool') AS pool_transactions,
       count(*) FILTER (WHERE execution_plan = 'order_book') AS order_book_transactions,
       count(*) FILTER (WHERE protocol_fee_token IS NULL) AS without_fee
FROM latest GROUP BY ALL
"""

"""Daily customer figures that changed after they were first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaplake.operators.flatten import to_silver
from swaplake.plans import inputs

#: A day's figures are published this long after the day begins, in UTC.
PUBLISHED_AFTER_HOURS = 30


def gold_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and folder days whose transactions or swaps differ between the first and the final figures.

    The first figures of a day come from the files landed by then.  Instead of
    finding the latest versions once per day, each transaction is reduced to one
    row per folder day, which knows its record at publication and at the end and
    when a later day took the transaction over.
    """
    records = inputs.landing(spark, tables_dir)
    # A file lands whole, with the last of its rows.
    files = records.groupBy("file_path").agg(F.max(F.unix_micros("landed_at")).alias("landed"))
    rows = to_silver(records, "file_path").where(F.col("transaction_id").isNotNull())
    rows = rows.select("file_path", "network", "transaction_id", "txn_date", "customer_id", "swap_count").join(files, "file_path")
    day = F.unix_date(F.try_to_date("txn_date", "yyyy-MM-dd")).cast("long")
    published_at = (day * 24 + PUBLISHED_AFTER_HOURS) * 3_600_000_000
    version = F.struct("landed", "customer_id", "swap_count")
    per_day = rows.groupBy("network", "transaction_id", "txn_date").agg(
        F.max(F.when(F.col("landed") < published_at, version)).alias("published"),
        F.max(version).alias("final"),
        F.min("landed").alias("first_landed"),
    )
    later_days = (
        Window.partitionBy("network", "transaction_id").orderBy(F.desc("txn_date")).rowsBetween(Window.unboundedPreceding, -1)
    )
    taken_over = F.col("taken_over")
    counted = per_day.withColumn("taken_over", F.min("first_landed").over(later_days)).select(
        "txn_date",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("early"), F.when(taken_over.isNull() | (taken_over >= published_at), F.col("published")).alias("row")),
                F.struct(F.lit(False).alias("early"), F.when(taken_over.isNull(), F.col("final")).alias("row")),
            )
        ).alias("of"),
    ).where(F.col("of.row").isNotNull())
    early = F.col("of.early")
    swaps = F.coalesce("of.row.swap_count", F.lit(0)).cast("long")
    figures = counted.groupBy("txn_date", F.col("of.row.customer_id").alias("customer_id")).agg(
        F.count_if(early).alias("published_transactions"),
        F.count_if(~early).alias("final_transactions"),
        F.sum(F.when(early, swaps).otherwise(0)).alias("published_swaps"),
        F.sum(F.when(early, 0).otherwise(swaps)).alias("final_swaps"),
    )
    return figures.where("published_transactions != final_transactions OR published_swaps != final_swaps")


# Reference SQL (DuckDB): the latest versions are found anew for every folder day.
GOLD_RESTATEMENTS_SQL = inputs.LANDING_VIEWS_SQL + f"""
, f AS (SELECT file_path, max(landed_at) AS landed FROM swap_landing GROUP BY ALL),
r AS (SELECT flat.*, f.landed FROM flat JOIN f USING (file_path) WHERE transaction_id IS NOT NULL),
d AS (SELECT DISTINCT txn_date AS day, CAST(txn_date AS TIMESTAMP) + INTERVAL {PUBLISHED_AFTER_HOURS} HOUR AS published_at FROM r),
v AS (SELECT true AS early, day, r.*, published_at FROM r JOIN d ON r.landed < d.published_at
      UNION ALL SELECT false, NULL, r.*, NULL FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY early, day, network, transaction_id
        ORDER BY txn_date DESC, landed DESC, customer_id DESC NULLS LAST, swap_count DESC NULLS LAST) AS place FROM v)
SELECT txn_date, customer_id, count(*) FILTER (WHERE early) AS published_transactions,
       count(*) FILTER (WHERE NOT early) AS final_transactions,
       CAST(coalesce(sum(swap_count) FILTER (WHERE early), 0) AS BIGINT) AS published_swaps,
       CAST(coalesce(sum(swap_count) FILTER (WHERE NOT early), 0) AS BIGINT) AS final_swaps
FROM b WHERE place = 1 AND (NOT early OR txn_date = day) GROUP BY ALL
HAVING published_transactions != final_transactions OR published_swaps != final_swaps
"""

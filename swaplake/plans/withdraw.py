"""Take back landed files that turned out to be wrong, as if they had never arrived.

A transaction whose silver row came from such a file gets its latest version in
the other files.  If there is none, the rows that its first refresh replaced come
back from the change feeds, and if there are none either, it disappears.

Bronze loses the files last.  Until then a stopped withdrawal can be repeated,
because everything it does is worked out from bronze and the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.operators.flatten import to_silver
from swaplake.operators.upsert import join_keys, merge
from swaplake.plans.erase import rewrite_where
from swaplake.plans.history import finished_runs, read_changes
from swaplake.plans.ingest import read_bronze
from swaplake.plans.silver import refresh_gold, replace_quarantine, silver_source
from swaplake.schemas import SILVER_COLUMNS, SILVER_KEYS
from swaplake.sources.scratch import stored

_VALUES = [c for c in SILVER_COLUMNS if c not in SILVER_KEYS]


def changed_transactions(bronze_rows: DataFrame, withdrawn: Column) -> DataFrame:
    """Transactions whose latest version changes without the ``withdrawn`` records.

    ``row`` is the latest silver row among the others, NULL if there is none;
    ``old_txn_date`` is the day of the one that gives way.  Only transactions
    in the withdrawn files are looked up in the rest of bronze.
    """
    keys = list(SILVER_KEYS)
    flat = to_silver(bronze_rows.withColumn("withdrawn", withdrawn), "landed_at", "withdrawn").where("transaction_id IS NOT NULL")
    listed = flat.where("withdrawn").select(*keys).distinct()
    version = F.struct("txn_date", "landed_at", *[c for c in _VALUES if c != "txn_date"])
    latest = flat.join(join_keys(listed, keys), keys, "left_semi").groupBy(*keys).agg(
        F.max(version).alias("old"), F.max(F.when(~F.col("withdrawn"), version)).alias("new")
    )
    same = F.lit(True)
    for c in _VALUES:
        same = same & F.col("old")[c].eqNullSafe(F.col("new")[c])
    row = F.struct(*[F.col(c) if c in keys else F.col("new")[c].alias(c) for c in SILVER_COLUMNS])
    return latest.where(F.col("new").isNull() | ~same).select(
        *keys, F.col("old.txn_date").alias("old_txn_date"), F.when(F.col("new").isNotNull(), row).alias("row")
    )


def rows_before_refreshes(spark: SparkSession, changes: str, keys: DataFrame) -> DataFrame:
    """Silver rows that the first refresh of each of ``keys`` replaced."""
    feed = read_changes(spark, changes, finished_runs(spark, changes)).join(join_keys(keys, SILVER_KEYS), list(SILVER_KEYS), "left_semi")
    first = feed.groupBy(*SILVER_KEYS).agg(F.min_by("replaced", "run").alias("replaced"))
    return first.select(F.explode("replaced").alias("row")).select("row.*").select(*SILVER_COLUMNS)


def withdraw_files(
    spark: SparkSession,
    withdrawn: Column,
    bronze: str,
    silver: str,
    *,
    changes: str,
    staging_dir: str,
    quarantine: str,
    gold: str | None = None,
) -> list[str]:
    """Remove the records for which ``withdrawn`` holds and all that came from them; return the days changed in silver.

    ``withdrawn`` is a condition on bronze's lineage columns, so that it takes
    whole files.  ``changes`` must have the feeds of all refreshes since silver
    was first refreshed.  Partitions without a changed row are not written.
    Withdrawing the same files again changes nothing.
    """
    withdrawn = F.coalesce(withdrawn, F.lit(False))
    rows = read_bronze(spark, bronze)
    file_days = [r[0] for r in rows.where(withdrawn).select("txn_date").distinct().collect()]
    if not file_days:
        return []
    changed = stored(changed_transactions(rows, withdrawn), "changed")
    lost = changed.where("row IS NULL").select(*SILVER_KEYS)
    latest = changed.where("row IS NOT NULL").select("row.*").select(*SILVER_COLUMNS)
    source = latest.unionByName(rows_before_refreshes(spark, changes, lost))
    merged = merge(source, silver, list(SILVER_KEYS), "txn_date", staging_dir, keys_checked=True, gone=changed.select(*SILVER_KEYS))
    # After a stop silver may have let go of the old rows already, so their days are taken from bronze.
    days = sorted({*merged.touched, *(r[0] for r in changed.select("old_txn_date").distinct().collect())})
    if gold and days:
        refresh_gold(spark, silver, gold, days)
    others = read_bronze(spark, bronze, file_days).where(~withdrawn)
    replace_quarantine(spark, stored(silver_source(others)[1], "rejected"), quarantine, file_days)
    rewrite_where(spark, bronze, "txn_date", withdrawn, lambda kept: kept.where(~withdrawn))
    return days

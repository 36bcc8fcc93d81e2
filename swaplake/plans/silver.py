"""Bronze to silver: flatten, keep the latest version per key, upsert; then gold.

Silver holds one row per (network, transaction_id).  A refresh flattens the
chosen bronze days, sets aside rows with a NULL transaction id (they can
never match and would be inserted again on every run), keeps the latest
version of each key (latest folder day, then latest-landed file) and merges
the result into silver.  Gold is recomputed only for the days the merge
rewrote.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.operators.checks import KeyViolation, discover_key
from swaplake.operators.dedup import LATEST_ORDER, latest_per_key
from swaplake.operators.flatten import to_silver
from swaplake.operators.gold import daily_with_sketches, weekly_customer
from swaplake.operators.partitions import empty_partitions, overwrite_partitions, table_exists
from swaplake.operators.upsert import MergeResult, merge
from swaplake.plans.history import record_changes
from swaplake.plans.ingest import read_bronze
from swaplake.schemas import GOLD, GOLD_STORED, SILVER, SILVER_COLUMNS, SILVER_KEYS
from swaplake.sources.fs import exists
from swaplake.sources.scratch import stored
from swaplake.sources.tables import read_table


@dataclass(frozen=True)
class RefreshResult:
    merge: MergeResult
    quarantined: int
    keys: tuple[str, ...]


def silver_source(bronze_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest silver row per key, bronze-derived rows with a NULL transaction id)."""
    flat = to_silver(bronze_rows, "landed_at")
    keyed = flat.where(F.col("transaction_id").isNotNull())
    latest = latest_per_key(keyed, list(SILVER_KEYS), LATEST_ORDER).select(*SILVER_COLUMNS)
    rejected = flat.where(F.col("transaction_id").isNull()).select(*SILVER_COLUMNS)
    return latest, rejected


def replace_quarantine(spark: SparkSession, rejected: DataFrame, quarantine: str, days: list[str] | None) -> int:
    """Make ``rejected`` the quarantined rows of ``days`` (None: of all days) and count them."""
    if exists(spark, quarantine):
        old = read_table(spark, quarantine, days, schema=SILVER).select("txn_date").distinct()
        gone = old.join(rejected.select("txn_date").distinct(), "txn_date", "left_anti")
        empty_partitions(spark, quarantine, "txn_date", [r[0] for r in gone.collect()])
    writer = rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("txn_date").parquet(quarantine)
    return rejected.count()


def refresh_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    *,
    staging_dir: str,
    quarantine: str,
    days: Iterable[str] | None = None,
    discover_keys: bool = False,
    changes: str | None = None,
) -> RefreshResult:
    """Upsert all of bronze (or only ``days``) into silver by (network, transaction_id).

    With ``discover_keys`` the merge goes by the narrowest columns that identify
    the incoming rows instead; `KeyViolation` is raised, and silver left as it
    was, when there are none.  The result names the keys used.

    With ``changes``, a folder beside silver, the refresh leaves a feed there of
    what it changed, from which `swaplake.plans.history` restores earlier states.

    Only the chosen bronze partitions are read.  Rows with a NULL key go to
    ``quarantine``, where they replace those of earlier refreshes of the same
    days; the result counts this run's.  Silver is created on the first run.
    """
    days = None if days is None else list(days)
    rows = read_bronze(spark, bronze, days)
    latest, rejected = silver_source(rows)
    quarantined = replace_quarantine(spark, stored(rejected, "rejected"), quarantine, days)
    keys = list(SILVER_KEYS)
    if discover_keys:
        latest = stored(latest, "latest")
        keys = discover_key(latest)
        if keys is None:
            raise KeyViolation("no set of up to three columns identifies the incoming rows; silver was not changed")
    result = merge(latest, silver, keys, "txn_date", staging_dir, keys_checked=True,
                   before=partial(record_changes, changes) if changes else None)
    return RefreshResult(result, quarantined, tuple(keys))


def read_silver(spark: SparkSession, silver: str, days: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, silver, days, schema=SILVER)


def refresh_gold(
    spark: SparkSession, silver: str, gold: str, days: Iterable[str] | None = None
) -> None:
    """Recompute gold for ``days`` (all days when None) and replace those gold partitions.

    A day that no longer has silver rows gets its gold partition emptied.
    Other gold days are not read or rewritten.
    """
    rows = read_silver(spark, silver, None if days is None else list(days))
    summary = daily_with_sketches(rows).select(*GOLD_STORED.fieldNames())
    if table_exists(spark, gold):
        # Distinct values of the partition column come from the file listing alone.
        present = {r[0] for r in rows.select("txn_date").distinct().collect()}
        scope = days if days is not None else [r[0] for r in read_gold(spark, gold).select("txn_date").distinct().collect()]
        missing = sorted({d for d in scope if d not in present})
        empty_partitions(spark, gold, "txn_date", missing)
    overwrite_partitions(summary, gold, "txn_date")


def read_gold(spark: SparkSession, gold: str, days: Iterable[str] | None = None, *, stored: bool = False) -> DataFrame:
    """Gold rows; ``stored`` adds the sketch that each of them carries."""
    return read_table(spark, gold, days, schema=GOLD_STORED if stored else GOLD)


def weekly_gold(spark: SparkSession, gold: str) -> DataFrame:
    """Activity per week and customer, from the gold table alone."""
    return weekly_customer(read_gold(spark, gold, stored=True))

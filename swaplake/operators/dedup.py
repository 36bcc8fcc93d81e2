"""Pick the latest version of each transaction.

A transaction can land several times: repeated within a file, re-delivered
under another file name, or corrected later, sometimes in another folder day.
The latest version of a key is the one from the latest folder day, then from
the latest-landed file.  Exact repeats are interchangeable.

The reduction is a hash aggregate of ``max(struct(order..., rest...))`` per
key: it combines map-side before the shuffle and never sorts a whole
partition, and ties between differing records resolve deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.operators.flatten import to_silver
from swaplake.schemas import SILVER_KEYS

LATEST_ORDER = ("txn_date", "landed_at")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Column order of ``df`` is kept.  NULL keys form one group, so callers
    drop them first when they must not merge.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return best.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in df.columns])


def latest_records(records: DataFrame, id_column: str = "id") -> DataFrame:
    """Latest landed record per non-null (network, id); keeps every input column."""
    keyed = records.where(F.col(id_column).isNotNull())
    return latest_per_key(keyed, ["network", id_column], LATEST_ORDER)


def latest_silver(records: DataFrame) -> DataFrame:
    """Silver rows of the latest record per non-null (network, transaction_id).

    The flattening runs before the shuffle, so only the silver columns (not
    the nested payload) cross the network.  Returns the silver columns except
    ``load_timestamp``.
    """
    flat = to_silver(records.where(F.col("id").isNotNull()), "landed_at")
    latest = latest_per_key(flat, list(SILVER_KEYS), LATEST_ORDER)
    return latest.drop("load_timestamp", "landed_at")

"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Half the share of a group's values, around its middle, that are put in order.
_AROUND = 0.0002
#: Ranks of the approximate bounds are off by at most one in so many values, which is less than `_AROUND`.
_ACCURACY = 10_000


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, ``value``): the median per group, the mean of the middle two for an even number of values.

    Approximate quantiles on both sides of the middle come first.  The values
    below them are only counted and those above are dropped, so even a group with
    a large share of all rows puts just a few of them in order.  Rows with a NULL
    in a key or in ``value`` take no part.
    """
    keys = list(keys)
    rows = rows.select(*keys, value).dropna()
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5 - _AROUND, 0.5 + _AROUND], _ACCURACY).alias("around"),
    )
    middle = F.when(F.col(value) >= F.col("around")[0], F.col(value))
    counts = (
        rows.join(bounds, keys)
        .where(F.col(value) <= F.col("around")[1])
        .groupBy(*keys, "n", middle.alias("middle"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    in_order = Window.partitionBy(*keys).orderBy(F.col("middle").asc_nulls_first())
    last = F.sum("copies").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    holds = lambda rank: F.expr(f"CAST({rank} > last - copies AND {rank} <= last AS INT)")
    share = (holds("((n + 1) div 2)") + holds("((n + 2) div 2)")) / 2
    return (
        counts.withColumn("last", last)
        .select(*keys, "middle", share.alias("share"))
        .where("share > 0")
        .groupBy(*keys)
        .agg(F.sum(F.col("middle") * F.col("share")).alias(value))
    )

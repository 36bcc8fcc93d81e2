"""Mix sources to target weights by repeating and thinning documents.

The words of every source are summed once.  Sources then share the total by
weight, but none gets more than ``max_repeats`` times what it has; what a full
source cannot take goes to the others by weight.  A source's rate is its target
over its size: each of its documents is taken floor(rate) times, plus once more
with the fraction as probability, decided by a seeded hash of the document's
id, so reruns agree.

All of this is DataFrame expressions.  Only the table with one row per source
is sorted in one place.  NULL texts have size zero; a NULL source is a source.
Rows that repeat an id are taken equally often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaplake.sources.scratch import stored

MAX_REPEATS = 3
#: Rates are broadcast while their source names and numbers stay below this size; beyond it they are joined by shuffle.
BROADCAST_BYTES = 8 << 20


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(column: str = "source", cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col(column).asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("double")


def source_rates(sizes: DataFrame, weight: Column | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) for rows of (source, size).

    With sources ordered by their limit over their weight, the level is the
    largest share per unit of weight that is left after filling the sources
    before; each source gets its weight times the level, or its limit if less.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    limit = (max_repeats * F.col("source_size")).cast("double")
    weighed = totals.withColumn("weight", cycled_weights() if weight is None else weight).withColumn("limit", limit)
    everything = Window.partitionBy()
    upwards = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = upwards.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(upwards.rowsBetween(0, Window.unboundedFollowing))
    target = F.least("limit", F.col("weight") * F.max("share").over(everything))
    return weighed.withColumn("share", left / open_weight).select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0).alias("rate"),
    )


def copies(rate: Column | str, document_id: Column | str, seed: int = 0) -> Column:
    """How often a document is taken at ``rate``."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    chance = F.pmod(F.xxhash64(F.lit(seed), document_id), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def with_rates(docs: DataFrame, rates: DataFrame, source_column: str = "source") -> DataFrame:
    """``docs`` with a struct column ``rates`` holding its source's row; ``rates`` must be a stored table."""
    size = rates.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    rows = rates.select(F.struct("*").alias("rates"))
    if size <= BROADCAST_BYTES:
        rows = F.broadcast(rows)
    return docs.join(rows, F.col(source_column).eqNullSafe(F.col("rates.source")))


def mix_plan(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for each row of (doc_id, source, text)."""
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rates = stored(source_rates(sizes, max_repeats=max_repeats), "rates")
    return with_rates(sizes, rates).select(
        "doc_id", "size", "rates.source_size", "rates.target", copies("rates.rate", "doc_id", seed).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each document as many times as the mix takes it, columns unchanged."""
    rates = stored(source_rates(docs.select("source", word_count("text").alias("size")), max_repeats=max_repeats), "rates")
    chosen = with_rates(docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("of")), rates, "of")
    times = F.array_repeat(F.lit(0), copies("rates.rate", "doc.doc_id", seed).cast("int"))
    return chosen.select("doc", F.explode(times)).select("doc.*")

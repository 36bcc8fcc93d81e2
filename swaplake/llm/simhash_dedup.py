"""Near duplicates by 64-bit SimHash fingerprints, found with vantage-point trees.

A fingerprint sets a bit when over half of the text's shingle hashes have it
set.  Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of these links.

Search.  The 64 bits are divided into ``max_bits // 2 + 1`` parts; two linked
fingerprints differ by at most one bit in one of them.  Each part has a
vantage-point tree: level *i* splits fingerprints by the Hamming distance of
their *i*-th two bits from the vantage point, so a leaf, or shard, is the list
of these distances.  By the triangle inequality two fingerprints at distance
*r* have distances to the vantage point that differ by at most *r*, summed over
the levels.  At distance one, all branches are pruned but those where a single
level differs by one, so a fingerprint is held against its own shard and
against the few shards that its boundary overlaps.  Shards are equi-join keys:
Spark shuffles them and splits large ones, and the bits are compared inside
the join.

Copies share a fingerprint and are one point of the search.  A text without
words has fingerprint zero and is linked like any other.  NULL counts as empty.
Every row is a document of its own, also when its id is NULL or occurs again:
ids only choose which row of a group stays.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.llm.words import segments
from swaplake.operators.graph import component_links
from swaplake.sources.scratch import numbered, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
_VANTAGE = 0x5A17_C3E9_0F6B_D284
_LOW_BITS = 0x5555_5555_5555_5555


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of the words of ``text`` after lower-casing A-Z; shorter texts are one shingle."""
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for segment in segments((text or "").encode().lower()):
        words = carried + segment.split()
        n = len(words) - width + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
            ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(0, dtype=np.int64)
            total += n
        carried = words[max(0, n) :]
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), 42)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash_column(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(of, "long")(text)


def _parts(max_bits: int) -> list[int]:
    """Masks of the parts of a fingerprint, each of whole pairs of bits."""
    cuts = np.linspace(0, 32, max_bits // 2 + 2).astype(int) * 2
    return [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) for every two rows of (fingerprint, node) at most ``max_bits`` bits apart; fingerprints are distinct."""
    apart = F.col("fingerprint").bitwiseXOR(_signed(_VANTAGE))
    upper, lower = F.shiftrightunsigned(apart, 1), apart
    # How many of every two bits differ from the vantage point: 00 none, 01 one, 11 both.
    distances = (
        upper.bitwiseOR(lower)
        .bitwiseAND(_signed(_LOW_BITS))
        .bitwiseOR(F.shiftleft(upper.bitwiseAND(lower).bitwiseAND(_signed(_LOW_BITS)), 1))
    )
    trees = F.explode(F.array(*(F.struct(F.lit(i).alias("tree"), distances.bitwiseAND(_signed(mask)).alias("shard"), _signed(mask).alias("mask")) for i, mask in enumerate(_parts(max_bits)))))
    home = points.select("fingerprint", "node", trees.alias("t")).select("fingerprint", "node", "t.*")
    levels = F.filter(
        F.array(*(_signed(1 << i) for i in range(0, 64, 2))),
        lambda one: (one.bitwiseAND(F.col("mask")) != 0) & (F.shiftleft(one, 1).bitwiseAND(F.col("shard")) == 0),
    )
    further = F.transform(
        levels, lambda one: F.when(one.bitwiseAND(F.col("shard")) == 0, one).otherwise(F.shiftleft(one, 1))
    )
    visits = home.select(
        F.col("fingerprint").alias("other"),
        F.col("node").alias("other_node"),
        "tree",
        F.col("shard").alias("from"),
        F.explode(F.concat(F.array(F.lit(0).cast("long")), further)).alias("step"),
    ).select("other", "other_node", "tree", F.col("from").bitwiseOR(F.col("step")).alias("shard"), (F.col("step") != 0).alias("away"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    once = F.col("away") | (F.col("fingerprint") < F.col("other"))
    found = home.drop("mask").join(visits, ["tree", "shard"]).where(near & once)
    return found.select(F.col("node").alias("src"), F.col("other_node").alias("dst"))


def row_groups(
    rows: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(key, fingerprint, first) for numbered rows: ``first`` is the least key of the group, that of its smallest id.

    A key is (no_id, id, row), so a row without an id comes first only where no row has one.
    """
    doc = F.col("doc")
    key = F.struct(doc[id_column].isNull().alias("no_id"), doc[id_column].alias("id"), "row")
    marked = stored(
        rows.select(key.alias("key"), simhash_column(doc[text_column], shingle_words).alias("fingerprint")), "fingerprints"
    )
    points = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("node")), "points")
    labels = component_links(links(points, max_bits)).select(F.col("a").alias("node"), F.col("b").alias("least"))
    groups = points.join(labels, "node", "left").select("fingerprint", F.coalesce("least", "node").alias("first"))
    return marked.join(groups, "fingerprint").select("key", "fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **search) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``: the component's id is its smallest document id."""
    rows = numbered(docs.select(id_column, text_column))
    groups = row_groups(rows, id_column=id_column, text_column=text_column, **search)
    return groups.select(F.col("key.id").alias("doc_id"), "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **search) -> DataFrame:
    """``docs`` with one row of the smallest id of each group of near duplicates, columns unchanged."""
    rows = numbered(docs)
    groups = row_groups(rows, id_column=id_column, text_column=text_column, **search)
    dropped = groups.where("key.row != first.row").select("key.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")

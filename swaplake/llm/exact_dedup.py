"""Exact duplicates by block naming.

Each text is cut into blocks of fixed size.  Equal blocks are brought together
once, sorted, and given an integer name.  Then neighbouring names are taken in
pairs and each distinct pair gets a name in turn, until a document is down to
one name.  Names stand for contents one to one at every level, so two
documents end with the same name exactly when their texts are equal: nothing
rests on a hash being free of collisions.

A block travels to its name under a 128-bit address.  Should two different
blocks ever share an address, naming starts again with other addresses.

Texts are equal when they are the same after lower-casing A-Z only.  NULL
counts as the empty text.  Every row is a document of its own, also when its id
is NULL or occurs again: ids only choose which row of a group stays.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from swaplake.sources.scratch import numbered, stored

BLOCK_CHARS = 4096


@F.arrow_udf(StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """The text with A-Z lower-cased and NULL as the empty text."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _named(values: DataFrame, columns: list[str], label: str) -> DataFrame:
    """A distinct integer name for each row of ``values``; stored, since names depend on the order of the run."""
    return stored(values.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()), label)


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """(doc_id, n, at, name) for (doc_id, n, at, block)."""
    for seed in count():
        address = [F.xxhash64(F.lit(2 * seed + i), "block").alias(f"h{i}") for i in (0, 1)]
        distinct = blocks.select(*address, "block").distinct()
        names = stored(
            distinct.sortWithinPartitions("h0", "h1", "block").select("h0", "h1", F.monotonically_increasing_id().alias("name")),
            "blocks",
        )
        if names.groupBy("h0", "h1").count().where("count > 1").isEmpty():
            placed = blocks.select("doc_id", "n", "at", *address)
            return placed.join(names, ["h0", "h1"]).select("doc_id", "n", "at", "name")


def _name_pairs(parts: DataFrame) -> DataFrame:
    """Half as many parts for each document, each with the name of a pair of neighbours."""
    side = F.col("at") % 2
    pairs = parts.groupBy("doc_id", "n", F.expr("at div 2").alias("at")).agg(
        F.max(F.when(side == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
    )
    names = _named(pairs.select("left", "right").distinct(), ["left", "right"], "pairs")
    return pairs.join(names, ["left", "right"]).select("doc_id", "n", "at", "name")


def document_names(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, n, name) for (doc_id, text) with distinct ids: texts are equal when both block count ``n`` and ``name`` are."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        texts.select("doc_id", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut).alias("blocks"))
        .select("doc_id", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "block"))
    )
    parts = stored(_name_blocks(blocks), "parts")
    whole = parts.where("n = 1")
    most = parts.agg(F.max("n")).first()[0] or 1
    parts = parts.where("n > 1")
    while most > 1:
        parts, most = stored(_name_pairs(parts), "parts"), (most + 1) // 2
    return whole.unionByName(parts).select("doc_id", "n", "name")


def row_groups(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(row, doc_id, keep_id, group_size, kept) for numbered rows: one with the largest id of each group of equal texts stays."""
    doc = F.col("doc")
    key = F.struct(doc[id_column].alias("id"), "row")
    names = stored(document_names(rows.select(key.alias("doc_id"), lower_ascii(doc[text_column]).alias("text"))), "names")
    groups = names.groupBy("n", "name").agg(F.max("doc_id").alias("keep"), F.count("*").alias("group_size"))
    return names.join(groups, ["n", "name"]).select(
        "doc_id.row",
        F.col("doc_id.id").alias("doc_id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("doc_id.row") == F.col("keep.row")).alias("kept"),
    )


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row of ``docs``."""
    return row_groups(numbered(docs.select(id_column, text_column)), id_column, text_column).drop("row")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    rows = numbered(docs)
    dropped = row_groups(rows, id_column, text_column).where("NOT kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")

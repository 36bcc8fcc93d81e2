"""Spelling variants: rare words grouped with the frequent word they are one edit away from.

Two words are *near* when inserting, deleting or replacing one code point turns
one into the other.  The search is asymmetric.  The longer word gives two
disjoint chunks, its first and its last half; the other word gives its
positional grams of the same size.  One edit leaves one of the chunks whole and
moves it by at most one place, so near words meet in an equi-join of chunks and
grams that lie within one place of each other, and an exact distance check
follows.  Grams that no chunk can meet are not made.

A word's *form* is its most frequent near word, if that is at least ``ratio``
times as frequent.  Following forms leads to the *root* of a group of variants.
Counts grow by that factor at each step, so chains are short, and they are
followed by doubling: each round takes every word twice as far.

Words are runs of letters of the Latin-1 range, with only A-Z lower-cased.
NULL and empty texts have none.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.sources.scratch import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_CHARS = 5
MIN_COUNT = 3
RATIO = 2
_LONG_TEXT = 1_000_000
#: Distinct words that a task counts before it hands them on.
_HELD = 200_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for texts in batches:
        for text in pc.ascii_lower(pc.fill_null(texts.column(0), "")):
            text = text.as_py()
            counts.update(WORD.findall(text) if len(text) < _LONG_TEXT else (m.group() for m in WORD.finditer(text)))
            if len(counts) > _HELD:
                yield batch()
                counts.clear()
    yield batch()


def word_counts(docs: DataFrame, text_column: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of at least ``min_chars`` code points that occur ``min_count`` times or more."""
    found = docs.select(text_column).mapInArrow(_counted, "word string, n long").where(F.char_length("word") >= min_chars)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _pieces(word: Column | str, size: Column, places: Column) -> Column:
    """(at, piece) for the piece of ``size`` code points at each of ``places``."""
    return F.explode(F.transform(places, lambda at: F.struct(at.alias("at"), F.substring(word, at + 1, size).alias("piece"))))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) for every two near words of (word, n), once each; words are distinct and have two code points or more."""
    length = F.char_length("word")
    half = F.floor(F.col("long") / 2).cast("int")
    chunks = (
        words.select("word", "n", length.alias("long"))
        .select("word", "n", "long", _pieces(F.col("word"), half, F.array(F.lit(0), F.col("long") - half)).alias("chunk"))
        .select("word", "n", "long", "chunk.*")
    )
    # The word that gives grams is as long as the one that gives chunks, or one shorter.
    met = F.filter(
        F.sequence(F.lit(0), F.col("own") - half),
        lambda at: (at <= 1) | (at >= F.col("long") - half - 1),
    )
    grams = (
        words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), length.alias("own"))
        .select("other", "other_n", "own", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("long"))
        .select("other", "other_n", "long", _pieces(F.col("other"), half, met).alias("gram"))
        .select("other", "other_n", "long", F.col("gram.at").alias("other_at"), "gram.piece")
    )
    found = chunks.join(grams, ["long", "piece"]).where(
        (F.abs(F.col("at") - F.col("other_at")) <= 1)
        & (F.col("word") != F.col("other"))
        & (F.levenshtein("word", "other", 1) == 1)
    )
    one, two = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    pairs = found.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms from each word ends."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(further, "root", "left_semi").isEmpty():
            return ends
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variant_groups(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n)."""
    words = stored(words, "words")
    pairs = near_pairs(words)
    sides = F.explode(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
        )
    )
    best = (
        pairs.select(sides.alias("s"))
        .select("s.*")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    often = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    ends = roots(judged.where("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

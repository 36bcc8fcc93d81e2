"""Remove lines that many sites repeat.

A line is boilerplate when it occurs on at least ``min_sites`` distinct sites.
Counting sites exactly for every line would keep a set for each; instead one
aggregation keeps a small HyperLogLog sketch per line hash, and sketches merge
on the way.  A line far above the limit by its sketch is taken as boilerplate
and one far below as content.  Lines near the limit are counted exactly.

One occurrence of each boilerplate line stays: the first in the document with
the smallest id.  So text that was only copied around is not lost.

All of this is DataFrame expressions.  Lines are compared after trimming white
space; blank lines always stay.  A NULL site is not counted as a site.  NULL
texts stay NULL.  Rows without an id stay as they are; rows that repeat an id
are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.sources.scratch import numbered, stored

MIN_SITES = 8
#: Relative error of the sketches; 64 registers.
SKETCH_ERROR = 0.14
#: Estimates within this factor of the limit are settled by exact counts.
NEAR = 2.0
#: What is trimmed from lines: ASCII white space.
_BLANKS = " \t\r\x0b\x0c"


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _occurrences(rows: DataFrame) -> DataFrame:
    """(doc, site, at, h0, h1) for each line that isn't blank; ``doc`` is (id, row), h0 and h1 make a 96-bit hash."""
    line = F.btrim("line", F.lit(_BLANKS))
    return (
        rows.where("doc.doc_id IS NOT NULL")
        .select(F.struct("doc.doc_id", "row").alias("doc"), "doc.site", F.posexplode(_lines("doc.text")).alias("at", "line"))
        .where(line != "")
        .select("doc", "site", "at", F.xxhash64(line).alias("h0"), F.hash(line).alias("h1"))
    )


def _without(lines: Column, removed: Column) -> Column:
    """``lines`` without those at the ascending positions ``removed``, put together from the ranges between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda at: at + 1))

    def kept(all_lines: Column) -> Column:
        ends = F.concat(removed, F.array(F.array_size(all_lines)))
        return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(all_lines, a + 1, b - a)))

    # As a lambda's argument the lines are split once, not once for each range.
    return F.element_at(F.transform(F.array(lines), kept), 1)


def boilerplate(occurrences: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(h0, h1, keeper): the lines on ``min_sites`` or more sites and the first document that has them."""
    key = ["h0", "h1"]
    spread = stored(
        occurrences.groupBy(*key)
        .agg(
            F.count("site").alias("n"),
            F.approx_count_distinct("site", SKETCH_ERROR).alias("estimate"),
            F.min("doc").alias("keeper"),
        )
        .where((F.col("n") >= min_sites) & (F.col("estimate") >= min_sites / NEAR)),
        "spread",
    )
    sure = F.col("estimate") >= min_sites * NEAR
    exact = (
        occurrences.join(spread.where(~sure).select(*key), key, "left_semi")
        .select(*key, "site")
        .distinct()
        .groupBy(*key)
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    near = spread.where(~sure).join(exact, key, "left_semi")
    return spread.where(sure).unionByName(near).select(*key, "keeper")


def remove_boilerplate(docs: DataFrame, site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(doc_id, text, lines_removed) for each row of (doc_id, text, site)."""
    rows = numbered(docs.select("doc_id", "text", F.col(site_column).alias("site")))
    occurrences = _occurrences(rows)
    repeated = stored(boilerplate(occurrences, min_sites), "boilerplate")
    found = occurrences.join(repeated, ["h0", "h1"]).select("doc", "at", "h0", "h1", "keeper")
    first = found.where("doc = keeper").groupBy("h0", "h1").agg(F.min("at").alias("first"))
    removed = (
        found.join(first, ["h0", "h1"])
        .where("doc != keeper OR at != first")
        .groupBy("doc.row")
        .agg(F.sort_array(F.collect_set("at")).alias("removed"))
    )
    text = F.array_join(_without(_lines("doc.text"), F.col("removed")), "\n")
    return rows.join(removed, "row", "left").select(
        "doc.doc_id",
        F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(text).alias("text"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("lines_removed"),
    )

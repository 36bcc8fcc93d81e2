"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams in order.  A
text is ranked the same way, and its distance to a profile is the sum over its
n-grams of how far each is out of place; one that the profile lacks counts as
far as the profile is long.  The nearest profile wins, ties going to the
language first in code point order.

Letters are lower-cased, and everything else separates words.  N-grams have one
to three letters, a word's edge counting as one.  A text that is NULL or has no
letter is ``und`` with score 0.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
SAMPLE_DOCS = 3000
_LONG = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as integers, and their counts."""
    found = []
    for start in range(0, len(text or ""), _LONG):
        codes = np.frombuffer(text[start : start + _LONG].lower().encode("utf-32-le"), "<u4")
        codes = np.where(_letters()[codes], codes, 0).astype(np.int64)
        codes = np.r_[0, codes, 0]
        codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
        if len(codes) < 3:
            continue
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        inside = b != 0
        pairs = (codes[:-1] << 21) | codes[1:]
        grams = np.concatenate([b[inside], pairs, ((a << 42) | (b << 21) | c)[inside]])
        found.append(np.unique(grams, return_counts=True))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order, ties by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


class LanguageProfiles:
    """Ranked n-grams of each language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.size = max([1, *map(len, profiles.values())])
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        # The last row stands for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), i] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the greatest one possible."""
        own = ranked(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = (at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] == own)
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = out_of_place.sum(0) / (self.size * len(own))
        nearest = int(np.argmin(distance))
        return self.languages[nearest], float(1 - distance[nearest])


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, profile_size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles of every ``lang`` in ``docs``, each from about ``sample_docs`` documents drawn by hash of their id.

    One count per language and the finished profiles come to the driver.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r["lang"]: sample_docs / r["count"] for r in known.groupBy("lang").count().collect()}
    if not shares:
        return LanguageProfiles({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / float(1 << 53)
    chosen = known.where(chance < share).select("lang", "text")

    def count(batches):
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, n = ngram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": n})

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    rows = grams.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= profile_size).toPandas()
    return LanguageProfiles({lang: own.sort_values("rank")["gram"].to_numpy() for lang, own in rows.groupby("lang")})


class LanguageColumns:
    """Column function of fitted profiles, which are sent to each executor once."""

    def __init__(self, spark: SparkSession, profiles: LanguageProfiles):
        sent = spark.sparkContext.broadcast(profiles)

        def predict(texts: pa.Array) -> pa.Array:
            found = [sent.value.predict(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"]
            )

        self._predict = F.arrow_udf(predict, "lang string, score double")

    def predict(self, text: Column | str) -> Column:
        """Struct of the predicted ``lang`` and its ``score``."""
        return self._predict(text)

"""Text quality without labels: voting heuristics weighed by expectation-maximisation.

Several overlapping heuristics each call a text good or bad or abstain.  How
often they agree tells how accurate each one is: expectation-maximisation
alternates between guessing every text's quality from the votes and estimating
each heuristic's rates from the guesses.  It runs on the counts of vote
patterns over all texts, of which there are at most three to the power of the
number of heuristics.  The resulting probabilities are the labels for a linear
scorer over hashed words and word shapes, which also judges what no heuristic
looks at.

The scorer is fitted on the driver with about ``sample_docs`` texts drawn by
hash of their id.  Texts without words (NULL and empty ones too) score zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from swaplake.llm.words import SpanHashes, segments, word_spans

SAMPLE_DOCS = 6000
FEATURE_BITS = 18

#: For each heuristic, the share up to which it votes good and from which it votes bad.
HEURISTICS = {
    "symbols among characters": (0.05, 0.15),
    "upper case among letters": (0.15, 0.4),
    "words equal to the one before": (0.05, 0.2),
    "words that end in two or more symbols": (0.05, 0.3),
    "words without a letter or digit": (0.05, 0.2),
    "digits among characters": (0.1, 0.3),
    "words that occurred before": (0.6, 0.85),
}
BAD, GOOD, ABSTAIN = 0, 1, 2

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_SPACE = np.isin(_CODES, list(b" \t\n\r\x0b\x0c"))
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE)
#: Letters, capitals and digits become one sign each; symbols stay.
_SHAPE = np.select([_UPPER, _LETTER, _DIGIT], [65, 97, 48], _CODES).astype(np.uint8)


def _shares(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numerators and denominators of the heuristics' shares over one segment."""
    letters = np.r_[0, np.cumsum(_LETTER[codes] | _DIGIT[codes])]
    tail = _SYMBOL[codes[ends - 1]] & _SYMBOL[codes[np.maximum(ends - 2, starts)]] & (ends - starts > 1)
    bare = letters[ends] == letters[starts]
    chars, n = (~_SPACE[codes]).sum(), len(words)
    return np.array(
        [
            (_SYMBOL[codes].sum(), chars),
            (_UPPER[codes].sum(), _LETTER[codes].sum()),
            ((words[1:] == words[:-1]).sum(), n),
            (tail.sum(), n),
            (bare.sum(), n),
            (_DIGIT[codes].sum(), chars),
            (n - len(np.unique(words)), n),
        ],
        float,
    )


def read_text(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' votes on a text, and its hashed features."""
    shares, features = np.zeros((len(HEURISTICS), 2)), []
    for segment in segments((text or "").encode()):
        codes = np.frombuffer(segment, np.uint8)
        starts, ends = word_spans(codes)
        if not len(starts):
            continue
        words = SpanHashes(codes)(starts, ends)
        shares += _shares(codes, starts, ends, words)
        shape = _SHAPE[codes]
        shape = shape[np.r_[True, shape[1:] != shape[:-1]]]
        shapes = SpanHashes(shape)(*word_spans(shape))
        again = np.r_[False, words[1:] == words[:-1]].astype(np.uint64) + np.uint64(3)
        features += [words, shapes * np.uint64(5), shapes * again]
    if not features:
        return np.full(len(HEURISTICS), ABSTAIN), np.zeros(0, np.int32)
    share = shares[:, 0] / np.maximum(shares[:, 1], 1)
    good, bad = np.array(list(HEURISTICS.values())).T
    votes = np.where(share <= good, GOOD, np.where(share >= bad, BAD, ABSTAIN))
    return votes, (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def pack(votes: np.ndarray) -> int:
    return int(votes @ 3 ** np.arange(len(votes)))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """P(good) for each row of votes that occurred ``counts`` times."""
    total = np.maximum(((patterns == GOOD) | (patterns == BAD)).sum(1), 1)
    # Start from the votes' own share, so that "good" keeps its meaning.
    good = np.clip((patterns == GOOD).sum(1) / total, 0.01, 0.99)
    good = np.where((patterns == BAD).any(1), np.minimum(good, 0.4), good)
    for _ in range(rounds):
        logs = np.zeros((len(patterns), 2))
        for side, belief in enumerate((1 - good, good)):
            weight = belief * counts
            logs[:, side] = np.log(weight.sum() + 1)
            for votes in patterns.T:
                rate = (np.bincount(votes, weight, 3) + 1) / (weight.sum() + 3)
                logs[:, side] += np.log(rate[votes])
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return good


class QualityModel:
    """``belief`` maps packed votes to P(good); ``weights`` has one entry per hashed feature and the intercept last."""

    def __init__(self, belief: np.ndarray, weights: np.ndarray):
        self.belief, self.weights = belief, weights

    @classmethod
    def fit(cls, belief: np.ndarray, texts: list[str | None], rounds: int = 80, rate: float = 0.5) -> QualityModel:
        """Logistic regression of the believed labels on feature shares, by gradient steps with per-feature sizes."""
        read = [(votes, features) for votes, features in map(read_text, texts) if len(features)]
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        if not read:
            return cls(belief, weights)
        label = np.array([belief[pack(votes)] for votes, _ in read])
        features = np.concatenate([f for _, f in read])
        lengths = np.array([len(f) for _, f in read])
        first = np.r_[0, np.cumsum(lengths)[:-1]]
        squares = np.full(len(weights), 1e-10)
        for _ in range(rounds):
            logits = np.add.reduceat(weights[features], first) / lengths + weights[-1]
            error = (1 / (1 + np.exp(-logits)) - label) / len(label)
            gradient = np.bincount(features, np.repeat(error / lengths, lengths), len(weights))
            gradient[-1] = error.sum()
            squares += gradient**2
            weights -= rate * gradient / np.sqrt(squares)
        return cls(belief, weights)

    def judge(self, text: str | None) -> tuple[float, float]:
        """The scorer's P(good) and that of the votes alone."""
        votes, features = read_text(text)
        if not len(features):
            return 0.0, 0.0
        return float(1 / (1 + np.exp(-self.weights[features].mean() - self.weights[-1]))), float(self.belief[pack(votes)])


@F.arrow_udf(IntegerType())
def _packed_votes(texts: pa.Array) -> pa.Array:
    return pa.array([pack(read_text(t.as_py())[0]) for t in texts], pa.int32())


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Model from the texts of ``docs`` alone: vote patterns of all of them, words of a sample."""
    rows = docs.groupBy(_packed_votes("text").alias("votes")).count().toPandas()
    belief = np.full(3 ** len(HEURISTICS), 0.5)
    if len(rows):
        packed = rows["votes"].to_numpy()
        patterns = packed[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
        belief[packed] = estimate(patterns, rows["count"].to_numpy(float))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / float(1 << 53)
    sample = docs.where(chance * float(rows["count"].sum()) < sample_docs).select("text").toArrow()
    return QualityModel.fit(belief, sample["text"].to_pylist())


class QualityColumns:
    """Column function of a fitted model, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, model: QualityModel):
        sent = spark.sparkContext.broadcast(model)

        def judge(texts: pa.Array) -> pa.Array:
            found = np.array([sent.value.judge(t.as_py()) for t in texts]).reshape(-1, 2)
            return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["score", "votes"])

        self._judge = F.arrow_udf(judge, "score double, votes double")

    def judge(self, text: Column | str) -> Column:
        """Struct of ``score``, the scorer's P(good), and ``votes``, that of the weighed heuristics."""
        return self._judge(text)

"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but it is sentences that offend.  Each
sentence gets a probability from a linear model over hashed words and word
beginnings, and a document's score is the noisy-or of its sentences: one
offending sentence is enough.  Training follows the gradient of the document
labels through the noisy-or, which leaves the blame with the sentences that
explain it, and these can then be located.

The model is fitted on the driver with at most ``sample_docs`` labelled
documents of each class, drawn by hash; scoring runs over all texts.  NULL and
empty texts have no sentence and score zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.llm.words import SpanHashes, segments, word_spans

THRESHOLD = 0.7
SAMPLE_DOCS = 3000
FEATURE_BITS = 20
#: Bytes that the beginnings of longer words keep.
BEGINNINGS = range(4, 11)
#: Standard errors by which a feature must be over-represented in toxic documents.
EVIDENCE = 3.0
#: And how many times as common it must be there.
LEAST_ODDS = 10.0
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
#: Lower-cased ASCII letters and the bytes of all other characters make up words.
_NO_LETTER = (np.arange(256) < 128) & ~np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))


class Sentences(NamedTuple):
    """Hashed features of a text's sentences: sentence *i* has ``features[first[i]:first[i + 1]]``."""

    features: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_sentences(text: str | None) -> Sentences:
    """Features and byte spans of every sentence that has a word; it ends with ``. ! ?`` or the line."""
    found, offset = [], 0
    for segment in segments((text or "").encode().lower()):
        codes = np.frombuffer(segment, np.uint8)
        starts, ends = word_spans(codes, _NO_LETTER)
        if len(starts):
            hashes = SpanHashes(codes)
            whole = hashes(starts, ends)
            # A word that is no longer than a beginning has itself instead.
            words = np.stack([whole] + [np.where(ends - starts > n, hashes(starts, np.minimum(ends, starts + n)) * np.uint64(3), whole) for n in BEGINNINGS], 1)
            features = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
            stops = np.r_[0, np.cumsum(_SENTENCE_ENDS[codes])]
            stop = np.flatnonzero(np.r_[stops[starts[1:]] > stops[ends[:-1]], True])
            begin = np.r_[0, stop[:-1] + 1]
            found.append((features, np.diff(stop, prepend=-1), starts[begin] + offset, ends[stop] + offset))
        offset += len(segment)
    if not found:
        none = np.zeros(0, np.int64)
        return Sentences(np.zeros(0, np.int32), none, none, none)
    features, words, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Sentences(features.ravel(), np.r_[0, np.cumsum(words)[:-1]] * features.shape[1], starts, ends)


def _log_clean(logits: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences."""
    return -np.logaddexp(0, logits)


def _telling(read: list[Sentences], toxic: np.ndarray) -> np.ndarray:
    """Whether each feature is far more common in toxic documents than in clean ones, and not by chance.

    The others keep weight zero; else rare words of toxic documents would take the blame.
    """
    found, everywhere = np.zeros((2, 1 << FEATURE_BITS))
    for sentences, label in zip(read, toxic):
        own = np.unique(sentences.features)
        everywhere[own] += 1
        found[own] += label
    expected = everywhere * toxic.mean()
    odds = found * (1 - toxic).sum() >= LEAST_ODDS * (everywhere - found) * toxic.sum()
    return odds & (found - expected > EVIDENCE * np.sqrt(expected + 1))


def _evidence(read: list[Sentences], telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Telling features, the sentence that has each, and the document of each of these sentences."""
    features, owners, documents = [], [], []
    for i, sentences in enumerate(read):
        at = np.flatnonzero(telling[sentences.features])
        suspects, owner = np.unique(np.searchsorted(sentences.first, at, "right"), return_inverse=True)
        features.append(sentences.features[at])
        owners.append(owner + len(documents))
        documents += [i] * len(suspects)
    return np.concatenate(features), np.concatenate(owners), np.array(documents, int)


class ToxicityModel:
    """``weights`` has one entry per hashed feature and the intercept last."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, texts: list[str | None], labels: np.ndarray, importance: np.ndarray, rounds: int = 200, rate: float = 0.3) -> ToxicityModel:
        """Gradient steps with per-feature step sizes on the noisy-or likelihood of the document labels."""
        read = [(s, y, i) for s, y, i in zip(map(read_sentences, texts), labels, importance) if len(s.first)]
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[-1] = -4.0
        if not read:
            return cls(weights)
        toxic = np.array([y for _, y, _ in read], float)
        importance = np.array([i for _, _, i in read], float)
        importance /= importance.sum()
        telling = _telling([s for s, _, _ in read], toxic)
        features, owner, documents = _evidence([s for s, _, _ in read], telling)
        used, features = np.flatnonzero(telling), (np.cumsum(telling) - 1)[features]
        fitted = np.r_[np.zeros(len(used)), weights[-1]]
        squares = np.full(len(fitted), 1e-6)
        for _ in range(rounds):
            logits = np.bincount(owner, fitted[features], len(documents)) + fitted[-1]
            clean = np.exp(np.bincount(documents, _log_clean(logits), len(read)))
            # d loss / d logit: p for clean documents, p * (1 - 1 / P(document is toxic)) for toxic ones.
            blame = importance * np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
            step = blame[documents] * np.exp(-np.logaddexp(0, -logits))
            gradient = np.bincount(features, step[owner], len(fitted)) + 1e-5 * fitted
            gradient[-1] = step.sum()
            squares += gradient**2
            fitted -= rate * gradient / np.sqrt(squares)
        weights[used], weights[-1] = fitted[:-1], fitted[-1]
        return cls(weights)

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        """P(offending); zero for sentences without any word that tells toxic documents from clean ones."""
        if not len(sentences.first):
            return np.zeros(0)
        evidence = np.add.reduceat(self.weights[sentences.features], sentences.first)
        return np.where(evidence != 0, np.exp(-np.logaddexp(0, -evidence - self.weights[-1])), 0.0)

    def score(self, text: str | None) -> float:
        return float(1 - np.prod(1 - self.sentence_scores(read_sentences(text))))

    def offending(self, text: str | None, threshold: float = 0.5) -> list[str]:
        """The sentences that score ``threshold`` or more."""
        sentences = read_sentences(text)
        data = (text or "").encode()
        worst = np.flatnonzero(self.sentence_scores(sentences) >= threshold)
        return [data[sentences.starts[i] : sentences.ends[i]].decode() for i in worst]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(text, label, importance) of about ``size`` documents of each class, drawn by hash of their id.

    ``importance`` is the number of labelled documents that each one stands for.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    importance = F.when(F.col("label") == 1, max(1.0, counts.get(1, 0) / size)).otherwise(max(1.0, counts.get(0, 0) / size))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / float(1 << 53)
    chosen = known.withColumn("importance", importance).where(chance * F.col("importance") < 1)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "importance")


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Model from the documents whose ``toxic`` label is 0 or 1."""
    rows = labelled_sample(docs, labels, "toxic", sample_docs).toArrow().to_pydict()
    return ToxicityModel.fit(rows["text"], np.array(rows["label"]), np.array(rows["importance"]))


class ToxicityColumns:
    """Column functions of a fitted model, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, model: ToxicityModel):
        sent = spark.sparkContext.broadcast(model.weights)

        def score(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(sent.value)
            return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

        def offending(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(sent.value)
            return pa.array([model.offending(t.as_py()) for t in texts], pa.list_(pa.string()))

        self._score = F.arrow_udf(score, "double")
        self._offending = F.arrow_udf(offending, "array<string>")

    def score(self, text: Column | str) -> Column:
        return self._score(text)

    def offending(self, text: Column | str) -> Column:
        return self._offending(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, columns unchanged."""
    columns = ToxicityColumns(docs.sparkSession, fit(docs, labels, sample_docs))
    return docs.where(columns.score("text") < threshold)

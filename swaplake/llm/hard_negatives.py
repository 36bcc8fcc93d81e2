"""Hard negatives: rows of another label that score nearly as high as an anchor's best rows of its own label.

Vectors are compared as integers, each component x as floor(``scale`` * x), by
inner product.  Higher scores come first, ties by smaller id.  An anchor's
positives are its first rows of the same label; for each of them, the negatives
are the first rows of other labels that score at most as much as the positive
and at least ``percent`` hundredths of it.

Search.  Every row is stored with its angles to a few reference directions, and
rows are laid out by nearest direction, label and angle.  By the triangle
inequality, the angles of an anchor and of a window of neighbouring rows give an
interval for the cosine between them, and the lengths of the vectors turn it
into bounds of the score, widened by more than rounding can cost.  Only windows
whose bounds reach into the wanted range, above the worst of the best rows found
so far, are scored exactly.  The directions come from a bounded sample; they
decide how much is skipped, never what is found.

Anchors are searched for in blocks of bounded size against all rows.

Rows without an id, a label or a vector, and vectors with a NULL or non-finite
component or of a length of 2**31 or more as integers, take no part.  Shorter
vectors count as ending in zeros.  Of rows that repeat an id, one with the least
label takes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaplake.sources.scratch import stored

SCALE = 256
PERCENT = 80
BEST = 5
ANCHORS_AT_ONCE = 8192
WINDOW_ROWS = 512
DIRECTIONS = 8
#: Rows among which the reference directions are chosen.
DIRECTION_SAMPLE = 2000
_ANY = 1 << 62


def whole_numbers(vector: Column | str, scale: int = SCALE) -> Column:
    """The vector as packed 32-bit integers; NULL if it can't take part."""

    def of(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors:
            items = None
            if vector.is_valid:
                items = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(float))
                # Comparison with NaN is false, so this also leaves out missing and non-finite components.
                items = items.astype("<i4").tobytes() if (items**2).sum() < 2.0**62 else None
            found.append(items)
        return pa.array(found, pa.binary())

    return F.arrow_udf(of, "binary")(vector)


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in vectors), "<i4").reshape(len(vectors), width).astype(float)


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1), -1, 1))


def spread_directions(vectors: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors of ``vectors``, each as far as possible from those chosen before it."""
    vectors = vectors[vectors.any(1)]
    if not len(vectors):
        return np.zeros((0, vectors.shape[1]))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def laid_out(vectors: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """(id, label, items, angles) stored so that near rows of one label lie together, and the directions."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(DIRECTION_SAMPLE).select("items").toArrow()
    directions = spread_directions(_matrix(sample["items"].to_pylist(), width))

    def placed(items: pa.Array) -> pa.Array:
        angles = _angles(_matrix(items.to_pylist(), width), directions)
        if not len(directions):
            angles = np.full((len(items), 1), np.pi / 2)
        columns = [pa.array(angles.argmin(1), pa.int32()), pa.array(angles.min(1)), pa.array([a.tobytes() for a in angles], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["nearest", "angle", "angles"])

    place = F.arrow_udf(placed, "nearest int, angle double, angles binary")
    rows = vectors.select("id", "label", "items", place("items").alias("at")).select("id", "label", "items", "at.*")
    order = ["nearest", "label", "angle", "id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.select("id", "label", "items", "angles"), "vectors-by-angle"), directions


class Anchors(NamedTuple):
    """A block of anchors; each wants the best rows in some ranges of scores, ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products.  Floats are exact while no sum can reach 2**53."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2.0**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_rows(anchors: Anchors, same_label: bool, best: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, place, id, score): for every anchor and its range number ``place``, the best of the rows read."""
    lengths = np.linalg.norm(anchors.vectors, axis=1)
    least = anchors.low.copy()
    found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, WINDOW_ROWS):
            ids, labels, items, angles = batch.slice(start, WINDOW_ROWS).columns
            ids, labels = ids.to_numpy(), labels.to_numpy()
            rows = _matrix(items.to_pylist(), anchors.vectors.shape[1])
            angles = np.frombuffer(b"".join(angles.to_pylist())).reshape(len(ids), -1)
            low, high = score_bounds(anchors.angles, lengths, angles, np.linalg.norm(rows, axis=1))
            wanted = ((high[:, None] >= least) & (low[:, None] <= anchors.high)).any(1)
            if same_label:
                wanted &= np.isin(anchors.labels, labels)
            chosen = np.flatnonzero(wanted)
            if not len(chosen):
                continue
            scores = _scores(anchors.vectors[chosen], rows)
            right = (anchors.labels[chosen, None] == labels) == same_label
            right &= anchors.ids[chosen, None] != ids
            for place in range(least.shape[1]):
                fit = right & (scores >= least[chosen, place, None]) & (scores <= anchors.high[chosen, place, None])
                for i in np.flatnonzero(fit.any(1)):
                    key = int(chosen[i]), place
                    before = found.get(key, (ids[:0], scores[0, :0]))
                    own_ids, own = np.r_[before[0], ids[fit[i]]], np.r_[before[1], scores[i, fit[i]]]
                    order = np.lexsort((own_ids, -own))[:best]
                    found[key] = own_ids[order], own[order]
                    if len(order) == best:
                        least[key] = own[order[-1]]
    if found:
        sizes = [len(own) for _, own in found.values()]
        at, place = np.repeat(np.array(list(found)), sizes, axis=0).T
        ids, scores = (np.concatenate(x) for x in zip(*found.values()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors.ids[at], place.astype(np.int32), ids, scores)], ["anchor", "place", "id", "score"])


def score_bounds(angles: np.ndarray, lengths: np.ndarray, window: np.ndarray, window_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a window."""
    nearest, furthest = window.min(0), window.max(0)
    apart = np.maximum(nearest - angles, angles - furthest).max(1).clip(0)
    reach = (angles + furthest).min(1).clip(None, np.pi)
    shortest, longest = window_lengths.min(), window_lengths.max()
    low, high = np.cos(reach), np.cos(apart)
    slack = 1e-6 * lengths * longest + 1
    return (
        low * lengths * np.where(low > 0, shortest, longest) - slack,
        high * lengths * np.where(high > 0, longest, shortest) + slack,
    )


def _first(rows: DataFrame, best: int) -> DataFrame:
    """The best rows of each anchor and place over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: int = SCALE,
    percent: int = PERCENT,
    best: int = BEST,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds."""
    spark = vectors.sparkSession
    known = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(label_column).cast("long").alias("label"), whole_numbers(vector_column, scale).alias("items"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"),
    )
    usable = stored(known.where("row.items IS NOT NULL").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    size = usable.agg(F.max(F.octet_length("items")).alias("bytes"), F.count_if("anchor").alias("anchors")).first()
    width = (size["bytes"] or 0) // 4
    rows, directions = laid_out(usable, width)
    blocks = max(1, -(-size["anchors"] // anchors_at_once))
    found = []
    for block in range(blocks):
        own = usable.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "items").toArrow()
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        matrix = _matrix(own["items"].to_pylist(), width)
        angles = _angles(matrix, directions) if len(directions) else np.full((len(ids), 1), np.pi / 2)

        def search(low: np.ndarray, high: np.ndarray, same_label: bool) -> DataFrame:
            sent = spark.sparkContext.broadcast(Anchors(ids, labels, matrix, angles, low, high))
            partial = rows.mapInArrow(
                lambda batches: best_rows(sent.value, same_label, best, batches), "anchor long, place int, id long, score long"
            )
            return stored(_first(partial, best), "best-rows")

        everything = np.full((len(ids), 1), _ANY)
        positives = search(-everything, everything, True)
        ranges = positives.select("anchor", "rank", "score").toArrow()
        high = np.full((len(ids), best), -_ANY)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, ranges["anchor"].to_numpy(), sorter=order)]
        high[at, ranges["rank"].to_numpy() - 1] = ranges["score"].to_numpy()
        low = np.where(high == -_ANY, _ANY, _share(high, percent))
        negatives = search(low, high, False)
        found.append(
            positives.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(negatives.withColumnRenamed("score", "negative_score"), ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", "negative_score")
        )
    return reduce(DataFrame.unionByName, found)


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """The least integers that are ``percent`` hundredths of ``scores`` or more, without leaving 64 bits."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent - (-rest * percent // 100)

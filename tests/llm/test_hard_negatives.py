import math
import random

import numpy as np
from pyspark.sql import functions as F

from swaplake.llm.hard_negatives import mine, score_bounds, spread_directions

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def mined_by_definition(rows, is_anchor, percent=80, best=5):
    known = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            known[i] = min(row, known.get(i, row))
    score = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1]))
    found = set()
    for a in filter(is_anchor, known):
        ranked = sorted((-score(a, b), b) for b in known if b != a)
        for s, p in [(s, p) for s, p in ranked if known[p][0] == known[a][0]][:best]:
            fits = [(t, n) for t, n in ranked if known[n][0] != known[a][0] and percent * -s <= 100 * -t <= 100 * -s]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fits[:best], 1)}
    return found


def made_up_vectors(count, seed, dims=6):
    """Clusters, copies, ties, and vectors of very different lengths."""
    rnd = random.Random(seed)
    rows, centre = [], None
    for i in range(count):
        if centre is None or rnd.random() < 0.2:
            centre = [rnd.gauss(0, 1) for _ in range(dims)]
        spread, length = rnd.choice([0, 0, 0.05, 0.5]), rnd.choice([1, 1, 1, 0.01, 300])
        rows.append((i, [length * (x + spread * rnd.gauss(0, 1)) for x in centre], rnd.choice([0, 0, 0, 1, 2]), i))
    return rows


def test_mining_matches_brute_force(spark):
    rows = made_up_vectors(600, 1)
    expected = mined_by_definition(rows, lambda i: i % 20 == 0)
    table = spark.createDataFrame(rows, SCHEMA)
    assert len(expected) > 100
    for anchors_at_once in (8192, 11):
        got = [tuple(r) for r in mine(table, F.col("vec_id") % 20 == 0, anchors_at_once=anchors_at_once).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = made_up_vectors(60, 2)
    rows += [(100, [nan] * 6, 0, 0), (101, [inf] + [1.0] * 5, 0, 0), (102, None, 0, 0), (103, [1.0, None], 1, 0), (104, [1.0] * 6, None, 0)]
    rows += [(None, [1.0] * 6, 0, 0), (105, [0.0] * 6, 0, 0), (106, [1.0] * 3 + [0.0] * 3, 1, 0), *rows[:9]]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in mine(table, F.col("vec_id") % 5 == 0).collect()}
    assert got == mined_by_definition(rows, lambda i: i % 5 == 0)
    assert mine(table.where("false"), F.lit(True)).count() == 0


def test_scores_lie_within_bounds():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(400, 5)) * 10.0 ** rng.integers(0, 6, (400, 1)))
    rows[::3] = rows[0] * 2
    directions = spread_directions(rows, 4)
    lengths = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ directions.T / np.maximum(lengths, 1)[:, None], -1, 1))
    for start in range(0, 400, 20):
        window = slice(start, start + 20)
        low, high = score_bounds(angles, lengths, angles[window], lengths[window])
        scores = rows @ rows[window].T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()

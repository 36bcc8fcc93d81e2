"""Pool scores against the solution of their equations."""

import numpy as np
import pytest

from swaplake.operators.ranking import node_influence
from swaplake.plans.influence import pool_influence, route_links


def solved(n: int, links: dict[tuple[int, int], float], damping: float = 0.85) -> np.ndarray:
    moves = np.zeros((n, n))
    for (a, b), weight in links.items():
        moves[b, a] = weight
    totals = moves.sum(0)
    moves = np.where(totals > 0, moves / np.where(totals > 0, totals, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))


def test_scores_solve_their_equations(spark):
    rng = np.random.default_rng(3)
    graphs = {
        "random": (40, {(int(a), int(b)): float(w) for a, b, w in rng.integers(1, 40, (90, 3))}),
        "two steps": (3, {(0, 1): 5.0, (0, 2): 1.0}),
        "no links": (2, {}),
        "alone": (1, {(0, 0): 2.0}),
    }
    nodes = spark.createDataFrame([(g, i) for g, (n, _) in graphs.items() for i in range(n)], "g string, node long")
    links = spark.createDataFrame([(g, a, b, w) for g, (_, ls) in graphs.items() for (a, b), w in ls.items()], "g string, src long, dst long, weight double")
    got = {(r.g, r.node): r.score for r in node_influence(nodes, links, "g").collect()}
    for g, (n, ls) in graphs.items():
        assert [got[g, i] for i in range(n)] == pytest.approx(solved(n, ls).tolist(), rel=1e-3)
    assert node_influence(nodes.where("false"), links.where("false"), "g").count() == 0


def test_hops_without_a_pool_link_nothing(spark):
    rows = [("n", [1, 2, None, 3, 3]), ("n", [1, 2]), ("n", [4]), ("n", []), ("n", None)]
    got = route_links(spark.createDataFrame(rows, "network string, route array<long>")).collect()
    assert sorted((r.src, r.dst, r.weight) for r in got) == [(1, 2, 2), (3, 3, 1)]


def test_scores_of_each_network_add_up(spark, sf001):
    totals = pool_influence(spark, sf001).groupBy("network").sum("score").collect()
    assert len(totals) == 5 and all(r[1] == pytest.approx(1) for r in totals)

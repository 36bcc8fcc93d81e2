"""Connected components agree with a union-find over the same edges."""

import random

from swaplake.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    node_rows, edge_rows, expected = [], [], {}
    for g in ("x", "y"):
        nodes = rnd.sample(range(1, 400), 120)
        edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
        chain = sorted(nodes)[:30]
        edges += list(zip(chain, chain[1:]))
        node_rows += [(g, n) for n in nodes]
        edge_rows += [(g, a, b) for a, b in edges if a != b]
        expected.update({(g, n): c for n, c in union_find(nodes, [(a, b) for a, b in edges if a != b]).items()})
    nodes = spark.createDataFrame(node_rows, "grp string, node bigint")
    edges = spark.createDataFrame(edge_rows, "grp string, src bigint, dst bigint")
    got = {(r.grp, r.node): r.component for r in connected_components(nodes, edges, group="grp").collect()}
    assert got == expected


def test_shuffled_chain_and_large_star(spark):
    rnd = random.Random(5)
    chain = rnd.sample(range(10, 10**6), 2000)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])] + [("star", 7, n) for n in range(100, 5100)]
    nodes = [("chain", n) for n in chain] + [("star", 7)] + [("star", n) for n in range(100, 5100)]
    got = connected_components(
        spark.createDataFrame(nodes, "grp string, node bigint"),
        spark.createDataFrame(edges, "grp string, src bigint, dst bigint"),
        group="grp",
    )
    sizes = {(r.grp, r.component): r["count"] for r in got.groupBy("grp", "component").count().collect()}
    assert sizes == {("chain", min(chain)): 2000, ("star", 7): 5001}

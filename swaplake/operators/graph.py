"""Connected components of an undirected graph held in DataFrames.

Two steps alternate until the links stop changing.  The *large-star* step
links every neighbour greater than a node to the least node around it; the
*small-star* step does the same for the neighbours below.  Both keep the
components as they are while pulling every node towards the least one, so long
chains shrink by a factor each round instead of by one link, and at the end
each node is linked straight to the least node of its component.

The least neighbour comes from a partially aggregated ``min`` and is joined
back to the links, so a hub never becomes a list in one task and adaptive
execution can split its partition.  Each round's links are written to the
shared folder and read back, which keeps plans and size estimates short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.sources.scratch import stored


def _pull_to_least(links: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``m``, the least of node ``a`` and its neighbours ``b``, to every link."""
    least = links.groupBy(*keys, "a").agg(F.min("b").alias("m"))
    return links.join(least, [*keys, "a"]).withColumn("m", F.least("a", "m"))


def _large_star(links: DataFrame, keys: list[str]) -> DataFrame:
    both = links.unionByName(links.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    return _pull_to_least(both, keys).where("b > a").select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """``links`` point from the greater node ``a`` to the lesser ``b``."""
    pulled = _pull_to_least(links, keys)
    ends = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
    return pulled.select(*keys, ends.alias("link")).select(*keys, "link.*").where("a > b").distinct()


def component_links(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., a, b): every linked node ``a`` with the least node ``b`` of its component.

    ``edges`` has (keys..., src, dst).  The least node itself, and nodes without
    links, have no row.  Links with a NULL end are ignored.
    """
    keys = keys or []
    links = stored(
        edges.where("src != dst")
        .select(*keys, F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64(*keys, "a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links
        seen = state
        links = stored(_small_star(_large_star(links, keys), keys), "links")


def connected_components(nodes: DataFrame, edges: DataFrame, *, group: str) -> DataFrame:
    """Label each node with the least node id of its component within its ``group``.

    ``nodes`` has columns (group, node); ``edges`` has (group, src, dst).
    Returns (group, node, component).
    """
    labels = component_links(edges, [group]).select(group, F.col("a").alias("node"), F.col("b").alias("least_node"))
    return (
        nodes.select(group, "node")
        .distinct()
        .join(labels, [group, "node"], "left")
        .select(group, "node", F.coalesce("least_node", "node").alias("component"))
    )

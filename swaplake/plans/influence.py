"""How much each network's routing depends on each pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.operators.ranking import node_influence
from swaplake.plans import inputs
from swaplake.sources.scratch import stored


def route_links(routes: DataFrame) -> DataFrame:
    """(network, src, dst, weight): how often one pool is the hop right after another in (network, route).

    A hop without a pool links nothing.
    """
    hops = F.transform(
        F.slice("route", 1, F.greatest(F.array_size("route") - 1, F.lit(0))),
        lambda pool, i: F.struct(pool.alias("src"), F.element_at("route", i + 2).alias("dst")),
    )
    pairs = routes.select("network", F.explode(hops).alias("hop")).select("network", "hop.src", "hop.dst")
    return pairs.where("src IS NOT NULL AND dst IS NOT NULL").groupBy("network", "src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pool_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every pool within its network, counting the importance of the pools that lead to it."""
    pools = F.transform(F.col("market_execution_json.pool.split_swaps.swap_route"), lambda route: route["pool_id"])
    latest = inputs.latest_projection(spark, tables_dir, routes=pools)
    # Pools and links both come from the routes; stored, the latest versions are found once.
    routes = stored(latest.select("network", F.explode("routes").alias("route")), "routes")
    nodes = routes.select("network", F.explode("route").alias("node")).where("node IS NOT NULL").distinct()
    scores = node_influence(nodes, stored(route_links(routes), "links"), "network")
    return scores.select("network", F.col("node").alias("pool_id"), "score")

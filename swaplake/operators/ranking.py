"""Importance of nodes in weighted directed graphs (PageRank), for many separate graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.sources.fs import delete_own
from swaplake.sources.scratch import scratch_folder, stored

DAMPING = 0.85
MAX_ROUNDS = 250


def node_influence(nodes: DataFrame, links: DataFrame, group: str, precision: float = 1e-3, damping: float = DAMPING) -> DataFrame:
    """(group, node, score) of each distinct (group, node), with scores that add up to 1 per group.

    ``links`` has distinct (group, src, dst) with a positive ``weight``.  A node
    hands its score on in proportion to the weights of its links; one without
    links hands it to all nodes of its group alike.  Rounds are repeated until no
    score can be further than the share ``precision`` from the solution.

    Each round is written to the shared folder, so a lost executor repeats
    one round at most, and the round before is then removed.
    """
    spark = nodes.sparkSession
    total = links.groupBy(group, "src").agg(F.sum("weight").alias("total"))
    shares = stored(
        links.join(total, [group, "src"]).select(group, F.col("src").alias("node"), "dst", (F.col("weight") / F.col("total")).alias("share")),
        "shares",
    )
    sizes = nodes.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    scores = stored(nodes.join(sizes, group).select(group, "node", "n", (1 / F.col("n")).alias("score")), "scores")
    before = None
    for _ in range(MAX_ROUNDS):
        passed = (
            scores.join(shares, [group, "node"])
            .groupBy(group, F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        )
        # What nodes without links hold is what is missing from the whole.
        kept = passed.groupBy(group).agg(F.sum("passed").alias("kept"))
        received = F.coalesce("passed", F.lit(0.0)) + (1 - F.coalesce("kept", F.lit(0.0))) / F.col("n")
        folder = scratch_folder(spark, "scores")
        (
            scores.join(passed, [group, "node"], "left")
            .join(kept, group, "left")
            .select(group, "node", "n", ((1 - damping) / F.col("n") + damping * received).alias("score"), F.col("score").alias("old"))
            .write.parquet(folder)
        )
        new = spark.read.parquet(folder)
        # The rounds to come change a group by at most this sum; no score is below (1 - damping) / n.
        change = F.sum(F.abs(F.col("score") - F.col("old"))) * damping / (1 - damping)
        worst = new.groupBy(group).agg((change * F.max("n") / (1 - damping)).alias("error")).agg(F.max("error")).first()[0]
        scores = new.select(group, "node", "n", "score")
        if before:
            delete_own(spark, before)
        before = folder
        if worst is None or worst <= precision:
            return scores.select(group, "node", "score")
    raise RuntimeError(f"scores did not settle in {MAX_ROUNDS} rounds")

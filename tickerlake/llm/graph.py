"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes of one component share their root.

    Each round merges every node into the neighbour with the smallest random
    rank, if that is below its own, and draws the links between merged nodes
    anew. Ranks change from round to round, so the number of nodes with links
    shrinks by a constant factor whatever the graph's shape. Every round is
    written down, which cuts the lineage.
    """
    edges = materialize(edges.where("a <> b"))
    roots = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.xxhash64("b", F.lit(turn))
        best = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("best"))
        merged = materialize(best.select(
            F.col("a").alias("node"),
            F.when(F.col("best.rank") < F.xxhash64("a", F.lit(turn)), F.col("best.b")).otherwise(F.col("a")).alias("into")))
        if roots is None:
            roots = merged.select("node", F.col("into").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            roots = materialize(roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root")))
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        edges = materialize(edges.join(left, "a").join(right, "b")
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots

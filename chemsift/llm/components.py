"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.runtime import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node of its component.

    ``links`` has columns a and b.  Two steps alternate until nothing changes:
    each node passes its smallest neighbour first to its larger neighbours, then
    to its smaller ones.  Links only ever move to smaller nodes, so paths shrink
    fast and no step holds a component in one task.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # Larger neighbours of every node move to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        # Smaller neighbours of every node, and the node itself, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.where("a != b").unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now

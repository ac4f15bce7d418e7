"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.staging import Staging


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``(node, component)`` for every node with an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and nulls do not matter. The component is its smallest node. Minimums are
    combined before each shuffle, and a hub's edges join to one row, so a node
    with a third of all edges is split by adaptive execution.
    """
    first, second = edges.columns
    pairs = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct()
    pairs = staging.save(pairs)
    while True:
        pairs = staging.save(_small_star(_large_star(pairs)))
        # Done once every node has one link and no centre is linked further.
        nodes = pairs.select("a").union(pairs.select("b").distinct())
        if nodes.groupBy("a").count().where("count > 1").isEmpty():
            break
    tops = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)

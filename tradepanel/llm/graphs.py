"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge from a node, with the lowest of the node and its neighbours."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(lowest, "a")


def components(edges: DataFrame) -> DataFrame:
    """Node and component (its lowest node) of each node that has an edge.

    edges: columns a and b. Neighbours are moved to the lowest node they know, in turn
    from larger and from smaller nodes, until every node points at the lowest of its
    component. Each round is written to the checkpoint folder.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        moved = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = moved.unionByName(small.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        last, mark = mark, state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            return state.unionByName(state.select(F.col("b").alias("a"), "b")).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import store


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours (column ``b``) to the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of all nodes of ``edges``, whose columns ``a`` and ``b`` are never null.

    Each round links larger neighbours, then smaller ones, to the least neighbour. Rounds grow with the logarithm of
    the number of nodes, and no task needs all neighbours of a node at once. Each round is a stored table.
    """
    edges = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        joined = _towards_least(large)
        small = joined.select("a", F.col("to").alias("b")).union(joined.select(F.col("b").alias("a"), F.col("to").alias("b")))
        edges = store(small.where("a != b").distinct())

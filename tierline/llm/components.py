"""Connected components of a graph given as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.text import stored


def _downhill(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller; loops go."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to its smallest neighbour. Each component shrinks to a star
    within a number of rounds that grows with the logarithm of its size, and the edge
    table never grows. An empty graph has no nodes.
    """
    edges = stored(_downhill(edges), "edges")
    state, before = _state(edges), None
    while state != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = _downhill(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(edges, "edges")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downhill(moved.unionByName(lowest.withColumnRenamed("low", "b"))), "edges")
        before, state = state, _state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))

"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamdex.llm.common import saved


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``larger_only`` the neighbours above the node are relinked, else the
    node and its neighbours below it. Both keep the components as they are.
    """
    directed = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger_only else edges
    lowest = directed.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = directed.join(lowest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to the smallest node it can reach.

    Returns (node, root) for every node that has an edge to another node. Each
    pass is a few joins over tables no longer than the edges; the number of
    passes grows with the logarithm of the longest chain. Null ends and
    self-links are ignored, and an empty table gives an empty result.
    """
    current = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    mark = None
    while True:
        # A fixed point is a set of stars, so two equal passes end the search.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        mark = now
        current = saved(_towards_minimum(_towards_minimum(current, True), False), "edges")

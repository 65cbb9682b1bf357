"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  Links never outgrow their first number
    by more than a constant, and the rounds grow with the logarithm of the longest path.
    """
    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        """Every link from a node to a neighbour becomes one to the node's smallest one."""
        if larger:
            edges = edges.union(edges.select(F.col("b"), F.col("a")).toDF("a", "b"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        joined = edges.join(least, "a")
        if larger:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(
                joined.select("a", "_least").toDF("a", "b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "component").union(
                edges.select("b", "b")).distinct()
        state = now
        edges = stored(rewired(rewired(edges, larger=True), larger=False), "links")

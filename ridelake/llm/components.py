"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridelake.llm.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every node of the edges (a, b) can reach, itself included: node, component.

    Each step links every neighbour of a node to the smallest node around it, until only stars are left. The
    number of steps grows with the logarithm of the longest path. Edges with a null end are left out; an edge from
    a node to itself adds the node. An empty table gives no rows.
    """
    pairs = edges.select(F.col("a").alias("a"), F.col("b").alias("b")).dropna()
    links = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        links = stored(moved.union(own).where("a >= b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now

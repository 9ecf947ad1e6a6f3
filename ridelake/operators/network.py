"""Zone network analytics: PageRank over the weighted trip graph.

The graph is aggregated first (one row per (pickup, drop-off) pair), so its
size is bounded by zones squared, whatever the trip count. Power iteration
runs as DataFrame joins; every few steps the ranks are checkpointed to the
shared checkpoint folder, which cuts lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.sources.layers import ensure_checkpoint_dir


def trip_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every id seen as pickup or drop-off, and transition probabilities."""
    weights = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    nodes = (weights.select(F.col("src").alias("id"))
             .unionByName(weights.select(F.col("dst").alias("id"))).distinct())
    return nodes, edges


def zone_pagerank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                  max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """PageRank of zones in the trip network, ranks summing to 1.

    r(v) = (1 - d)/N + d * (sum over u of r(u) w(u, v)/W(u) + S/N), where S is
    the rank held by nodes without out-edges. Ranks always sum to 1, so S is
    1 minus the total flow along edges; that total comes from a window over
    the node table (bounded by the number of zones), so each step reads the
    previous ranks once and the plan grows linearly until the next
    checkpoint. Iterates until the L1 change over ``check_every`` steps is
    below ``tol``, then renormalises away rounding drift.
    """
    spark = trips.sparkSession
    ensure_checkpoint_dir(spark)
    nodes, edges = trip_graph(trips)
    nodes = nodes.checkpoint()
    edges = edges.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "LocationID BIGINT, pagerank DOUBLE")
    teleport = (1.0 - damping) / n
    everything = Window.partitionBy()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r"))
    anchor = ranks
    for step in range(1, max_iter + 1):
        flow = (edges.join(ranks.withColumnRenamed("id", "src"), "src")
                .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("flow")))
        inflow = F.coalesce(F.col("flow"), F.lit(0.0))
        ranks = (nodes.join(flow.withColumnRenamed("dst", "id"), "id", "left")
                 .select("id", (F.lit(teleport) + F.lit(damping)
                                * (inflow + (F.lit(1.0) - F.sum(inflow).over(everything)) / F.lit(float(n))))
                         .alias("r")))
        if step % check_every == 0 or step == max_iter:
            ranks = ranks.checkpoint()
            change = (ranks.join(anchor.withColumnRenamed("r", "r0"), "id")
                      .select(F.sum(F.abs(F.col("r") - F.col("r0")))).first()[0])
            anchor = ranks
            if change is not None and change < tol:
                break
    total = F.sum("r").over(everything)
    return (ranks.select(F.col("id").alias("LocationID"), (F.col("r") / total).alias("pagerank"))
            .orderBy(F.desc("pagerank"), "LocationID"))

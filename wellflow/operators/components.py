"""Connected components of an undirected graph with DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which finish in
O(log^2 n) rounds whatever the graph's diameter. Each round is a grouped
minimum and a join; a hub node with many edges is handled by the join's
skew splitting rather than by one task holding its whole neighbourhood.
Each round's edges are written to the shared checkpoint folder, which cuts
the lineage between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellflow.session import materialize


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(m, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    lower = both.where(F.col("dst") <= F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m"))
    out = (lower.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
           .unionByName(m.select("src", F.col("m").alias("dst"))))
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``edges`` has string or numeric columns ``src`` and ``dst``; ``nodes``
    (column ``node``) adds isolated nodes, which form their own components.
    Rounds go on until the edges stop changing.
    """
    e = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst"))
                    .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                    .distinct(), "cc_edges")
    prev = None
    while True:
        e = materialize(_small_star(_large_star(e)), "cc_round")
        sig = e.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.pmod(F.xxhash64("src", "dst"), F.lit(2147483647))).alias("h")).first()
        sig = (sig["n"], sig["h"])
        if sig == prev:
            break
        prev = sig
    # At convergence every component is a star centred on its smallest node.
    labels = (e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
              .unionByName(e.select(F.col("dst").alias("node"), F.col("dst").alias("component")))
              .groupBy("node").agg(F.min("component").alias("component")))
    if nodes is not None:
        labels = (nodes.select("node").distinct().join(labels, "node", "left")
                  .select("node", F.coalesce("component", "node").alias("component")))
    return labels

"""PageRank over the station-to-station trip graph.

Nodes are station names; an edge u -> v (u != v) weighs the number of trips
from u to v. A station with no outgoing trips (dangling) spreads its rank
evenly over all stations, and every station receives ``(1 - d) / N``.

The iteration runs on un-normalised scores ``z <- d * P^T z + 1/N``, which
needs no global sum per step (the dangling mass is left out), so each step
is a join and an aggregation referring to the previous scores once. Its fixed
point is proportional to PageRank with even redistribution of dangling mass,
so one normalisation at the end gives the ranks. Scores are written out
every few steps to cut lineage, which is also when convergence is checked.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from tripflow.functions.names import present_name
from tripflow.sinks.files import forget, written

log = logging.getLogger(__name__)


def trip_graph(valid: DataFrame, dep: str = "departure_name", ret: str = "return_name") -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): named stations, and u -> v transition probabilities w(u,v)/W(u)."""
    named = valid.select(present_name(dep).alias("u"), present_name(ret).alias("v"))
    nodes = (named.select(F.explode(F.array("u", "v")).alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    weights = (named.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
               .groupBy("u", "v").agg(F.count(F.lit(1)).alias("w")))
    out_weight = weights.groupBy("u").agg(F.sum("w").alias("out_w"))
    edges = weights.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("p"))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_steps: int = 1000, check_every: int = 10) -> DataFrame:
    """Ranks (``station_name``, ``rank``), positive and summing to 1.

    One step is one aggregation: each edge sends ``z(u) * p(u, v)`` to ``v``
    and each node sends itself 0, so every node gets a row without a join
    back to the node list. The edges are hash-partitioned by source once and
    kept in memory; the scores come out of the aggregation partitioned the
    same way. Convergence is judged on normalised scores; a graph that doesn't
    converge within ``max_steps`` is an error.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The graph is read at every step.
    nodes = written(nodes, "rank-nodes")
    stored_edges = written(edges, "rank-edges")
    edges = stored_edges.repartition(parts, "u").cache()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("station_name"), F.lit(0.0).alias("rank")).limit(0)
    base = 1.0 / n
    zero_rows = nodes.select("node", F.lit(0.0).alias("_c"))
    previous, previous_total = written(nodes.select("node", F.lit(base).alias("z")), "rank-scores"), 1.0
    try:
        for step in range(check_every, max_steps + 1, check_every):
            scores = previous
            for _ in range(check_every):
                sent = (edges.join(scores.withColumnRenamed("node", "u"), "u")
                        .select(F.col("v").alias("node"), (F.col("z") * F.col("p")).alias("_c")))
                scores = (sent.unionByName(zero_rows).groupBy("node")
                          .agg((F.lit(base) + F.lit(damping) * F.sum("_c")).alias("z")))
            scores = written(scores, "rank-scores")
            # Relative change of normalised scores: |1 - (z0 / z) * (T / T0)|, largest at the
            # extreme ratios, so one aggregation gives the total and the change.
            check = (scores.join(previous.withColumnRenamed("z", "_z0"), "node")
                     .agg(F.sum("z").alias("total"), F.min(F.col("_z0") / F.col("z")).alias("low"),
                          F.max(F.col("_z0") / F.col("z")).alias("high"))
                     .first())
            scale = check.total / previous_total
            change = max(abs(1 - check.low * scale), abs(1 - check.high * scale))
            forget(previous)
            previous, previous_total = scores, check.total
            if change < tol:
                log.info("pagerank converged after %d steps (relative change %.3g)", step, change)
                return previous.select(F.col("node").alias("station_name"), (F.col("z") / previous_total).alias("rank"))
    finally:
        edges.unpersist()
        forget(stored_edges)
        forget(nodes)
    raise RuntimeError(f"pagerank has not converged after {max_steps} steps: relative change {change:.3g}")


def station_flow_rank(valid: DataFrame) -> DataFrame:
    nodes, edges = trip_graph(valid)
    return pagerank(nodes, edges)

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sinks.files import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node > other")
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").filter("other > least").select("other", "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of comparable ids, in any order and with repeats. Both steps
    keep what is connected, and repeating them turns each component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of the component's
    size. Nodes without a link to another node aren't in the result.
    """
    stars, seen = written(_among_smaller(links.toDF("a", "b")), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return stars.toDF("node", "component")
        seen = state
        stars = written(_among_smaller(_towards_smallest(stars)), "links")

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the edges ``a``, ``b``.

    Each round points all neighbours of a node to the smallest of them, first
    the larger neighbours, then the others. Paths shrink by half or more in a
    round, so a few rounds do. Neighbourhoods are only reduced to their minimum,
    never collected, and each round's edges go to the shared checkpoint folder.
    """

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Each ``u`` with its neighbours ``v`` and ``m``, the smallest of u and them."""
        smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        return pairs.join(smallest, "u")

    now = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .distinct())
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Edges now lead from larger to smaller nodes.
        pointed = to_smallest(larger.filter("u != v").distinct())
        now = checkpointed(pointed.select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .union(pointed.select("u", F.col("m").alias("v"))).filter("u != v").distinct())
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v")).distinct())

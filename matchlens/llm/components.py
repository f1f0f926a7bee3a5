"""Connected components of large graphs by alternating star operations.

Each round links every node to the least node around it, first across its larger
neighbours, then across its smaller ones, until nothing changes. Only minima are
aggregated, never the neighbours of a node, and each round is stored, so nodes
with very many links and lost executors do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable


LINKS_PER_TASK = 100_000


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node reachable from it, for nodes of the edges (a, b).

    Links of a node to itself are ignored; nodes that are a component's least node
    are not listed.
    """
    now = durable(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        # A round has no more links than the one before, so their number gives that of the tasks worth starting.
        before, now = state, durable(_small_star(_large_star(now)).coalesce(1 + state[0] // LINKS_PER_TASK))

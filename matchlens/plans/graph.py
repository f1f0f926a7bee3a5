"""PageRank of heroes over the graph of winning against losing heroes.

For every match with a lobby and a decided winner, each hero u of the losing
side and each hero v of the winning side add 1 to the edge weight w(u -> v).
These weights are exactly the opposite-team win counts of
``lineups.hero_pairs`` (w(u -> v) = wins of v against u), so the edge table
has at most heroes x heroes rows whatever the number of matches.

Scores solve s = (1 - d) / N + d * (T s), where T moves from u to v with
probability w(u -> v) / W(u) and from a node without out-edges to every node
with probability 1 / N. Power iteration runs as DataFrame joins and
aggregations over the small edge table, checkpointed every few iterations to
keep plans short, until the largest relative change is below the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ITERATIONS = 400
STEPS_PER_CHECKPOINT = 8


def transition_edges(pairs: DataFrame) -> DataFrame:
    """(src, dst, p): losing hero to winning hero, weights normalised per source."""
    edges = pairs.where(F.col("cross_wins") > 0).select(
        F.col("hero_b").alias("src"), F.col("hero_a").alias("dst"), F.col("cross_wins").cast("double").alias("w")
    )
    out_weight = F.sum("w").over(Window.partitionBy("src"))
    return edges.select("src", "dst", (F.col("w") / out_weight).alias("p"))


def _step(nodes: DataFrame, edges: DataFrame, ranks: DataFrame, n: int, d: float) -> DataFrame:
    # Mass reaching each node along edges; what does not (from nodes without
    # out-edges, and the teleport share) is spread evenly, so scores keep summing to 1.
    flow = edges.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
        F.sum(F.col("p") * F.col("score")).alias("c")
    )
    c = F.coalesce(F.col("c"), F.lit(0.0))
    spread = (F.lit(1.0) - F.lit(d) * F.sum(c).over(Window.partitionBy())) / F.lit(n)
    return nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
        "node", (F.lit(d) * c + spread).alias("score")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, d: float = DAMPING, tol: float = TOLERANCE) -> DataFrame:
    """(node, score) for every node of ``nodes`` (one column ``node``)."""
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    edges = edges.checkpoint(eager=True)
    for _ in range(0, MAX_ITERATIONS, STEPS_PER_CHECKPOINT):
        nxt = ranks
        for _ in range(STEPS_PER_CHECKPOINT):
            nxt = _step(nodes, edges, nxt, n, d)
        nxt = nxt.checkpoint(eager=True)
        change = (
            nxt.join(ranks.withColumnRenamed("score", "old"), "node")
            .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")))
            .first()[0]
        )
        ranks = nxt
        if change is not None and change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {MAX_ITERATIONS} steps")

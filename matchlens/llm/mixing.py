"""Mixing sources to target weights by weighted fair queueing.

The documents of a source queue up in a fixed shuffled order. A document's
virtual finish time is the source's tokens up to its end, divided by the
source's target, so all sources reach their targets at time 1. The mix is all
documents in order of finish time, cut where the total budget is used up. A
source with a target above its own size queues its documents again.

Odd input: a null text or one without words has size 0; a null source is a
source of its own, last in order; repeated rows are separate documents; an empty
table gives an empty mix. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.durable import durable
from matchlens.llm.ordering import ROWS_PER_SLICE, running_total, slice_bits
from matchlens.llm.words import word_count

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_PASSES = 2
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = MOST_PASSES) -> DataFrame:
    """Per source: its number in order, total size and target, from rows of (source, size).

    Targets share ``budget`` times all sizes by weight, and stop at ``passes``
    times the source's size; the excess goes to the others by weight. In order of
    size per weight, the first sources are full; the rest share what remains.
    The table has one row per source, which is small however many documents
    there are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)))
    )
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(budget)
    level = (total - passes * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    room = F.col("source_size") * F.lit(float(passes))
    levelled = named.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < room)
    # From the first source that its share does not fill, all share at that source's level.
    common = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(room, common * F.col("weight")), room)
    return levelled.withColumn("target", target).drop("_level", "_open")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = MOST_PASSES, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its size, its source's size and target, and the ``copies`` that the mix takes.

    ``finish`` is the virtual finish time of the first copy; copy ``k`` follows
    after ``k`` whole passes of the source. The order depends only on the rows
    and ``seed``. ``keep`` names further columns of ``docs`` to carry along.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep)
    ordered = sized.withColumn("_key", F.xxhash64(F.lit(seed), F.col("doc_id"), F.lit("mix")))
    rows = durable(ordered)
    sources = durable(source_targets(rows, weights, budget, passes))
    n_sources, n_rows, wanted = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_docs"), F.lit(0)), F.sum("target")).first()
    small = F.broadcast(sources) if n_sources <= BROADCAST_SOURCES else sources
    joined = rows.join(small.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))).drop("_name", "weight", "n_docs")
    bits = slice_bits(n_rows)
    queued = running_total(joined, "source_no", "_key", ["doc_id", "size"], "size", bits, "_queued")
    queued = durable(queued.withColumn("finish", F.when(F.col("target") > 0, F.col("_queued") / F.col("target")).otherwise(0.0)))

    # Tokens arrive evenly in virtual time, so equal spans of it hold about equal parts of the mix.
    spans = max(1, n_rows // ROWS_PER_SLICE) * 4
    copy = F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("_copy")
    again = F.when(F.col("target") > 0, F.col("_copy") * F.col("source_size") / F.col("target")).otherwise(0.0)
    queue = queued.select("doc_id", "_key", "source_no", "size", "finish", "source_size", "target", copy).withColumn("_at", F.col("finish") + again)
    queue = queue.withColumn("_span", F.floor(F.col("_at") * spans))
    upto = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, 0)
    totals = queue.groupBy("_span").agg(F.sum("size").alias("_sum")).withColumn("_upto", F.sum("_sum").over(upto))
    cut = totals.where(F.col("_upto") > F.lit(float(wanted or 0))).orderBy("_span").select("_span", (F.col("_upto") - F.col("_sum")).alias("_before")).first()
    if cut is None:
        last = F.lit(float("inf"))
    else:
        # Within the span where the budget ends, take documents until the next one would exceed it.
        order = Window.orderBy("_at", "source_no", "_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        edge = queue.where(F.col("_span") == cut["_span"]).withColumn("_total", F.lit(cut["_before"]) + F.sum("size").over(order))
        over = edge.where(F.col("_total") > F.lit(float(wanted))).agg(F.min("_at")).first()[0]
        last = F.lit(over if over is not None else float("inf"))
    taken = sum((F.when(F.col("finish") + F.when(F.col("target") > 0, k * F.col("source_size") / F.col("target")).otherwise(0.0) < last, 1).otherwise(0) for k in range(passes)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target", "finish", taken.alias("copies"), *keep)

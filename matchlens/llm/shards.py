"""Shards of equal size by a k-d tree over document metadata.

Each node of the tree is split at the weighted median of its widest dimension,
so every shard covers a compact range of languages, sources and lengths and all
shards hold nearly the same number of bytes. The median of every node of a level
is found together, by counting bytes in ever finer cells of the dimension; no
node is sorted or gathered.

Odd input: a null text has the size of an empty one; null languages and sources
lie at the start of their axis; rows with equal metadata are told apart by a hash
of the key, so a group of any size can be split; rows without a key are told apart by
their place in the input; rows that repeat a key and a text stay together. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.durable import durable
from matchlens.llm.ordering import running_total, slice_bits

CELL_BITS, ROUNDS, TIE_BITS = 12, 5, 32
BROADCAST_DEPTH = 16


def _axis(name: str) -> Column:
    return F.coalesce(F.crc32(F.col(name).cast("binary")) / F.lit(2.0**32), F.lit(0.0))


def document_axes() -> list[Column]:
    """Positions from 0 to 1 by language, source and length."""
    return [_axis("lang"), _axis("source"), F.least(F.log2("size") / 32, F.lit(0.999))]


def _split(rows: DataFrame, depth: int, n_axes: int) -> DataFrame:
    """One level: every node becomes two of equal weight."""
    near = F.broadcast if depth <= BROADCAST_DEPTH else lambda df: df
    spread = [F.max(F.get("axes", F.lit(i))) - F.min(F.get("axes", F.lit(i))) for i in range(n_axes)]
    nodes = (
        rows.groupBy("node")
        .agg(F.array(*spread).alias("_spread"), (F.sum("size") / 2).alias("_half"))
        .select("node", "_half", (F.array_position("_spread", F.array_max("_spread")) - 1).cast("int").alias("_widest"))
    )
    cell = F.floor(F.get("axes", F.col("_widest")) * F.lit(1 << (CELL_BITS * ROUNDS - TIE_BITS))).cast("long")
    placed = rows.join(near(nodes.select("node", "_widest")), "node").withColumn(
        "_place", F.shiftleft(cell, TIE_BITS) + F.shiftrightunsigned("tie", 64 - TIE_BITS)
    )
    placed = durable(placed.drop("_widest"))
    marks = nodes.select("node", "_half", F.lit(0).cast("long").alias("_prefix"), F.lit(0).cast("long").alias("_below"))
    for shift in range(CELL_BITS * (ROUNDS - 1), -1, -CELL_BITS):
        inside = placed.join(near(marks), "node").where(F.shiftright("_place", shift + CELL_BITS) == F.col("_prefix"))
        cells = inside.groupBy("node", F.shiftright("_place", shift).alias("_cell")).agg(
            F.sum("size").alias("_sum"), F.first("_half").alias("_half"), F.first("_below").alias("_start")
        )
        upto = Window.partitionBy("node").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
        marks = (
            cells.withColumn("_upto", F.col("_start") + F.sum("_sum").over(upto))
            .where(F.col("_upto") >= F.col("_half"))
            .groupBy("node")
            .agg(F.min(F.struct("_cell", (F.col("_upto") - F.col("_sum")).alias("_below"), "_half")).alias("_m"))
            .select("node", F.col("_m._half").alias("_half"), F.col("_m._cell").alias("_prefix"), F.col("_m._below").alias("_below"))
        )
        marks = durable(marks)
    # Where the last place holds half of the weight, it is a node of its own.
    last = placed.groupBy("node").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    alone = (F.col("_place") == F.col("_last")) & (F.col("_prefix") == F.col("_last")) & (F.col("_first") < F.col("_last"))
    upper = ((F.col("_place") > F.col("_prefix")) | alone).cast("int")
    split = placed.join(near(marks.select("node", "_prefix").join(last, "node")), "node").withColumn("node", F.col("node") * 2 + upper)
    return split.drop("_place", "_prefix", "_first", "_last")


def _split_to(rows: DataFrame, target_bytes: int, n_axes: int) -> DataFrame:
    """Split nodes until each holds ``target_bytes`` or less, or a single key; then number them from 0."""
    depth, place = 0, F.shiftrightunsigned("tie", 64 - TIE_BITS)
    while True:
        near = F.broadcast if depth <= BROADCAST_DEPTH else lambda df: df
        large = (F.sum("size") > target_bytes) & (F.min(place) < F.max(place))
        nodes = durable(rows.groupBy("node").agg(large.alias("_large")))
        if not nodes.where("_large").count():
            numbers = nodes.select("node", (F.row_number().over(Window.orderBy("node")) - 1).alias("_number"))
            return rows.join(near(numbers), "node").drop("node").withColumnRenamed("_number", "node")
        marked = rows.join(near(nodes), "node")
        done = marked.where("NOT _large").drop("_large").withColumn("node", F.col("node") * 2)
        rows = durable(_split(marked.where("_large").drop("_large"), depth, n_axes).unionByName(done))
        depth += 1


def shard(docs: DataFrame, target_bytes: int | None = None, n_shards: int | None = None) -> DataFrame:
    """Every document with its size in bytes, text checksum, shard and place in the shard.

    Splits until no shard holds more than ``target_bytes``, unless one document does,
    or into ``n_shards``, a power of two. The size of a document is that of its UTF-8
    text plus one.
    """
    if (target_bytes is None) == (n_shards is None) or (n_shards is not None and (n_shards < 1 or n_shards & (n_shards - 1))):
        raise ValueError("pass either target_bytes, or n_shards as a power of two")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    axes = document_axes()
    tie = F.when(F.col("doc_id").isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64("doc_id", "text_crc32"))
    rows = durable(
        sized.select("doc_id", "size", "text_crc32", F.array(*axes).alias("axes"), tie.alias("tie"), F.lit(0).cast("int").alias("node"))
    )
    n_rows = rows.count()
    if n_shards:
        for depth in range(n_shards.bit_length() - 1):
            rows = _split(rows, depth, len(axes))
    else:
        rows = _split_to(rows.withColumn("node", F.col("node").cast("long")), target_bytes, len(axes))
    rows = durable(rows.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"), "tie", F.lit(1).cast("long").alias("one")))
    placed = running_total(rows, "shard", "tie", ["doc_id"], "one", slice_bits(n_rows), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))

"""Near-duplicate vectors by cross-polytope hashing with two probes and exact checks.

Equal vectors are first taken together. The others meet in hash buckets, where
all pairs are compared by cosine in double precision, block against block, so
a bucket of any size is spread over tasks. A pair that meets in several buckets
counts only in the first. Nothing but counts and spanning links leaves a bucket.

Odd input: vectors that are null, zero, or hold null or non-finite components,
and vectors without a label, link with nothing; vectors of different length do
not link; repeated rows are vectors of their own; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.llm.cross_polytope import buckets
from matchlens.llm.durable import durable
from matchlens.llm.groups import by_group, whole_groups

SIMILAR = 0.93
TABLES, HASHES = 24, 3
BLOCK = 1024


def _slots(x: np.ndarray) -> np.ndarray:
    """The buckets of each row, numbered apart for each table."""
    found = buckets(x.astype(np.float32), TABLES, HASHES)
    return found * TABLES + np.arange(TABLES)[None, :, None]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = [np.frombuffer(v, np.float64) for v in batch.column("vector").to_pylist()]
        slots: list = [None] * len(raw)
        for width in {len(v) for v in raw}:
            rows = [i for i, v in enumerate(raw) if len(v) == width]
            x = np.stack([raw[i] for i in rows])
            for i, own in zip(rows, _slots(x / np.abs(x).max(1, keepdims=True))):
                slots[i] = own.ravel()
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("first", "label", "vector", "copies")), pa.array(slots, pa.list_(pa.int64()))], ["first", "label", "vector", "copies", "slots"])


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least bucket of the first table in which each pair of rows meets."""
    found, open_ = np.full(len(a), -1), np.arange(len(a))
    for table in range(TABLES):
        x, y = a[open_, 2 * table : 2 * table + 2], b[open_, 2 * table : 2 * table + 2]
        common = np.where((x[:, :1] == y) | (x[:, 1:] == y), y, np.iinfo(np.int64).max).min(1)
        met = common < np.iinfo(np.int64).max
        found[open_[met]] = common[met]
        open_ = open_[~met]
        if not len(open_):
            break
    return found


def _links(similar: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "meeting"):
            if t.num_rows < 2:
                continue
            ids, copies, slot, part = (t.column(c).to_numpy() for c in ("first", "copies", "slot", "part"))
            slots = np.stack(t.column("slots").to_numpy())
            x = np.stack([np.frombuffer(v, np.float64) for v in t.column("vector").to_pylist()])
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            close = x @ x.T >= similar
            np.fill_diagonal(close, False)
            if part.min() != part.max():  # a meeting of two blocks compares only across them
                close &= part[:, None] != part[None, :]
            a, b = np.nonzero(close)
            own = _first_common(slots[a], slots[b]) == slot[a]
            n = np.bincount(a[own], copies[b[own]], len(ids)).astype(np.int64)
            root = ids.copy()
            while True:
                least = np.minimum(root, np.where(close, root[None, :], np.iinfo(np.int64).max).min(1))
                if (least == root).all():
                    break
                root = least
            some = np.flatnonzero(close.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(root[some])], ["node", "n", "root"])

    return run


def near_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Per row of (vec_id, embedding, label): links to other rows, and the least ``vec_id`` reachable by links."""
    double = F.col("embedding").cast("array<double>")
    sound = F.forall(double, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(double, lambda v: v != 0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if v is None else np.asarray(v, np.float64).tobytes() for v in batch.column("_v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    valid = F.when(F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull(), double).alias("_v")
    rows = durable(vectors.select("vec_id", "label", valid).mapInArrow(packed, f"vec_id bigint, label {label}, vector binary"))
    distinct = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    hashed = durable(distinct.repartition("label", "vector").mapInArrow(_hashed, f"first bigint, label {label}, vector binary, copies bigint, slots array<bigint>"))

    met = hashed.select("first", "label", F.explode(F.array_distinct("slots")).alias("slot"))
    shared = met.groupBy("label", "slot").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    parts = met.join(shared, ["label", "slot"]).withColumn("_blocks", blocks).withColumn("part", F.pmod(F.xxhash64("first"), F.col("_blocks")).cast("int"))
    grid = parts.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    meeting = F.xxhash64("label", "slot", F.least("part", "_other"), F.greatest("part", "_other")).alias("meeting")
    members = grid.select("first", "slot", "part", meeting).join(hashed.drop("label"), "first")
    found = durable(by_group(members, "meeting").mapInArrow(_links(similar), "node bigint, n bigint, root bigint"))

    links = found.groupBy("node").agg(F.sum("n").alias("_links"))
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = hashed.select("label", "vector", "first", "copies").join(links.withColumnRenamed("node", "first"), "first", "left")
    known = known.join(linked.withColumnRenamed("node", "first"), "first", "left")
    out = rows.join(known, ["label", "vector"], "left")
    return out.select(
        "vec_id",
        (F.coalesce("_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    )

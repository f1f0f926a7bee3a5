"""Near-duplicate documents by HyperMinHash banding and exact checks.

Every whole text becomes a set of word shingles and a HyperMinHash sketch. Equal
sets are taken together first. Sets that share a band of registers may be linked,
which gives candidate groups. Within a group each set is read once more: pairs
with a fair estimated similarity are confirmed on the full sets, unless they are
linked through others already. So thousands of copies need thousands of checks,
not millions.

A candidate group with many or very large sets is cut into chunks that are worked
on apart. The sets with most links of all chunks are then compared with every
chunk; what is still apart from the group's largest part is compared with all of
the group, block by block. No link is lost to the cut.

Odd input: null texts and texts without words have an empty set and link with
nothing; rows that repeat a key are one document; rows without a key stand
alone; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.llm.durable import durable
from matchlens.llm.groups import by_group, whole_groups
from matchlens.llm.hyperminhash import Sketcher, shingles, similarity
from matchlens.llm.text_features import texts_of

WORDS, SIMILAR = 5, 0.8
BANDS, ROWS = 48, 7
CHUNK_SETS, CHUNK_SHINGLES = 1000, 4_000_000
HUBS = 16
BROADCAST_KEYS = 1_000_000
DEALT = ["node", "group", "chunks", "at"]
#: Estimates further below the threshold than this are never links (over five standard errors).
DOUBT = 0.12


def sketched(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, the number of shingles, a 128-bit ``set_id`` (null without words) and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(BANDS, ROWS)
        for batch in batches:
            for part, texts in texts_of(batch):
                sets = [shingles(t, words) for t in texts]
                ids = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                keys = [sketcher.band_keys(sketcher.registers(s)) if len(s) else None for s in sets]
                arrays = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def candidates(sets: DataFrame) -> DataFrame:
    """``node`` and ``group`` of the sets that share a band with others, over chains of such sets."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("_most")).where("least < _most").drop("_most")
    groups = connected_components(banded.join(shared, "band").where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")))
    heads = groups.select(F.col("component").alias("node"), "component").distinct()
    return groups.union(heads).withColumnRenamed("component", "group")


def dealt(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``group``, the group's number of ``chunks`` and the node's own, ``at``."""
    sized = groups.join(sets.select("node", "n_shingles"), "node")
    sizes = sized.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.sum("n_shingles").alias("_shingles"))
    chunks = F.greatest(F.ceil(F.col("_n") / CHUNK_SETS), F.ceil(F.col("_shingles") / CHUNK_SHINGLES)).cast("int")
    return sized.join(sizes.select("group", chunks.alias("chunks")), "group").select("node", "group", "chunks", F.pmod(F.xxhash64("node"), F.col("chunks")).alias("at"))


def _shingled(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(BANDS, ROWS)
        for batch in batches:
            for part, texts in texts_of(batch):
                sets = [shingles(t, words) for t in texts]
                registers = [sketcher.registers(s).tobytes() for s in sets]
                arrays = [*(part.column(c) for c in DEALT), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(registers, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, [*DEALT, "shingles", "registers"])

    return run


def _linked(a: np.ndarray, b: np.ndarray, similar: float) -> bool:
    """Whether two sorted sets are similar enough, exactly."""
    if min(len(a), len(b)) < similar * max(len(a), len(b)) - 1e-9:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= similar * (len(a) + len(b) - both) - 1e-9


def _compare(similar: float):
    """Links within each chunk. Rows with ``asks`` are compared with all others, or, where none has it, all with all.

    ``part`` holds what is known to be linked. Between the asking rows and others,
    emits a link (a, b) wherever two parts meet. Otherwise emits each node with the
    least node that it is linked with in the chunk, and the best connected nodes as
    (node, null) with their likely number of links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "chunk"):
            ids, part = t.column("node").to_numpy(), t.column("part").to_numpy().copy()
            asks = t.column("asks").to_numpy(zero_copy_only=False)
            sets = [np.frombuffer(s, np.uint64) for s in t.column("shingles").to_pylist()]
            registers = np.stack([np.frombuffer(r, np.uint16) for r in t.column("registers").to_pylist()])
            n = np.array([len(s) for s in sets])
            pivots = np.flatnonzero(asks) if asks.any() else np.arange(len(ids))
            fair = lambda p: similarity(registers[p], registers, n[p], n) >= similar - DOUBT
            degree = np.array([fair(p).sum() for p in pivots]) if len(ids) > 2 else np.ones(len(pivots), int)
            links = []
            for p in pivots[np.argsort(-degree, kind="stable")]:
                for other in np.flatnonzero(fair(p) & (part != part[p])):
                    if part[other] != part[p] and _linked(sets[p], sets[other], similar):
                        links.append((ids[p], ids[other], 0))
                        part[part == part[other]] = part[p]
            if not asks.any():
                least = {p: ids[part == p].min() for p in np.unique(part)}
                best = np.argsort(-degree, kind="stable")[:HUBS]
                links = [(i, least[p], 0) for i, p in zip(ids, part) if i != least[p]]
                links += [(ids[pivots[i]], None, int(degree[i])) for i in best]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(3)], ["a", "b", "degree"])

    return run


def _with_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` with ``part``: the least node that each is known to be linked with."""
    known = parts.withColumnRenamed("component", "_part")
    return members.join(known, "node", "left").withColumn("part", F.coalesce("_part", "node")).drop("_part")


def _compared(rows: DataFrame, similar: float) -> DataFrame:
    columns = ["node", "shingles", "registers", "part", "chunk", "asks"]
    return durable(by_group(rows.select(columns), "chunk").mapInArrow(_compare(similar), "a bigint, b bigint, degree bigint"))


def _asked(known: DataFrame, asking: DataFrame, similar: float) -> DataFrame:
    """Links between the ``asking`` nodes, in blocks, and all members of their groups."""
    askers = known.join(asking.distinct(), "node")
    blocks = askers.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / CHUNK_SETS).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("_blocks")).cast("int").alias("_block")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asked = known.join(blocks, "group").withColumn("_block", every(F.col("_blocks"))).withColumn("asks", F.lit(False))
    asks = askers.join(blocks, "group").select("*", block).drop("at").withColumn("at", every(F.col("chunks"))).withColumn("asks", F.lit(True))
    met = asked.unionByName(asks).withColumn("chunk", F.xxhash64("group", "at", "_block"))
    return _compared(met, similar).select("a", "b")


def confirmed(members, plan: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``node`` and ``component`` of the sets of the plan that are linked, as far as their sets are similar enough.

    ``members`` reads the sets of the nodes of a plan, or of a part of it.
    """
    alone = F.lit(False).alias("asks")
    found = _compared(members(plan).select("*", F.col("node").alias("part"), F.xxhash64("group", "at").alias("chunk"), alone), similar)
    parts = found.where("b IS NOT NULL").select(F.col("a").alias("node"), F.col("b").alias("component"))
    large = plan.where("chunks > 1")
    if large.isEmpty():
        return parts

    cut = durable(members(large))
    by_degree = Window.partitionBy("group").orderBy(F.desc("degree"), "node")
    degrees = found.where("b IS NULL").select(F.col("a").alias("node"), "degree")
    hubs = large.join(degrees, "node").withColumn("_rank", F.row_number().over(by_degree)).where(F.col("_rank") <= HUBS)
    links = lambda parts, more: parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    parts = connected_components(links(parts, _asked(_with_parts(cut, parts), hubs.select("node"), similar)))

    placed = _with_parts(large, parts)
    largest = placed.groupBy("group", "part").count().groupBy("group").agg(F.max(F.struct("count", "part")).alias("_m")).select("group", F.col("_m.part").alias("_largest"))
    apart = durable(placed.join(largest, "group").where("part <> _largest").select("node"))
    if apart.isEmpty():
        return parts
    more = _asked(_with_parts(cut, parts), apart, similar)
    return parts if more.isEmpty() else connected_components(links(parts, more))


def near_duplicates(docs: DataFrame, words: int = WORDS, similar: float = SIMILAR) -> DataFrame:
    """Per row of (doc_id, text): ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links."""
    rows = durable(sketched(docs, words))
    found = rows.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
    sets = durable(found.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    plan = durable(dealt(candidates(sets), sets))
    small = plan.count() <= BROADCAST_KEYS

    def members(some: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").alias("node"), "text").join(F.broadcast(some) if small else some, "node")
        once = texts.groupBy(DEALT).agg(F.min("text").alias("text"))
        return once.mapInArrow(_shingled(words), "node bigint, group bigint, chunks int, at bigint, shingles binary, registers binary")

    linked = confirmed(members, plan, similar)
    known = sets.select("set_id", "node").join(linked, "node", "left").select("set_id", F.coalesce("component", "node").alias("_component"))
    return rows.join(known, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))

"""Documents packed into token sequences of fixed length by a grouping genetic algorithm.

Documents become pieces of at most one sequence. Full pieces are sequences of
their own; the others are dealt into blocks of some thousand pieces by a hash.
On each block several islands evolve packings side by side. A crossover takes
well-filled sequences whole from one packing into another, drops the sequences
there that hold the same pieces, exchanges displaced pieces for shorter ones where
that fills a sequence better, and puts the rest where they fit best. After each epoch the best packing of every island moves on to the next
island; in the end the best of the block counts.

Odd input: a null or empty text is a piece with the end token alone; repeated
rows are packed separately; an empty table gives no pieces. Columns other than
the key and the text are ignored.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable
from matchlens.llm.text_features import texts_of
from matchlens.llm.tokens import Encoder

SEQUENCE = 2048
END = 0
BLOCK_PIECES = 8192
ISLANDS = 2
MOST_TASKS = 20_000
EPOCHS = 2
GENERATIONS = 30
WELL_FILLED = 0.995
#: Pieces in a sequence up to which pairs of them are tried for an exchange.
MOST_PAIRED = 8


def pieces(docs: DataFrame, tokenizer_folder: str, length: int = SEQUENCE) -> DataFrame:
    """Every document's token ids and an end token, cut into pieces; only the first may be shorter than ``length``.

    A document of ``length`` tokens or less stays whole. ``start`` counts the
    document's ids before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_folder)
        for batch in batches:
            for part, texts in texts_of(batch):
                rows, of = [], []
                for row, text in enumerate(texts):
                    ids = encoder.encode(text)
                    ids.append(END)
                    first = len(ids) % length or length
                    for piece, end in enumerate(range(first, len(ids) + 1, length)):
                        start = max(0, end - length)
                        of.append(row)
                        rows.append((piece, start, end - start, zlib.crc32(ids[start:end])))
                numbers = np.array(rows, np.int64).reshape(-1, 4)
                arrays = [part.column("doc_id").take(pa.array(of, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)), *(pa.array(numbers[:, i]) for i in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Bins:
    """Sequences with their free room; finds the fullest one with room for a piece."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.members: list[list[int]] = []
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0

    def add(self, members: list[int]) -> None:
        self._place(len(self.members), self.capacity - sum(self.lengths[i] for i in members))
        self.members.append(members)

    def _place(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._rooms |= 1 << room

    def exchange(self, items: list[int]) -> list[int]:
        """Fill sequences by giving one or two of their pieces for a single longer one; what is left to place.

        ``items`` have yet to be placed. They become shorter, so they fit more easily.
        """
        free = sorted((self.lengths[i], i) for i in items)
        for room in range(1, self.capacity) if free else ():
            for sequence in self._by_room[room].copy():
                members = self.members[sequence]
                given = [(self.lengths[i], (i,)) for i in members]
                given += [(self.lengths[i] + self.lengths[j], (i, j)) for i, j in combinations(members, 2)] if len(members) <= MOST_PAIRED else []
                gain, at, out = 0, -1, ()
                for size, pieces_out in given:
                    place = bisect_right(free, (size + room, len(self.lengths))) - 1
                    if place >= 0 and free[place][0] - size > gain:
                        gain, at, out = free[place][0] - size, place, pieces_out
                if gain:
                    self.members[sequence] = [i for i in members if i not in out] + [free.pop(at)[1]]
                    for i in out:
                        insort(free, (self.lengths[i], i))
                    self._by_room[room].remove(sequence)
                    self._place(sequence, room - gain)
            if not self._by_room[room]:
                self._rooms &= ~(1 << room)
        return [i for _, i in free]

    def best_fit(self, items: list[int]) -> None:
        for i in items:
            size = self.lengths[i]
            fitting = self._rooms >> size
            if not fitting:
                self.add([i])
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            same = self._by_room[room]
            sequence = same.pop()
            if not same:
                self._rooms ^= 1 << room
            self.members[sequence].append(i)
            self._place(sequence, room - size)


def _sequences(assigned: np.ndarray) -> list[list[int]]:
    order = np.argsort(assigned, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(assigned[order])) + 1)] if len(order) else []


def crossover(host: list[list[int]], guest: list[list[int]], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """The host with about half of the guest's well-filled sequences; displaced pieces go where they fit best."""
    full = WELL_FILLED * capacity
    injected = [g for g in guest if rng.random() < 0.5 and sum(lengths[i] for i in g) >= full]
    taken = {i for g in injected for i in g}
    child, displaced = Bins(lengths, capacity), []
    for g in injected:
        child.add(g.copy())
    for h in host:
        if taken.isdisjoint(h):
            # Poorly filled sequences are packed anew as well.
            if sum(lengths[i] for i in h) >= full or rng.random() < 0.5:
                child.add(h.copy())
                continue
        displaced += [i for i in h if i not in taken]
    displaced = child.exchange(displaced)
    child.best_fit(sorted(displaced, key=lengths.__getitem__, reverse=True))
    return child.members


def fitness(packing: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better, then more unevenly filled ones."""
    return len(packing), -sum(sum(lengths[i] for i in s) ** 2 for s in packing)


def evolve(lengths: list[int], elites: list[np.ndarray], capacity: int, seed: int, generations: int = GENERATIONS) -> np.ndarray:
    """The sequence of each piece in the island's best packing, after some generations."""
    rng = np.random.default_rng(seed)
    population = [_sequences(e) for e in elites]
    for noise in (0.0, 0.1)[: max(0, 3 - len(population))]:
        start = Bins(lengths, capacity)
        order = np.array(lengths) * (1 + noise * rng.random(len(lengths)))
        start.best_fit(np.argsort(-order, kind="stable").tolist())
        population.append(start.members)
    for _ in range(generations):
        a, b = rng.permutation(len(population))[:2]
        population.append(crossover(population[a], population[b], lengths, capacity, rng))
        population = sorted(population, key=lambda p: fitness(p, lengths))[:3]
    assigned = np.empty(len(lengths), np.int32)
    for number, members in enumerate(population[0]):
        assigned[members] = number
    return assigned


def offsets(assigned: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts in its sequence, pieces in their given order."""
    order = np.argsort(assigned, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(assigned[order]) != 0]
    places = np.empty(len(order), np.int32)
    places[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return places


def _epoch(blocks: DataFrame, capacity: int) -> DataFrame:
    """Rows of (block, island, lengths, elites) with each island's new best packing and its number of sequences."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            best = [evolve(n.tolist(), list(e), capacity, int(b) * 31 + int(i) + len(e)) for b, i, n, e in zip(f["block"], f["island"], f["lengths"], f["elites"])]
            sequences = [int(p.max(initial=-1)) + 1 for p in best]
            places = [offsets(p, n) for p, n in zip(best, f["lengths"])]
            yield pd.DataFrame({"block": f["block"], "island": f["island"], "packing": best, "offsets": places, "sequences": sequences})

    return blocks.mapInPandas(run, "block bigint, island int, packing array<int>, offsets array<int>, sequences int")


def pack(docs: DataFrame, tokenizer_folder: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    cut = durable(pieces(docs, folder, length).withColumn("_row", F.monotonically_increasing_id()))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = cut.where(F.col("length") == length).select(*columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = cut.where(F.col("length") < length)
    n_blocks = max(1, round(short.count() / BLOCK_PIECES))
    block = F.pmod(F.xxhash64("_row"), F.lit(n_blocks)).alias("block")
    blocks = durable(short.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("_row", *columns))).alias("items")))
    lengths = blocks.select("block", F.transform("items", lambda x: x["length"].cast("int")).alias("lengths"))

    islands = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    # With a number of its own, Spark does not merge these small but slow partitions.
    spread = islands.repartition(min(n_blocks * ISLANDS, MOST_TASKS), "block", "island")
    best = durable(_epoch(spread.withColumn("elites", F.array().cast("array<array<int>>")), length))
    for _ in range(EPOCHS - 1):
        moved = best.select("block", "packing", "island").union(best.select("block", "packing", ((F.col("island") + 1) % ISLANDS).alias("island")))
        met = moved.groupBy("block", "island").agg(F.collect_list("packing").alias("elites"))
        best = durable(_epoch(lengths.join(met, "block").select("block", "island", "lengths", "elites"), length))
    chosen = best.groupBy("block").agg(F.min(F.struct("sequences", "island", "packing", "offsets")).alias("_best"))
    zipped = F.arrays_zip("items", F.col("_best.packing").alias("packing"), F.col("_best.offsets").alias("offset"))
    rows = blocks.join(chosen, "block").select("block", F.inline(zipped))
    number = (F.shiftleft("block", 20) + F.col("packing")).alias("sequence_id")
    return whole.union(rows.select(*(F.col(f"items.{c}") for c in columns), number, F.col("offset").cast("long")))

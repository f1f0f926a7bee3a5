"""Exact ranked search for words in all documents.

The index holds the searched words of every document. It is cut into segments that
a task can hold, so that no posting list is ever in one place. Within a segment, the
posting list of each word is clustered by the similarity of its documents, and each
cluster is a block with a summary: the most that any of its documents gains from any
word. What a query can score in a block at best follows from the summary alone. A
block is passed over only if that is below the query's tenth best score so far, so
every result is exact. Lists and blocks that promise most come first, and all tasks
start from the scores that the best documents of a small sample reach.

Words are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased.

Odd input: null and blank texts have no words and are never found; rows that share an
id are documents of their own; a document without an id ranks after its equals; equal
query rows are one query, and rows of one id with different texts are ranked apart
(see ``query_crc32``); a query without words, or none that a document has, finds
nothing; empty tables give an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.durable import durable

#: ASCII letters in lower case, digits and bytes beyond ASCII as they are, all others as a space.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
QUERY_BYTES = 8_000_000
SEGMENT_DOCS = 16_384
SEGMENT_WORDS = 4_000_000
SUMMARY_WORDS = 16_000_000
SAMPLE_DOCS = 4096
BLOCK, BLOCKS_AT_ONCE = 64, 16
SKETCH = 16
#: No document gains a million from a word, before the word's weight.
GAIN_BITS = 20
NO_ID = (1 << 63) - 1


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Asked(NamedTuple):
    """A block of queries: the numbers of their words, and how often each occurs in each query."""

    numbers: dict[bytes, int]
    queries: list[tuple[np.ndarray, np.ndarray]]


class Scale(NamedTuple):
    """What scores depend on beyond the document: the weight of each word, and the documents' number and length."""

    weights: np.ndarray
    n_docs: int
    n_words: int


def _asked(texts: list[bytes | None]) -> Asked:
    numbers: dict[bytes, int] = {}
    queries = []
    for text in texts:
        times = Counter(numbers.setdefault(w, len(numbers)) for w in words_of(text))
        queries.append((np.array(list(times), np.int64), np.array(list(times.values()), np.int64)))
    return Asked(numbers, queries)


def _indexed(numbers: dict[bytes, int]):
    """The searched words of each document with any word at all, in order of their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths, ends, words, times = [], [], [0], [], []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                every = words_of(text.as_py())
                if not every:
                    continue
                own = Counter(map(numbers.get, every))
                own.pop(None, None)
                keys.append(key)
                lengths.append(len(every))
                words += sorted(own)
                times += [own[w] for w in sorted(own)]
                ends.append(len(words))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (words, times)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "words", "times"])

    return run


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Blocks(NamedTuple):
    """A posting list in blocks of similar documents, and the summary of each block."""

    docs: np.ndarray
    starts: np.ndarray  #: where each block's documents start, and the end
    words: np.ndarray
    most: np.ndarray  #: the most that a document of the block gains from that word
    summaries: np.ndarray  #: where each block's summary starts


class Best:
    """The best documents of one query so far, the highest score first, equal ones by id."""

    def __init__(self, floor: int, k: int):
        self.floor, self.k = floor, k
        self.scores, self.keys = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.floor
        scores, keys = np.concatenate([self.scores, scores[good]]), np.concatenate([self.keys, keys[good]])
        first = np.lexsort((keys, -scores))[: self.k]
        self.scores, self.keys = scores[first], keys[first]
        if len(first) == self.k:
            self.floor = max(self.floor, int(self.scores[-1]))


class Segment:
    """The index of some documents, searched by all queries."""

    def __init__(self, table: pa.Table, scale: Scale):
        lists, scaled = table.column("words").combine_chunks(), scale.weights
        self.keys, n = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
        self.lengths = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = lists.flatten().to_numpy()
        times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        long = 100 - 75 + 75 * n * scale.n_docs // scale.n_words
        of = np.repeat(np.arange(len(n)), self.lengths)
        self.gains = (1_000_000_000 * times // (1000 * times + 8 * long[of])).astype(np.int64)
        self.coded = (self.words.astype(np.int64) << GAIN_BITS) | self.gains
        by_word = np.argsort(self.words, kind="stable")
        self.postings = of[by_word].astype(np.int32)
        self.ends = np.searchsorted(self.words[by_word], np.arange(len(scaled) + 1))
        self.most = np.zeros(len(scaled), np.int64)
        some = np.flatnonzero(np.diff(self.ends))
        if len(some):
            self.most[some] = np.maximum.reduceat(self.gains[by_word], self.ends[some])
        # Documents are compared by a few random sums over their words.
        signs = np.random.default_rng(7).choice([-1.0, 1.0], (SKETCH, len(scaled)))
        weighted = self.gains * scaled[self.words]
        sketch = np.stack([np.bincount(of, weighted * row[self.words], len(n)) for row in signs], 1)
        self.sketch = (sketch / np.maximum(1e-9, np.linalg.norm(sketch, axis=1, keepdims=True))).astype(np.float32)
        self.blocks: dict[int, Blocks] = {}
        self.held = 0
        self.weights = np.zeros(len(scaled), np.int64)
        self.seen = np.zeros(len(n), bool)

    def _blocks(self, word: int) -> Blocks:
        """The blocks of a word's posting list; made when a query first needs them, and kept for the next."""
        if word in self.blocks:
            return self.blocks[word]
        docs = self.postings[self.ends[word] : self.ends[word + 1]]
        near = self.sketch[docs]
        group = np.argmax(near @ near[::BLOCK].T, 1) if len(docs) > BLOCK else np.zeros(len(docs), np.int64)
        order = np.argsort(group, kind="stable")
        docs, (_, sizes) = docs[order], np.unique(group, return_counts=True)
        # Block, word and gain in one number each: once sorted, the last of each block and word has the most.
        size = len(self.weights) << GAIN_BITS
        entries = self.coded[_spans(self.starts[docs], self.lengths[docs])]
        entries += np.repeat(np.repeat(np.arange(len(sizes)) * size, sizes), self.lengths[docs])
        entries.sort()
        cells = entries >> GAIN_BITS
        last = np.flatnonzero(np.diff(cells, append=-1))
        cells, most = cells[last], (entries[last] & (1 << GAIN_BITS) - 1).astype(np.int32)
        summaries = np.searchsorted(cells, np.arange(len(sizes)) * len(self.weights))
        made = Blocks(docs, np.concatenate([[0], np.cumsum(sizes)]), (cells % len(self.weights)).astype(np.int32), most, summaries)
        if self.held + len(cells) > SUMMARY_WORDS:
            self.blocks, self.held = {}, 0
        self.blocks[word] = made
        self.held += len(cells)
        return made

    def _scores(self, docs: np.ndarray) -> np.ndarray:
        entries = _spans(self.starts[docs], self.lengths[docs])
        return np.add.reduceat(self.weights[self.words[entries]] * self.gains[entries], np.cumsum(self.lengths[docs]) - self.lengths[docs])

    def search(self, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
        most = weights * self.most[words]
        order = np.argsort(-most, kind="stable")[: np.count_nonzero(most)]
        left = np.cumsum(most[order][::-1])[::-1]  # what documents outside the lists before can still reach
        self.weights[words] = weights
        met = []
        for word, reach in zip(words[order].tolist(), left.tolist()):
            if reach < best.floor:
                break
            own = self._blocks(word)
            bounds = np.add.reduceat(self.weights[own.words] * own.most, own.summaries)
            promising = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds >= best.floor)]
            for at in range(0, len(promising), BLOCKS_AT_ONCE):
                some = promising[at : at + BLOCKS_AT_ONCE]
                some = some[bounds[some] >= best.floor]
                if not len(some):
                    break
                docs = own.docs[_spans(own.starts[some], own.starts[some + 1] - own.starts[some])]
                docs = docs[~self.seen[docs]]
                if len(docs):
                    self.seen[docs] = True
                    met.append(docs)
                    best.add(self._scores(docs), self.keys[docs])
        self.weights[words] = 0
        for docs in met:
            self.seen[docs] = False


def _ranked(asked: Asked, scale: Scale, floors: dict[int, int], k: int):
    """The best documents of each query among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bests = [Best(floors.get(i, 1), k) for i in range(len(asked.queries))]

        def search(parts: list[pa.RecordBatch]) -> None:
            segment = Segment(pa.Table.from_batches(parts), scale)
            for (words, times), best in zip(asked.queries, bests):
                segment.search(words, times * scale.weights[words], best)

        waiting, docs, words = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            docs, words = docs + batch.num_rows, words + len(batch.column("words").flatten())
            if docs >= SEGMENT_DOCS or words >= SEGMENT_WORDS:
                search(waiting)
                waiting, docs, words = [], 0, 0
        if docs:
            search(waiting)
        numbers = np.repeat(np.arange(len(bests)), [len(b.keys) for b in bests])
        if len(numbers):
            columns = [numbers, np.concatenate([b.keys for b in bests]), np.concatenate([b.scores for b in bests])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return run


def _best(index: DataFrame, asked: Asked, scale: Scale, floors: dict[int, int], k: int) -> DataFrame:
    found = index.mapInArrow(_ranked(asked, scale, floors, k), "query bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, asked: Asked, k: int) -> DataFrame:
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    rows = docs.select(key, F.col("text").cast("binary").alias("text"))
    index = durable(rows.mapInArrow(_indexed(asked.numbers), "doc_id bigint, n bigint, words array<int>, times array<int>"))
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    known = np.zeros(len(asked.numbers), np.int64)
    for word, n in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        known[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in known.tolist()], np.int64)
    scale, floors = Scale(weights, n_docs, n_words), {}
    if n_docs > 2 * SAMPLE_DOCS:
        sample = index.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(n_docs // SAMPLE_DOCS)) == 0).coalesce(1 + n_docs // SEGMENT_DOCS // 64)
        last = _best(sample, asked, scale, {}, k).where(F.col("rank") == k)
        floors = {r["query"]: r["score"] for r in last.collect()}
    return _best(index.coalesce(1 + n_docs // SEGMENT_DOCS), asked, scale, floors, k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (item_id, text), all of those with a score above 0 if fewer.

    Queries are searched in blocks of about ``QUERY_BYTES``, so any number of them can be asked.
    """
    spark = docs.sparkSession
    rows = durable(queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct())
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    schema = f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}, query_crc32 bigint"
    found = []
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text", F.crc32("text")).collect()
        names = spark.createDataFrame([(i, r[0], r[2]) for i, r in enumerate(own)], schema)
        best = _search_block(docs, _asked([r["text"] for r in own]), k)
        key = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", key, "score", "query_crc32"))
    return reduce(DataFrame.unionByName, found)

"""Scores of whole texts by a word-triple language model learnt from the collection.

A word's probability is learnt after the two words before it and smoothed towards
what one word before it says, then towards the word's own frequency. Each occurrence
is sent once to the shard of the word before it. There a trie of all triples around
that word is built and asked, and the texts get back one sum per shard.

Every word has a class: the most frequent words have one each, the others share
classes by hash. The model predicts a word's class from its context, and the word from
its class by frequency, so the tables that tasks need stay bounded while counts cover
all words. Frequencies of frequent words are such a table; occurrences of others are
counted in shards of their own.

What follows a word too frequent for one shard is spread over several, by the word
before it. Each of these also gets the counts of all words that follow, so a score does
not depend on how the occurrences are spread. What follows a too frequent pair of words
is spread by the next word, with the pair's counts in a table that all tasks hold. The
probability of a triple that is still too frequent is known without a shard.

Odd input: null texts and texts without words consist of their end alone;
without training texts every word is unknown; every row has a score of its own,
also rows without a key and rows that share one; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable
from matchlens.llm.groups import by_group, whole_groups
from matchlens.llm.ngram_trie import Trie
from matchlens.llm.text_features import texts_of

END = 1
#: Occurrences in one shard. They bound the memory of the task that scores them.
SHARD_TOKENS = 1_000_000
#: Bounds of the tables that every task holds: words with a class of their own, and classes of all others.
FREQUENT_WORDS, SHARED_CLASSES = 1 << 17, 1 << 18
BATCH_TEXTS = 2048
CLASS_BITS = 20
CLASS = np.uint64((1 << CLASS_BITS) - 1)
#: What the texts of a batch get back, packed by shard.
SUMS = {"place": np.uint16, "n_tokens": np.int32, "n_known": np.int32, "base": np.float64, "score": np.float64}


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text closed by its end, and the number of tokens of each."""
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    n = np.fromiter(map(len, words), np.int64, len(words))
    tokens = np.full(int(n.sum()) + len(texts), END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(n + 1) - 1] = False
    tokens[inside] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(n.sum()))
    return tokens, n + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def _places(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


@dataclass
class Vocabulary:
    """The classes of words. Class 0 is the start of a text, which only stands before words."""

    words: np.ndarray  # hashes of the frequent words, sorted
    classes: np.ndarray  # and the class of each, from 1, the most frequent first
    counts: np.ndarray  # by class: occurrences in texts to learn from
    shares: np.ndarray  # by class: probability without a context
    parts: np.ndarray  # by class: shards for what follows it
    pairs: np.ndarray  # classes of very frequent word pairs in one number, sorted
    pair_counts: np.ndarray  # and occurrences of each in texts to learn from
    pair_kinds: np.ndarray  # and the number of different classes that follow each there
    triples: np.ndarray  # classes of very frequent word triples in one number, sorted
    triple_logs: np.ndarray  # and the log10 probability of each one's third word

    def of(self, words: np.ndarray) -> np.ndarray:
        at, frequent = _places(self.words, words)
        shared = np.uint64(len(self.words) + 1) + _mixed(words) % np.uint64(SHARED_CLASSES)
        return np.where(frequent, self.classes[at].astype(np.uint64), shared)

    def contexts(self, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of the word two before, the word before and the word itself, for texts of ``n`` words."""
        own = self.of(words)
        starts = np.cumsum(n) - n
        before = np.r_[np.uint64(0), own[:-1]]
        before[starts] = 0
        earlier = np.r_[np.uint64(0), before[:-1]]
        earlier[starts] = 0
        return earlier, before, own

    def parts_of(self, earlier: np.ndarray, before: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The part of what follows ``before`` that each word is in, or its place among the frequent triples and whether it is one."""
        pair = (earlier << np.uint64(CLASS_BITS)) | before
        _, often = _places(self.pairs, pair)
        part = _mixed(earlier + np.uint64(1) + np.where(often, (own + np.uint64(1)) << np.uint64(CLASS_BITS), np.uint64(0)))
        triple, alone = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
        triple[often], alone[often] = _places(self.triples, (pair[often] << np.uint64(CLASS_BITS)) | own[often])
        return part % self.parts[before].astype(np.uint64), triple, alone


def _shard(before: np.ndarray, part: np.ndarray, n_shards: int) -> np.ndarray:
    return _mixed((before << np.uint64(24)) + part + np.uint64(1)) % np.uint64(n_shards)


def _counts(docs: DataFrame, name: str, numbers: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """How often each of the texts' ``numbers`` occurs: ``n`` times in texts to learn from, ``seen`` times in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in texts_of(batch, rows=BATCH_TEXTS):
                learn = part.column("learn").to_pylist()
                for use in (True, False):
                    found, seen = np.unique(numbers([t for t, own in zip(texts, learn) if own == use]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(seen * use), pa.array(seen)], [name, "n", "seen"])

    counted = docs.select("text", "learn").mapInArrow(run, f"{name} bigint, n bigint, seen bigint")
    return counted.groupBy(name).agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _most_seen(counts: DataFrame, least: int) -> int:
    """The lowest number of occurrences, ``least`` or more, that at most ``FREQUENT_WORDS`` rows reach."""
    bits = F.length(F.bin("seen")).alias("bits")
    rows = 0
    for size, n in sorted(map(tuple, counts.where(F.col("seen") >= least).groupBy(bits).count().collect()), reverse=True):
        rows += n
        if rows > FREQUENT_WORDS:
            return max(least, 1 << size)
    return least


def _vocabulary(docs: DataFrame, words: DataFrame, own: DataFrame, total: float, most: int) -> tuple[Vocabulary, DataFrame | None]:
    """Classes of all words, one each for those in ``own``, and counts of the pairs that begin with a spread word.

    What follows words and pairs with more than ``most`` occurrences is spread over shards.
    """
    frequent = own.toPandas().sort_values(["seen", "word"], ascending=[False, True])
    hashes = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    n = frequent["n"].to_numpy(np.int64)
    ends = frequent["word"].to_numpy() == END
    first = len(n) + 1
    none = np.empty(0)
    codes = none.astype(np.uint64)
    found = Vocabulary(hashes[order], order + 1, none, none, none, codes, none, none, codes, none)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = found.of(batch.column("word").to_numpy().view(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(classes), batch.column("n")], ["class", "n"])

    rare = words.join(F.broadcast(own.select("word")), "word", "left_anti").where("n > 0").select("word", "n").mapInArrow(shared, "class bigint, n bigint")
    others = rare.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    found.counts = np.r_[n[ends].sum(), n, np.zeros(SHARED_CLASSES, np.int64)]
    weights = np.r_[0.0, n + (n > 0), np.full(SHARED_CLASSES, 1 / SHARED_CLASSES)]
    at = others["class"].to_numpy(np.int64)
    found.counts[at] = others["n"]
    weights[at] += others["n"] + others["kinds"]
    found.shares = np.maximum(weights, 1 / SHARED_CLASSES) / total
    seen = np.r_[frequent["seen"][ends].sum(), frequent["seen"], np.zeros(SHARED_CLASSES, np.int64)].astype(np.int64)
    found.parts = np.maximum(1, -(-seen // most))
    if not (found.parts > 1).any():  # no pair is more frequent than its words
        return found, None

    def pairs_of(texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0, np.uint64)
        _, before, own = found.contexts(*_tokens(texts))
        spread = found.parts[before] > 1
        starts = np.zeros((before == 0).sum() if found.parts[0] > 1 else 0, np.uint64)  # two starts stand before a first word
        return np.r_[(before[spread] << np.uint64(CLASS_BITS)) | own[spread], starts]

    pairs = durable(_counts(docs, "pair", pairs_of))
    least = _most_seen(pairs, most)
    often = pairs.where(F.col("seen") >= least).orderBy("pair").toPandas()
    found.pairs, found.pair_counts = often["pair"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    found.pair_kinds = np.zeros(len(often), np.int64)
    if len(often):
        _add_triples(docs, pairs, found, least)
    return found, pairs


def _add_triples(docs: DataFrame, pairs: DataFrame, known: Vocabulary, least: int) -> None:
    """Add to ``known`` what follows its frequent pairs, and the triples with ``least`` or more occurrences."""

    def triples_of(texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0, np.uint64)
        earlier, before, own = known.contexts(*_tokens(texts))
        pair = (earlier << np.uint64(CLASS_BITS)) | before
        _, often = _places(known.pairs, pair)
        return (pair[often] << np.uint64(CLASS_BITS)) | own[often]

    def kinds_after(counts: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
        first = F.shiftright(column, CLASS_BITS).alias("first")
        after = counts.where((F.col("n") > 0) & (F.col(column) > 0)).groupBy(first).count().toPandas()
        return after["first"].to_numpy(np.int64), after["count"].to_numpy(np.int64)

    triples = durable(_counts(docs, "triple", triples_of))
    first, kinds = kinds_after(triples, "triple")
    known.pair_kinds[np.searchsorted(known.pairs, first.view(np.uint64))] = kinds
    often = triples.where(F.col("seen") >= _most_seen(triples, least)).orderBy("triple").toPandas()
    known.triples = often["triple"].to_numpy(np.int64).view(np.uint64)
    if not len(often):
        return
    word_kinds = np.zeros(len(known.parts), np.int64)
    first, kinds = kinds_after(pairs, "pair")
    word_kinds[first] = kinds
    last_two = known.triples & np.uint64((1 << 2 * CLASS_BITS) - 1)
    before, own = ((last_two >> np.uint64(CLASS_BITS)).astype(np.int64), (last_two & CLASS).astype(np.int64))
    after_one = _smoothed(known.pair_counts[np.searchsorted(known.pairs, last_two)], known.counts[before], word_kinds[before], known.shares[own])
    longer = np.searchsorted(known.pairs, known.triples >> np.uint64(CLASS_BITS))
    chances = _smoothed(often["n"].to_numpy(), known.pair_counts[longer], known.pair_kinds[longer], after_one)
    known.triple_logs = np.log10(chances).astype(np.float16).astype(float)  # as exact as those kept in shards


def _smoothed(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of a word after a context that it follows ``n`` times, given the one after a ``shorter`` context."""
    return np.where(kinds > 0, (n + kinds * shorter) / np.maximum(total + kinds, 1), shorter)


def _packed(classes: np.ndarray) -> bytes:
    """Three bytes a class, the low bytes of all first, which compresses well."""
    return np.ascontiguousarray(classes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(packed, np.uint8).reshape(3, -1).astype(np.uint64)
    return low | (middle << np.uint64(8)) | (high << np.uint64(16))


def _dealt(n_shards: int, n_rare: int, known: Vocabulary):
    """Rows of a batch's texts: their own sums, the contexts that belong to each shard, and the rare words of each.

    Texts are known by their place in the batch. Shards of rare words follow those of
    contexts; sums that need no shard have a negative one and carry the texts' keys.
    """

    def by_shard(shard: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        shard = shard[order]
        edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(shard) else []
        for at, end in zip(edges, edges[1:]):
            yield int(shard[at]), order[at:end]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in texts_of(batch, rows=BATCH_TEXTS):
                number += 1
                words, n = _tokens(texts)
                row = np.repeat(np.arange(len(texts)), n)
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                earlier, before, own = known.contexts(words, n)
                rare = own > len(known.words)
                count = np.where(rare, 0, known.counts[own])
                spread, triple, alone = known.parts_of(earlier, before, own)
                logs = np.zeros(len(own))
                logs[alone] = known.triple_logs[triple[alone]] - np.log10(known.shares[own[alone]])
                add = lambda values: np.bincount(row, values, len(texts))
                sums = [np.arange(len(texts)), n, add(count > 0), add(np.log10(count + 1)), add(logs)]
                packed = [v.astype(kind).tobytes() for v, kind in zip(sums, SUMS.values())]
                out = [(-1 - number % n_shards, part.column("doc_id").to_pylist(), packed, None, None, None)]

                rest = np.flatnonzero(~alone)
                shard = _shard(before[rest], spread[rest], n_shards)
                order = np.lexsort(((before[rest] << np.uint64(CLASS_BITS)) | earlier[rest], shard))
                marked = (row * 2 + learn[row]).astype(np.uint16)
                for at, some in by_shard(shard, order):
                    some = rest[some]
                    out.append((at, None, None, marked[some].tobytes(), [_packed(v[some]) for v in (before, earlier, own)], None))
                rest = np.flatnonzero(rare)
                shard = _mixed(words[rest]) % np.uint64(n_rare)
                for at, some in by_shard(shard, np.argsort(shard, kind="stable")):
                    some = rest[some]
                    out.append((n_shards + at, None, None, marked[some].tobytes(), None, words[some].tobytes()))
                shards, ids, own_sums, rows, contexts, hashes = zip(*out)
                columns = [
                    pa.array(shards, pa.int64()),
                    pa.array([number] * len(out), pa.int64()),
                    pa.array(ids, pa.list_(part.column("doc_id").type)),
                    pa.array(own_sums, pa.list_(pa.binary())),
                    pa.array(rows, pa.binary()),
                    pa.array(contexts, pa.list_(pa.binary())),
                    pa.array(hashes, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "batch", "ids", "sums", "row", "contexts", "words"])

    return run


def _followers(n_shards: int, known: Vocabulary):
    """Rows with all words that follow a spread word, for each shard that holds some of its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "before"):
            before = t.column("before")[0].as_py()
            pair, n = (t.column(c).to_numpy() for c in ("pair", "n"))
            order = np.argsort(pair)
            packed = [np.int64(before).tobytes(), _packed(pair[order] & int(CLASS)), n[order].tobytes()]
            parts = np.arange(known.parts[before], dtype=np.uint64)
            for shard in np.unique(_shard(np.full(len(parts), before, np.uint64), parts, n_shards)).tolist():
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([packed], pa.list_(pa.binary()))], ["shard", "followers"])

    return run


def _context_logs(before: np.ndarray, earlier: np.ndarray, own: np.ndarray, learn: np.ndarray, known: Vocabulary, followers: list[list[bytes]]) -> np.ndarray:
    """By how much each word's log10 probability after its context differs from the one without.

    ``followers`` are all words after those contexts of which other shards hold a part.
    """
    heads, context = np.unique(before, return_inverse=True)
    key = (context.astype(np.uint64) << np.uint64(2 * CLASS_BITS)) | (earlier << np.uint64(CLASS_BITS)) | own
    asked, place = np.unique(key, return_inverse=True)
    n = np.bincount(place[learn], minlength=len(asked))
    context, earlier, own = ((asked >> np.uint64(s * CLASS_BITS)).astype(np.int64) for s in (2, 1, 0))
    earlier, own = earlier & int(CLASS), own & int(CLASS)

    after = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for head, words, counts in sorted(followers, key=lambda f: int.from_bytes(f[0], "little")):
        at, here = _places(heads, np.frombuffer(head, np.uint64))
        if here[0]:
            after.append(((at[0] << 32) | _unpacked(words).astype(np.int64), np.frombuffer(counts, np.int64)))
    keys, counts = map(np.concatenate, zip(*after))
    at, here = _places(heads, known.pairs & CLASS)
    here &= known.pair_counts > 0
    pairs = (at[here] << 32) | (known.pairs[here] >> np.uint64(CLASS_BITS)).astype(np.int64)
    order = np.argsort(pairs)
    longer = pairs[order], known.pair_counts[here][order], known.pair_kinds[here][order]

    shares, held = known.shares[own], n > 0
    every = keys, counts, known.shares[keys & 0xFFFFFFFF]
    trie = Trie(len(heads), context[held], earlier[held], own[held], n[held], shares[held], every, longer)
    return (trie.lookup(context, earlier, own, shares) - np.log10(shares))[place]


def _scored(known: Vocabulary):
    """Per shard and batch: the sums of the batch's texts over their words there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "shard"):
            followers = t.column("followers").drop_null().to_pylist()
            if followers:
                t = t.filter(pc.is_null(t.column("followers")))
            if not t.num_rows:
                continue
            if t.column("shard")[0].as_py() < 0:
                sums = list(zip(*t.column("sums").to_pylist()))
            else:
                rows = [np.frombuffer(r, np.uint16) for r in t.column("row").to_pylist()]
                row, edges = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
                learn = (row & 1).astype(bool)
                count = logs = np.zeros(len(row))
                if t.column("words")[0].is_valid:
                    words = np.concatenate([np.frombuffer(w, np.uint64) for w in t.column("words").to_pylist()])
                    found, place = np.unique(words, return_inverse=True)
                    count = np.bincount(place[learn], minlength=len(found))[place]
                else:
                    contexts = (np.concatenate([_unpacked(c) for c in column]) for column in zip(*t.column("contexts").to_pylist()))
                    logs = _context_logs(*contexts, learn, known, followers)
                out = []
                for at, end in zip(edges, edges[1:]):
                    texts, place = np.unique(row[at:end] >> 1, return_inverse=True)
                    add = lambda values: np.bincount(place, values[at:end], len(texts))
                    sums = [texts, np.zeros(len(texts)), add(count > 0), add(np.log10(count + 1)), add(logs)]
                    out.append([v.astype(kind).tobytes() for v, kind in zip(sums, SUMS.values())])
                sums = list(zip(*out))
            columns = [t.column("batch").combine_chunks(), t.column("ids").combine_chunks(), *(pa.array(s, pa.binary()) for s in sums)]
            yield pa.RecordBatch.from_arrays(columns, ["batch", "ids", *SUMS])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a batch: its sums over all shards."""
    for t in whole_groups(batches, "batch"):
        read = lambda column: np.concatenate([np.frombuffer(v, SUMS[column]) for v in t.column(column).to_pylist()])
        ids, place = t.column("ids").combine_chunks().flatten(), read("place")
        add = lambda column: np.bincount(place, read(column), len(ids))
        counts = [pa.array(add(c).astype(np.int64)) for c in ("n_tokens", "n_known")]
        yield pa.RecordBatch.from_arrays([ids, *counts, pa.array(add("base")), pa.array(add("score"))], ["doc_id", "n_tokens", "n_known", "_base", "_score"])


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Per row of ``docs``: its key, tokens, known tokens, training tokens, and two log10 probabilities of the text.

    The model learns from the rows where ``learn`` is true; others are new to it.
    ``base_score`` uses word frequencies alone, with one added to every count and one
    unknown word. Texts are told apart by their order, so ``docs`` must be read in the
    same order again when a task is repeated, as stored tables are.
    """
    marked = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = durable(_counts(marked, "word", lambda texts: _tokens(texts)[0]))
    sum_of = lambda column: F.coalesce(F.sum(column), F.lit(0))
    kinds, tokens, seen = words.agg(F.count_if(F.col("n") > 0), sum_of("n"), sum_of("seen")).first()
    total = float(tokens + kinds + 1)
    frequent = words.where((F.col("seen") >= _most_seen(words, 1)) | (F.col("word") == END))
    known, pairs = _vocabulary(marked, words, frequent, total, SHARD_TOKENS // 2)
    rare = seen - frequent.agg(sum_of("seen")).first()[0]

    key = docs.schema["doc_id"].dataType.simpleString()
    form = f"shard bigint, batch bigint, ids array<{key}>, sums array<binary>, row binary, contexts array<binary>, words binary"
    shards = [max(1, round(n / SHARD_TOKENS)) for n in (seen, rare)]
    dealt = marked.mapInArrow(_dealt(*shards, known), form)
    if pairs is None:
        dealt = dealt.withColumn("followers", F.lit(None).cast("array<binary>"))
    else:
        after = pairs.where("n > 0 AND pair > 0").select(F.shiftright("pair", CLASS_BITS).alias("before"), "pair", "n")
        after = by_group(after, "before").mapInArrow(_followers(shards[0], known), "shard bigint, followers array<binary>")
        dealt = dealt.unionByName(after, allowMissingColumns=True)
    sums = by_group(dealt, "shard").mapInArrow(_scored(known), ", ".join(["batch bigint", f"ids array<{key}>", *(f"{c} binary" for c in SUMS)]))
    texts = by_group(sums, "batch").mapInArrow(_gathered, f"doc_id {key}, n_tokens bigint, n_known bigint, _base double, _score double")
    base = F.col("_base") - F.col("n_tokens") * F.lit(float(np.log10(total)))
    return texts.select("doc_id", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("_score")).alias("score"))

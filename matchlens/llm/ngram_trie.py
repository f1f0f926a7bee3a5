"""A compact trie of word triples, searched from a context to the words that follow it.

A context is a word, or a word and the one before it. Three levels hang below the
context words: the words that followed each, the words that came before each, and the
words that followed such a pair. The children of all nodes of a level lie one after
another, sorted within each node, and a node's pointer to its first child never falls
from node to node. So the pointers are kept in Elias-Fano form: low bits as they are,
high bits as a count per bucket in unary, with a directory to find single pointers.
Log probabilities are quantised to half precision, so errors stay in
proportion also where words are nearly certain. All levels are memory-mapped from unnamed
temporary files, so the system may page them out, and nothing is left when the trie goes.
"""

from __future__ import annotations

import tempfile

import numpy as np

BLOCK = 16
AT_ONCE = 1 << 17
#: For each byte, the places of its set bits in order.
SET_BITS = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable").astype(np.int64)


def _mapped(values: np.ndarray) -> np.ndarray:
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """Numbers that never fall, in compressed form; each can be read on its own."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int64)
        self._low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        self._low = _mapped((values & ((1 << self._low_bits) - 1)).astype(np.uint32))
        high = values >> self._low_bits
        unary = np.zeros(-(-(len(values) + int(high[-1]) + 1) // (8 * BLOCK)) * 8 * BLOCK, bool)
        unary[high + np.arange(len(values))] = True
        blocks = np.packbits(unary, bitorder="little").reshape(-1, BLOCK)
        self._before = _mapped(np.r_[0, np.cumsum(np.bitwise_count(blocks).sum(1, dtype=np.int64))[:-1]])
        self._blocks = _mapped(blocks)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return np.concatenate([self._read(places[at : at + AT_ONCE]) for at in range(0, max(1, len(places)), AT_ONCE)])

    def _read(self, places: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self._before, places, "right") - 1
        own, rest = self._blocks[block], places - self._before[block]
        up_to = np.bitwise_count(own).cumsum(1, dtype=np.int64)
        byte = (up_to <= rest[:, None]).sum(1)
        row = np.arange(len(places))
        rest = rest - np.where(byte > 0, up_to[row, byte - 1], 0)
        bit = (block * BLOCK + byte) * 8 + SET_BITS[own[row, byte], rest]
        return ((bit - places) << self._low_bits) | self._low[places].astype(np.int64)


class Level:
    """The children of all nodes of the level above, with a log value each.

    ``parents`` and ``children`` are sorted together; there are ``size`` nodes above.
    """

    def __init__(self, size: int, parents: np.ndarray, children: np.ndarray, logs: np.ndarray):
        self._pointers = EliasFano(np.r_[0, np.cumsum(np.bincount(parents, minlength=size))])
        self._children = _mapped(children.astype(np.uint32))
        self._logs = _mapped(logs.astype(np.float16))

    def find(self, parents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted child of a node, -1 where the node has no such child or is -1 itself.

        Equal parents should stand together: a node's pointers are read once for each run.
        """
        found = np.full(len(parents), -1)
        asked = np.flatnonzero(parents >= 0)
        if not len(asked) or not len(self._children):
            return found
        parents, wanted = parents[asked], wanted[asked]
        new = np.r_[True, parents[1:] != parents[:-1]]
        run, nodes = np.cumsum(new) - 1, parents[new]
        at, last = self._pointers[nodes][run], self._pointers[nodes + 1][run]
        end, searched = last.copy(), np.flatnonzero(at < last)
        while len(searched):  # the first child that is not below the wanted one
            first, stop = at[searched], end[searched]
            middle = (first + stop) // 2
            less = self._children[middle] < wanted[searched]
            at[searched], end[searched] = first, stop = np.where(less, middle + 1, first), np.where(less, stop, middle)
            searched = searched[first < stop]
        held = np.flatnonzero(at < last)
        held = held[self._children[at[held]] == wanted[held]]
        found[asked[held]] = at[held]
        return found

    def values(self, places: np.ndarray) -> np.ndarray:
        """The log values at ``places``; 0 at -1."""
        values = np.zeros(len(places))
        held = places >= 0
        values[held] = self._logs[places[held]]
        return values


def _runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys start, and the run of each key."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]] if len(sorted_keys) else np.empty(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def _with_known(keys: np.ndarray, values: list[np.ndarray], known: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """Sorted ``keys`` and their ``values``, joined with known keys, whose values replace others; and the place of each key."""
    if known is None or not len(known[0]):
        return keys, *values, np.arange(len(keys))
    every = np.union1d(keys, known[0])
    place, given = np.searchsorted(every, keys), np.searchsorted(every, known[0])
    joined = []
    for own, new in zip(values, known[1:]):
        both = np.zeros(len(every), np.float64)
        both[place] = own
        both[given] = new
        joined.append(both)
    return every, *joined, place


class Trie:
    """Smoothed log10 probabilities of words after one or two others.

    Learns from distinct triples and their counts ``n``, sorted by ``context`` (a
    number below ``size``), ``before`` and ``word``. ``shares`` holds each triple's
    probability of the word without a context. A context passes on as much
    probability as it has different successors, to what one word less says.

    Where the triples are only some of those after a context, its counts over all are
    given: ``followers`` holds all words after such contexts (sorted numbers
    ``context << 32 | word``, counts, shares), and ``longer`` pairs of context and word
    before (``context << 32 | before``, count, number of different successors).
    """

    def __init__(
        self,
        size: int,
        context: np.ndarray,
        before: np.ndarray,
        word: np.ndarray,
        n: np.ndarray,
        shares: np.ndarray,
        followers: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
        longer: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    ):
        order = np.lexsort((word, context))
        keys = (context[order].astype(np.int64) << 32) | word[order]
        first, run = _runs(keys)
        found = [np.bincount(run, n[order], len(first)), shares[order][first]]
        pairs, pair_n, pair_shares, place = _with_known(keys[first], found, followers)
        pair_of = np.empty(len(order), np.int64)
        pair_of[order] = place[run]
        head = pairs >> 32
        total, kinds = np.bincount(head, pair_n, size), np.bincount(head, minlength=size)
        after_one = (pair_n + kinds[head] * pair_shares) / (total + kinds)[head]
        self._after_one = Level(size, head, pairs & 0xFFFFFFFF, np.log10(after_one))
        self._passed_on = np.log10(np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1.0)).astype(np.float32)

        keys = (context.astype(np.int64) << 32) | before
        first, run = _runs(keys)
        found = [np.bincount(run, n, len(first)), np.bincount(run, minlength=len(first))]
        pairs, total, kinds, place = _with_known(keys[first], found, longer)
        run = place[run]
        self._before = Level(size, pairs >> 32, pairs & 0xFFFFFFFF, np.log10(kinds / (total + kinds)))
        after_two = (n + kinds[run] * after_one[pair_of]) / (total + kinds)[run]
        self._after_two = Level(len(pairs), run, word, np.log10(after_two))

    def lookup(self, context: np.ndarray, before: np.ndarray, word: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The log10 probability of each word; ``shares`` are those without a context."""
        pair = self._before.find(context, before)
        two = self._after_two.find(pair, word)
        one = self._after_one.find(context, word)
        shorter = np.where(one >= 0, self._after_one.values(one), self._passed_on[context] + np.log10(shares))
        return np.where(two >= 0, self._after_two.values(two), self._before.values(pair) + shorter)

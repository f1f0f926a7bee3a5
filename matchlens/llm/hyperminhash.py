"""HyperMinHash sketches: the least hash per bucket as leading zeros and a few bits after them."""

from __future__ import annotations

import numpy as np
import xxhash

MANTISSA_BITS = 10


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run.

    Words lie between ASCII white space; A to Z count as lower case.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), seed=len(tokens))], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(tokens) - words + 1
    run = np.zeros(n, np.uint64)
    for i in range(words):
        run = (run ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)


class Sketcher:
    """Sketches of ``bands`` times ``rows`` registers; each register has a hash function of its own."""

    def __init__(self, bands: int, rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.bands, self.rows = bands, rows
        self._factors, self._mix = draw(bands * rows), draw(rows)
        self._apart = draw(bands)

    def registers(self, values: np.ndarray) -> np.ndarray:
        """One 16-bit register per hash function: the size class of its least value, and the bits that follow."""
        least = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(values), 512):
            np.minimum(least, (self._factors[:, None] * values[None, at : at + 512]).min(1), out=least)
        part, exponent = np.frexp(least.astype(np.float64))
        mantissa = ((part - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
        return ((exponent - 1).clip(0, 63) * (1 << MANTISSA_BITS) + mantissa.clip(0, (1 << MANTISSA_BITS) - 1)).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """One 64-bit number per band of registers, different for each band."""
        mixed = (registers.reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)) * self._mix
        key = (mixed ^ (mixed >> np.uint64(31))).sum(1, dtype=np.uint64) * self._apart
        return (key ^ (key >> np.uint64(32))).view(np.int64)


def similarity(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, corrected for registers that agree by chance."""
    agree = (others == one).mean(1)
    chance = 0.17 * 2.0**-MANTISSA_BITS * 4 * n_one * n_others / (n_one + n_others) ** 2
    return (agree - chance) / (1 - chance)

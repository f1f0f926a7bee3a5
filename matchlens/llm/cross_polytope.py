"""Cross-polytope hashing of vectors after fast pseudo-random rotations.

A rotation is three rounds of random signs and a Hadamard transform. The hash of
a rotated vector is its largest coordinate, with its sign. Several hashes
together make the bucket of a table; the second probe of a table replaces the
least certain of them by its runner-up.
"""

from __future__ import annotations

import numpy as np


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[-1], 1
    while step < width:
        y = x.reshape(*x.shape[:-1], width // (2 * step), 2, step)
        x = np.stack([y[..., 0, :] + y[..., 1, :], y[..., 0, :] - y[..., 1, :]], axis=-2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(width)


def buckets(x: np.ndarray, tables: int, hashes: int, seed: int = 11) -> np.ndarray:
    """Two bucket numbers per table for each row of ``x``, as an array of (rows, tables, 2)."""
    width = 1 << max(1, int(np.ceil(np.log2(max(2, x.shape[1])))))
    padded = np.zeros((len(x), width), np.float32)
    padded[:, : x.shape[1]] = x
    rng = np.random.default_rng(seed)
    out = np.empty((len(x), tables, 2), np.int64)
    for table in range(tables):
        code, other, least = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64), np.full(len(x), np.inf)
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice(np.array([-1, 1], np.float32), width))
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            best, second = (np.take_along_axis(size, top, 1)).T
            top = np.where((best < second)[:, None], top[:, ::-1], top)
            gap = np.abs(best - second)
            value = 2 * top + (np.take_along_axis(turned, top, 1) < 0)
            closer = gap < least
            other = np.where(closer, code * 2 * width + value[:, 1], other * 2 * width + value[:, 0])
            code, least = code * 2 * width + value[:, 0], np.minimum(gap, least)
        out[:, table] = np.stack([code, other], 1)
    return out

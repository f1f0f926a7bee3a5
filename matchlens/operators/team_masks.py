"""Vectorised per-partition encodings of the signed indicator cells.

Two operators run inside Spark tasks on Arrow record batches (``mapInArrow``):
no row is ever handled in Python one at a time, and Spark keeps partitioning,
shuffling and aggregating the results.

* ``with_team_masks`` - each team of a row becomes a bit set over hero
  positions, stored as one long per 64 heroes. Equal masks mean equal lineups, so
  lineups and drafts group, count and estimate distinct values on small keys, and ``bit_count(mask & skill_mask)`` counts a team's
  carriers of a skill without exploding anything.
* ``pair_counts`` - per partition, hero-by-hero co-occurrence counts as
  matrix products of the 0/1 team matrices: same-team and opposite-team games,
  and the wins among them. Each partition emits at most (heroes x heroes)
  partial cells, which Spark sums with one small shuffle, so no per-match
  pairs are ever materialised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.codes import DIRE_CODE, RADIANT_CODE

_BITS = np.arange(64, dtype=np.uint64)


def side_matrices(codes: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows x width) 0/1 matrices of the cells exactly '1' and exactly '-1'."""
    n = len(codes)
    if n == 0:
        return np.zeros((0, width), dtype=bool), np.zeros((0, width), dtype=bool)
    if codes.null_count:
        codes = pc.fill_null(codes, pa.scalar([None] * width, codes.type))
    flat = codes.flatten()
    rad = pc.fill_null(pc.equal(flat, RADIANT_CODE), False).to_numpy(zero_copy_only=False)
    dire = pc.fill_null(pc.equal(flat, DIRE_CODE), False).to_numpy(zero_copy_only=False)
    return rad.reshape(n, width), dire.reshape(n, width)


def _masks(side: np.ndarray) -> pa.ListArray:
    """The rows of a 0/1 matrix as lists of 64-bit words."""
    n, width = side.shape
    words = -(-width // 64)
    padded = np.zeros((n, words * 64), dtype=np.uint64)
    padded[:, :width] = side
    packed = (padded.reshape(n, words, 64) << _BITS).sum(axis=2, dtype=np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * words), pa.array(packed.reshape(-1)))


MASK_FIELDS = "radiant_bits array<bigint>, radiant_size int, dire_bits array<bigint>, dire_size int"


def with_team_masks(df: DataFrame, codes: str, width: int, keep: Sequence[str]) -> DataFrame:
    """Replace the packed ``codes`` array by per-team hero masks and team sizes.

    Output: ``keep`` columns, then radiant_bits, radiant_size, dire_bits and
    dire_size. Bit ``i % 64`` of word ``i // 64`` is the hero at position i.
    """
    src = df.select(*keep, codes)
    schema = T.StructType([src.schema[k] for k in keep] + T._parse_datatype_string(MASK_FIELDS).fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = [b.column(k) for k in keep]
            for side in side_matrices(b.column(codes), width):
                columns += [_masks(side), pa.array(side.sum(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return src.mapInArrow(encode, schema)


def mask_bit(bits: Column, position: int) -> Column:
    """1 if the hero at ``position`` is in the mask, else 0."""
    return F.shiftright(F.get(bits, F.lit(position // 64)), position % 64).bitwiseAND(F.lit(1))


def mask_overlap(bits: Column, positions: Sequence[int]) -> Column:
    """Number of the given hero positions present in the mask (``bit_count`` of the AND)."""
    wanted: dict[int, int] = {}
    for p in positions:
        wanted[p // 64] = wanted.get(p // 64, 0) | 1 << (p % 64)
    total = F.lit(0)
    for word, mask in wanted.items():
        total = total + F.bit_count(F.get(bits, F.lit(word)).bitwiseAND(F.lit(_signed(mask)).cast("bigint")))
    return total.cast("int")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def in_label_order(labels: Sequence[str]) -> list[int]:
    """Positions of the labels in ascending binary string order."""
    return sorted(range(len(labels)), key=lambda i: labels[i].encode("utf-8"))


def mask_names(bits: Column, labels: Sequence[str], sep: str = ",") -> Column:
    """The labels of the set bits, in ascending binary label order, joined by ``sep``."""
    return F.concat_ws(sep, *[F.when(mask_bit(bits, i) == 1, F.lit(labels[i])) for i in in_label_order(labels)])


def mask_ranks(bits: Column, labels: Sequence[str]) -> Column:
    """The set bits as an ascending array of their labels' ranks in binary order."""
    ranks = [F.when(mask_bit(bits, i) == 1, F.lit(rank)) for rank, i in enumerate(in_label_order(labels))]
    return F.array_compact(F.array(*ranks))


PAIR_FIELDS = ("a", "b", "same_games", "same_wins", "cross_games", "cross_wins")

# Rows per matrix product: each product cell counts at most this many rows, well
# below 2**24, so float32 sums (fast BLAS) are exact integers.
EXACT_ROWS = 1 << 20


def pair_counts(df: DataFrame, codes: str, width: int, radiant_won: str, dire_won: str) -> DataFrame:
    """Hero-by-hero counts over the rows of ``df``, summed across partitions.

    ``radiant_won`` / ``dire_won`` are boolean columns. For positions a != b:
    same_games - rows with a and b on the same team; same_wins - of those,
    rows that team won; cross_games - rows with a and b on opposite teams;
    cross_wins - of those, rows a's team won.
    """
    src = df.select(
        codes,
        F.col(radiant_won).cast("boolean").alias("__rw"),
        F.col(dire_won).cast("boolean").alias("__dw"),
    )
    out = T.StructType(
        [T.StructField(n, T.IntegerType() if n in ("a", "b") else T.LongType(), False) for n in PAIR_FIELDS]
    )
    arrow_out = pa.schema([pa.field(n, pa.int32() if n in ("a", "b") else pa.int64(), False) for n in PAIR_FIELDS])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((4, width, width), dtype=np.int64)
        for b in batches:
            rad, dire = side_matrices(b.column(codes), width)
            rw_all = pc.fill_null(b.column("__rw"), False).to_numpy(zero_copy_only=False)
            dw_all = pc.fill_null(b.column("__dw"), False).to_numpy(zero_copy_only=False)
            # Chunks of at most EXACT_ROWS rows keep every float32 count exact.
            for start in range(0, len(rad), EXACT_ROWS):
                stop = start + EXACT_ROWS
                R, D = rad[start:stop].astype(np.float32), dire[start:stop].astype(np.float32)
                Rw = R * rw_all[start:stop].astype(np.float32)[:, None]
                Dw = D * dw_all[start:stop].astype(np.float32)[:, None]
                acc[0] += np.rint(R.T @ R + D.T @ D).astype(np.int64)
                acc[1] += np.rint(Rw.T @ R + Dw.T @ D).astype(np.int64)
                acc[2] += np.rint(R.T @ D + D.T @ R).astype(np.int64)
                acc[3] += np.rint(Rw.T @ D + Dw.T @ R).astype(np.int64)
        idx = np.arange(width)
        acc[0][idx, idx] = 0
        acc[1][idx, idx] = 0
        a, bb = np.nonzero(acc[0] + acc[2])
        if len(a):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(a.astype(np.int32)),
                    pa.array(bb.astype(np.int32)),
                    pa.array(acc[0][a, bb]),
                    pa.array(acc[1][a, bb]),
                    pa.array(acc[2][a, bb]),
                    pa.array(acc[3][a, bb]),
                ],
                schema=arrow_out,
            )

    partials = src.mapInArrow(partial, out)
    return partials.groupBy("a", "b").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in PAIR_FIELDS[2:]]
    )

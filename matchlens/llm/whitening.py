"""Whitened principal components of embeddings, from exact squares alone.

Every entry is counted in whole steps of 1/256. Equal vectors enter the fit once.
Variances of all dimensions, and of the sum of every two dimensions, come from
exact sums of squared centred values; the difference of such variances gives each
covariance (polarisation), so no products of different columns are needed. Spark
adds up the squares; only one number per pair of dimensions reaches the driver,
which finds the eigenvectors.

Values are centred on the whole number nearest to their mean before they are
squared. The rest of the mean, a fraction that all rows share, is taken off the
sums afterwards in exact arithmetic.

Odd input: vectors that are null or hold null or non-finite entries are left out;
an empty vector has no component, so no row; vectors of different length are fitted
apart; entries beyond 2**53 steps count as 2**53; repeated rows each get rows of
their own; a component without variance has a null ``whitened``; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable

STEPS = 256
LIMIT = 2.0**53
BLOCK = 512
#: Squares of the sum of two values below this size add up exactly over a block of doubles.
SMALL = 1 << 20
#: Components with less than this share of the largest variance are rounding noise.
NOISE = 1e-13
PARTS = "width int, a int, b int, digit int, value bigint"


class Model(NamedTuple):
    """What whitening needs about all fitted vectors of one length."""

    n: int
    centre: np.ndarray  #: whole numbers nearest to the means
    rest: list[int]  #: what the means exceed them by, times ``n``
    axes: np.ndarray  #: one column per component, divided by its standard deviation
    explained: list[float]


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and steps of the batch's vectors, one matrix per block of equal length."""
    vectors = batch.column("embedding")
    lengths = vectors.value_lengths().to_numpy()
    starts = vectors.offsets.to_numpy()[:-1]
    values = vectors.values.to_numpy()
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        for at in range(0, len(rows), BLOCK):
            own = rows[at : at + BLOCK]
            entries = values[starts[own][:, None] + np.arange(width)]
            yield own, np.clip(np.floor(entries * STEPS), -LIMIT, LIMIT).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes of the smallest integers that hold it, so that equal vectors have equal bytes."""
    for batch in batches:
        for _, x in _matrices(batch):
            size = np.abs(x).max(1)
            kinds = np.where(size < 1 << 15, 2, np.where(size < 1 << 31, 4, 8))
            rows = [v.astype(f"<i{kind}").tobytes() for v, kind in zip(x, kinds)]
            yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]] * len(x), pa.int32()), pa.array(rows, pa.binary())], ["width", "x"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Blocks of packed vectors of equal length."""
    for batch in batches:
        widths, rows = batch.column("width").to_numpy(), batch.column("x").to_pylist()
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for at in range(0, len(own), BLOCK):
                yield np.stack([np.frombuffer(rows[i], f"<i{len(rows[i]) // width}").astype(np.int64) for i in own[at : at + BLOCK]])


def _digits(width: int, a: int, b: int, value: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``value`` in parts that Spark can add up as longs, whatever its size."""
    digit = 0
    while not -(1 << 31) <= value < 1 << 31:
        yield width, a, b, digit, value & 0xFFFFFFFF
        value, digit = value >> 32, digit + 1
    yield width, a, b, digit, value


def _totals(fit: DataFrame, per_block: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Exact totals of what ``per_block`` gives for each block, by vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for x in _fitted(batches):
            own = per_block(x).astype(object)
            sums[x.shape[1]] = sums[x.shape[1]] + own if x.shape[1] in sums else own
        for width, table in sums.items():
            parts = [d for (a, b), v in np.ndenumerate(table) if v for d in _digits(width, a, b, int(v))]
            if parts:
                columns = [pa.array(c, t) for c, t in zip(zip(*parts), [pa.int32()] * 4 + [pa.int64()])]
                yield pa.RecordBatch.from_arrays(columns, ["width", "a", "b", "digit", "value"])

    found: dict[int, np.ndarray] = {}
    for r in fit.mapInArrow(run, PARTS).groupBy("width", "a", "b", "digit").agg(F.sum("value").alias("value")).collect():
        table = found.setdefault(r["width"], np.zeros((r["width"] + 1,) * 2, object))
        table[r["a"], r["b"]] += r["value"] << (32 * r["digit"])
    return found


def _sums(x: np.ndarray) -> np.ndarray:
    """Number of rows, then the sum of each dimension."""
    return np.concatenate([[len(x)], x.sum(0)])[None, :]


def _squares(centres: dict[int, np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each centred dimension (diagonal) and of each sum of two dimensions (above it)."""

    def run(x: np.ndarray) -> np.ndarray:
        y = (x - centres[x.shape[1]]).T
        y = y.astype(np.float64 if np.abs(y).max() < SMALL else object)
        table = np.zeros((len(y),) * 2, y.dtype)
        for i, own in enumerate(y):
            table[i, i] = (own * own).sum()
            pairs = y[i + 1 :] + own
            table[i, i + 1 :] = (pairs * pairs).sum(1)
        return table.astype(np.int64) if y.dtype != object else table

    return run


def covariance(n: int, rest: list[int], squares: np.ndarray) -> np.ndarray:
    """Covariances from sums of squares: half of what the variance of a sum exceeds the sum of variances by."""
    dims = range(len(rest))
    own = [n * squares[i, i] - rest[i] ** 2 for i in dims]
    v = np.empty((len(rest),) * 2)
    for i in dims:
        v[i, i] = own[i] / (n * n)
        for j in range(i + 1, len(rest)):
            v[i, j] = v[j, i] = (n * squares[i, j] - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) / (2 * n * n)
    return v


def fit_models(fit: DataFrame, components: int) -> dict[int, Model]:
    """A model for every vector length of ``fit`` (width, x)."""
    means, models = {}, {}
    for width, table in _totals(fit, _sums).items():
        n, *sums = table[0].tolist()
        centre = [(2 * s + n) // (2 * n) for s in sums]
        means[width] = n, np.array(centre, np.int64), [s - n * c for s, c in zip(sums, centre)]
    for width, squares in _totals(fit, _squares({w: m[1] for w, m in means.items()})).items():
        n, centre, rest = means.pop(width)
        v = covariance(n, rest, squares)
        values, axes = np.linalg.eigh(v)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        sound = values > NOISE * values[0]
        scale = np.where(sound, 1 / np.sqrt(np.where(sound, values, 1)), np.nan)
        models[width] = Model(n, centre, rest, axes * scale, np.where(sound, values / np.trace(v), 0.0).tolist())
    for width, (n, centre, rest) in means.items():  # all vectors are equal: there are no squares
        axes = np.full((width, min(components, width)), np.nan)
        models[width] = Model(n, centre, rest, axes, [0.0] * axes.shape[1])
    return models


def _whitened(x: np.ndarray, model: Model) -> np.ndarray:
    return ((x - model.centre) - np.array([r / model.n for r in model.rest])) @ model.axes


def _deviations(x: np.ndarray, model: Model) -> list[int]:
    """Exact sum of (n * x - sum)**2 over the dimensions of each row."""
    y, rest = x - model.centre, np.array(model.rest, object)
    small = np.abs(y).max() < SMALL and model.n * x.shape[1] < 1 << 43
    y, own = (y, rest.astype(np.int64)) if small else (y.astype(object), rest)
    squares, across, n = (y * y).sum(1).tolist(), (y * own).sum(1).tolist(), model.n
    always = int((rest * rest).sum())
    return [n * n * s - 2 * n * c + always for s, c in zip(squares, across)]


def identity_error(fit: DataFrame, models: dict[int, Model], components: int) -> float:
    """Largest difference between the covariance of the whitened fit and the identity."""
    names = [f"c{i}" for i in range(components)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _fitted(batches):
            own = _whitened(x, models[x.shape[1]])
            columns = [pa.array(own[:, i] if i < own.shape[1] else np.full(len(own), np.nan), from_pandas=True) for i in range(components)]
            yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]] * len(x), pa.int32()), *columns], ["width", *names])

    white = fit.mapInArrow(run, "width int, " + ", ".join(f"{c} double" for c in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    off = F.greatest(F.lit(0.0), *(F.abs(F.covar_pop(a, b) - float(a == b)) for a, b in pairs))
    return max((r["off"] for r in white.groupBy("width").agg(off.alias("off")).collect()), default=0.0)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Per sound row of (vec_id, embedding) and component: its whitened coordinate and the fit's figures.

    ``n`` counts the different vectors fitted, ``deviation`` is the exact squared
    distance of n times the row from the fit's sums, ``explained`` the component's
    share of all variance, and ``identity_error`` how far the whitened fit is from
    unit covariance.
    """
    double = F.col("embedding").cast("array<double>")
    sound = F.forall(double, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", double.alias("embedding"))
    fit = durable(kept.select("embedding").mapInArrow(_packed, "width int, x binary").distinct())
    models = fit_models(fit, components)
    error = identity_error(fit, models, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch):
                model = models[x.shape[1]]
                white, k = _whitened(x, model), len(model.explained)
                every = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(rows[every])),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array([model.n] * len(every), pa.int64()),
                        pa.array(_deviations(x, model), pa.decimal128(38, 0)).take(pa.array(every)),
                        pa.array(white.ravel(), from_pandas=True),
                        pa.array(model.explained * len(x), pa.float64()),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    key = vectors.schema["vec_id"].dataType.simpleString()
    found = kept.mapInArrow(run, f"vec_id {key}, component int, n bigint, deviation decimal(38,0), whitened double, explained double")
    return found.withColumn("identity_error", F.lit(error))

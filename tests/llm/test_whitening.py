"""Whitening against numpy's covariance and exact integers. Vectors are made up for these tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from matchlens.llm import queries, whitening


def _check(rows, got, components=4):
    """Compare with a direct computation; ``rows`` are (vec_id, embedding) with unique ids."""
    sound = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    fit = sorted({tuple(v) for v in sound.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    covariance = np.cov(np.array(fit, float).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c + 1) for i in sound for c in range(components)} and len(got) == components * len(sound)
    assert {r["n"] for r in got} == {n} and all(r["identity_error"] < 1e-9 for r in got)
    for c in range(components):
        own = [r for r in got if r["component"] == c + 1]
        expected = [(np.array(sound[r["vec_id"]]) - np.array(sums) / n) @ axes[:, c] / np.sqrt(values[c]) for r in own]
        white = np.array([r["whitened"] for r in own])
        assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-7
        assert np.allclose([r["explained"] for r in own], values[c] / np.trace(covariance))
        assert all(r["deviation"] == sum((n * x - s) ** 2 for x, s in zip(sound[r["vec_id"]], sums)) for r in own)


def test_components_of_made_up_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + [100, 0, -7, 0, 0, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(300, base[0].tolist()), (301, None), (302, [1.0] * 5 + [float("nan")]), (303, [None] * 6), (304, [float("inf")] * 6), (305, [])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, width string").repartition(3)
    _check([r for r in rows if r[0] != 305], whitening.whiten(df).collect())


def test_covariance_is_exact():
    rng = np.random.default_rng(4)
    x = rng.integers(-1000, 1000, (50, 4)) + 10**9
    n, sums = len(x), x.sum(0).tolist()
    centre = np.array([round(Fraction(s, n)) for s in sums])
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    found = whitening.covariance(n, rest, whitening._squares({4: centre})(x).astype(object))
    for i in range(4):
        for j in range(4):
            exact = sum((n * int(a[i]) - sums[i]) * (n * int(a[j]) - sums[j]) for a in x)
            assert found[i, j] == float(Fraction(exact, n**3))


def test_vectors_without_variance_and_of_other_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1e300, 1.0, 0.0]), (4, [-1e300, 0.0, 0.0]), (None, [0.0, 5.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten(df).collect()}
    assert len(got) == 2 * 2 + 3 * 3 and got[1, 1]["whitened"] is None and (got[1, 1]["n"], got[3, 1]["n"]) == (1, 3)
    assert got[3, 1]["whitened"] is not None and whitening.whiten(df.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_query_covers_every_sound_vector(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    _check(rows, queries.whitened_vectors(spark, folder).collect())

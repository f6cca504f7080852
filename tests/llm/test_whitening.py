"""Whitened embeddings against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from playmart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def test_components_of_many_spectra():
    rng = np.random.default_rng(0)
    spectra = [
        lambda n: rng.random(n), lambda n: 10.0 ** rng.uniform(-6, 6, n), lambda n: np.ones(n), lambda n: np.round(rng.random(n) * 4),
    ]
    for turn in range(60):
        size = int(rng.integers(1, 50))
        values = spectra[turn % 4](size)
        values[int(rng.integers(1, size + 1)) :] = 0
        frame = np.linalg.qr(rng.standard_normal((size, size)))[0]
        matrix = (frame * values) @ frame.T
        matrix = (matrix + matrix.T) / 2
        got, vectors = whitening.leading_components(matrix, 12)
        want = np.sort(values[values > 1e-11 * np.abs(matrix).sum(axis=1).max()])[::-1][:12]
        assert got == pytest.approx(want, rel=1e-9, abs=1e-12 * values.max(initial=0))
        assert np.abs(matrix @ vectors - vectors * got).max(initial=0) <= 1e-12 * values.max(initial=0)
        assert np.abs(vectors.T @ vectors - np.eye(len(got))).max(initial=0) < 1e-12


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 40)) + 3).astype("float32")
    good[:5] = good[5]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0], [None] * 40, [math.nan] * 40, [math.inf] + [0.0] * 39, [1e30] * 40]
    df = spark.createDataFrame(rows + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)], SCHEMA).repartition(4)
    got = {(r.vec_id, r.component): r for r in whitening.whitened(df, 5).collect()}
    assert set(got) == {(i, c) for i in range(300) for c in range(1, 6)}

    steps = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    away = 300 * steps - steps.sum(axis=0)
    for c in range(1, 6):
        mine = np.array([got[i, c].whitened for i in range(300)])
        plain = away / 300 @ vectors[:, -c] / math.sqrt(values[-c])
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-7
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum())
    assert all(r.n == 300 and r.identity_error < 1e-9 and r.deviation == (away[r.vec_id] ** 2).sum() for r in got.values())


def test_nothing_to_whiten(spark):
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)).count() == 0

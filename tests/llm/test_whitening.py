"""The eigenvector solver and the whitening of embeddings against numpy's own solver."""

from __future__ import annotations

import numpy as np
import pytest

from vigil.llm.eigen import leading
from vigil.llm.whitening import fit, fixed_point, whiten

RNG = np.random.default_rng(3)
SQUARE = RNG.normal(size=(70, 70))


@pytest.mark.parametrize("matrix", [
    SQUARE @ SQUARE.T, 1e9 * SQUARE[:2, :2] @ SQUARE[:2, :2].T, np.eye(9), np.zeros((4, 4)), np.ones((1, 1)),
    np.diag([5.0, 5, 5, 1, 0, 0]), np.kron(np.eye(5), [[2.0, 1], [1, 2]]) * 1e-9, np.ones((6, 6)),
], ids=["random", "large", "equal", "zero", "single", "repeated", "small", "rank one"])
def test_leading_eigenvectors(matrix):
    values, vectors = leading(matrix, 8)
    size = np.abs(matrix).max() or 1.0
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-13 * size * len(matrix), rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * size * len(matrix), rtol=0)


def test_equals_a_plain_whitening(spark):
    vectors = RNG.normal(size=(300, 12)) @ RNG.normal(size=(12, 12))
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12, [1.0] * 5, []]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    df = fixed_point(spark.createDataFrame(rows, "id long, v array<double>, Whitened string"), "v", 1024, 100_000)
    model = fit(df, "v", components=8)
    got = sorted(whiten(df, model, "v").collect())
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(int) + 100_000
    n, away = len(x), x - x.mean(axis=0)
    values, parts = np.linalg.eigh(away.T @ away / n)
    wanted = (away @ parts / np.sqrt(values))[:, ::-1][:, :8]
    found = np.array([r.whitened for r in got])
    assert [r.id for r in got] == list(range(n))
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert [int(r.deviation) for r in got] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert model.identity_error < 1e-9 and np.isclose(model.total_variance, values.sum())


def test_deviations_beyond_a_long_are_exact(spark):
    df = spark.createDataFrame([(1, [4_000_000_000, 0]), (2, [-3, 5])], "id long, v array<long>")
    got = {r.id: int(r.deviation) for r in whiten(df, fit(df, "v"), "v").collect()}
    assert got == {1: 4_000_000_003 ** 2 + 25, 2: 4_000_000_003 ** 2 + 25}


def test_tables_without_anything_to_whiten(spark):
    schema = "id long, v array<double>"
    for rows, kept in (([], 0), ([(1, None), (2, [])], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 2)):
        df = fixed_point(spark.createDataFrame(rows, schema), "v")
        assert [r.whitened for r in whiten(df, fit(df, "v"), "v").collect()] == [[]] * kept

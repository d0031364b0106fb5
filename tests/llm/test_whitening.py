"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from orderpulse.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


@pytest.mark.parametrize("spectrum", [np.arange(1, 41.0), 10.0 ** -np.arange(40), np.r_[np.full(12, 5.0), np.ones(28)], 1 + 1e-9 * np.arange(40), np.r_[3, 2, np.zeros(20)], np.array([2.0]), np.ones(9)])
def test_leading_eigenpairs(spectrum):
    rng = np.random.default_rng(2)
    basis, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
    matrix = (basis * spectrum) @ basis.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 8)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:8]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-14 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * expected[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((500, 12)) * np.arange(1, 13) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    unusable = [None, [], [1.0] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(unusable)], SCHEMA).repartition(4)
    found = whiten(frame).toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == np.repeat(np.arange(500), 8).tolist()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 500)
    expected = (centred @ directions[:, ::-1][:, :8]) / np.sqrt(values[::-1][:8])
    whitened = found.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(whitened, expected * np.sign((whitened * expected).sum(0)), atol=1e-8)
    assert [int(d) for d in found.deviation[found.component == 1]] == [sum(int(d) ** 2 for d in row) for row in 500 * x - x.sum(0)]
    assert np.allclose(found.explained[:8], values[::-1][:8] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_vectors_without_variance_or_without_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (1, [1.0, 2.0], 1, "")], SCHEMA)
    assert whiten(same).collect() == []
    assert whiten(same.limit(0)).collect() == []
    line = whiten(spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (2, [3.0, 2.0], 1, "")], SCHEMA)).collect()
    assert sorted((r.component, round(abs(r.whitened), 9), int(r.deviation)) for r in line) == [(1, 1.0, 2048**2)] * 2

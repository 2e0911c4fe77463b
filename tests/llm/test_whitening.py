"""Whitened vectors against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tripzones.llm.whitening import whiten_vectors


@pytest.mark.parametrize("rows_per_block", [7, 8192])
def test_rows_equal_a_local_whitening(table, rows_per_block):
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(200, 6)) @ np.diag([90, 60, 30, 20, 10, 5]) + 1000).astype(int)
    # Repeated vectors count once for the mean and covariance, but all rows come back.
    rows = [*enumerate(x.tolist()), *((1000 + n, x[0].tolist()) for n in range(90)), (5, x[7].tolist()), (None, x[1].tolist()), (2000, None)]
    got, model, error = whiten_vectors(table(rows, "vec_id long, vector array<long>"), 3, rows_per_block)
    fitted = np.unique(x, axis=0)
    assert model.count == len(fitted) and model.sums == fitted.sum(0).tolist() and error < 1e-9
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    got = got.collect()
    assert len(got) == len(rows) - 1
    whitened, given = np.array([r.whitened for r in got]), np.array([r.vector for r in got])
    wanted = (given - fitted.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(whitened * np.sign(whitened[0]), wanted * np.sign(wanted[0]))


def test_directions_without_variance_are_null(table):
    rows = [(1, [1, 2, 3]), (2, [3, 2]), (3, [1, 2, 3])]  # the second has a zero at the end
    got, model, error = whiten_vectors(table(rows, "vec_id long, vector array<long>"))
    assert {r.vec_id: [round(abs(v), 9) if v is not None else None for v in r.whitened] for r in got.collect()} == dict.fromkeys([1, 2, 3], [1.0, None, None])
    assert model.count == 2 and error < 1e-9 and [round(x, 9) for x in model.explained] == [1, 0, 0]
    got, model, error = whiten_vectors(table([(1, [4, 4])], "vec_id long, vector array<long>"))
    assert got.first().whitened == [None, None] and error is None


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])]])
def test_nothing_to_whiten(table, rows):
    got, model, error = whiten_vectors(table(rows, "vec_id long, vector array<long>"))
    assert got.columns == ["vec_id", "vector", "whitened"] and got.collect() == [] and model.count == 0 and error is None

"""Whitened embeddings against exact sums and a plain eigenvalue solver."""

from fractions import Fraction

import numpy as np
import pytest

from tablekit.llm.embedding_whitening import eigenvectors, on_grid, whiten


def symmetric(values: np.ndarray, seed: int) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = turn * values @ turn.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 40), np.r_[5, 5, 5, np.ones(20), 0, 0], 1 + np.arange(30) * 1e-9, np.r_[3 + np.arange(6) * 1e-12, 2, 2 - 1e-7, 1e-6, 1e-9], np.zeros(4), np.array([7.0]), 1e30 * np.arange(1, 9.0), np.geomspace(1, 1e-12, 25),
])
def test_eigenvectors_to_double_precision(values):
    a = symmetric(values, len(values))
    found, x = eigenvectors(a)
    size = max(np.abs(values).max(), 1e-300)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 2e-14 * len(a) * size
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 24)) * np.geomspace(3, 0.3, 24)).tolist()
    odd = [None, [float("nan")] * 24, [1.0] * 23 + [None], [float("inf")] * 24, [1e300] * 24, [], [0.5, 0.25], [2.5, 0.25], [9.0, 0.25]]
    table = spark.createDataFrame([(k, v, 1, 1) for k, v in enumerate(vectors + vectors[:40] + odd)], "vec_id long, embedding array<double>, x int, n int")
    rows = whiten(on_grid(table, 64, 1_000_000), 5).collect()
    grid = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(grid), [sum(c) for c in zip(*grid)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums)] for v in grid])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = {(r.vec_id, r.component): r for r in rows if r.vec_id < 340}
    assert len(found) == 340 * 5
    got = np.array([[found[k, c + 1].whitened for c in range(5)] for k in range(340)])
    signs = np.sign((got[:300] * expected).sum(axis=0))
    assert np.abs(got - np.r_[expected, expected[:40]] * signs).max() < 1e-9
    for (k, c), r in found.items():
        assert (r.n, r.deviation) == (n, sum((n * x - s) ** 2 for x, s in zip(grid[k % 300], sums)))
        assert abs(r.explained * values.sum() / values[-c] - 1) < 1e-9 and r.identity_error < 1e-9
    short = [(r.vec_id, r.component, r.whitened is None, r.n) for r in rows if r.vec_id >= 340]
    assert sorted(short) == [(340 + k, c, c == 2, 3) for k in (6, 7, 8) for c in (1, 2)]


def test_no_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(on_grid(spark.createDataFrame([], schema), 64, 0)).count() == 0
    same = whiten(on_grid(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], schema), 64, 0)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 1, 0, None, 0.0, None), (2, 1, 0, None, 0.0, None)] * 2

"""Whitening against numpy's own decomposition."""

import numpy as np
import pytest

from mercato.llm.queries import whitened_vectors
from mercato.llm.whitening import apply_whitening, fit_whitening, refined_eigenvectors


def rotated(values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    q = q + q @ (np.eye(len(q)) - q.T @ q) / 2
    a = (q * values) @ q.T
    return (a + a.T) / 2, q


@pytest.mark.parametrize("values", [np.linspace(1, 1.3, 40), np.r_[3, 3, 3, 2, 2 + 1e-9, 1, 0, 0], np.ones(5), np.ones(1)])
def test_refined_vectors_solve_clustered_matrices(values):
    a, _ = rotated(values.astype(np.longdouble))
    found, x = refined_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(np.sort(found) - np.sort(values)).max() < 1e-16
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-17 * 10 and np.abs(a @ x - x * found).max() < 1e-14


def test_clustered_eigenvectors_are_told_apart():
    values = np.r_[3, 2 + 1e-9, 2, 1].astype(np.longdouble)
    a, q = rotated(values)
    found, x = refined_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(np.abs((x[:, np.argsort(-found)] * q).sum(0)) - 1).max() < 1e-12


def test_components_equal_numpy_and_digest_is_exact(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) / 8).astype(np.float32)
    x[50:80] = x[0]
    odd = [(900, None, "a"), (901, [float("inf")] * 10, "a"), (902, [1.0, None], "a"), (903, [1.0] * 9, "a"), (904, [], "a")]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes = np.floor(1024 * x.astype(float)).astype(int) + 100_000
    sums, centred = codes.sum(0), codes - codes.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = np.abs(centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    got = whitened_vectors(spark, str(tmp_path)).collect()
    assert len(got) == 300 * 8
    for r in got:
        assert r.n == 300 and r.deviation == sum(int(d) ** 2 for d in 300 * codes[r.vec_id] - sums)
        assert abs(r.whitened) == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-12


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows, left in (([], 0), ([(1, [1.0, 2.0])], 1), ([(1, [1.0, 2.0]), (1, [1.0, 2.0])], 2)):
        table = spark.createDataFrame(rows, schema)
        got = apply_whitening(table, fit_whitening(table)).collect()
        assert [r.whitened for r in got] == [[]] * left

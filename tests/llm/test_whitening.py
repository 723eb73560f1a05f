"""Whitened embeddings against a plain eigendecomposition, and odd vectors."""

import os

import numpy as np
import pytest

from postmart.llm.whitening import pivoted_cholesky, rotate_apart, run_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label string, component int"


def _expected(vectors):
    x = np.floor(1024 * np.array(vectors, float)).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    return apart, values[::-1], axes[:, ::-1]


def test_whitening_equals_an_eigendecomposition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [r for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect() if r.embedding is not None]
    apart, values, axes = _expected([r.embedding for r in rows])
    place = {r.vec_id: at for at, r in enumerate(rows)}
    got = run_whitening(spark, folder).toPandas()
    assert len(got) == 8 * len(rows) and got.identity_error.max() <= 1e-9 and got.identity_error.nunique() == 1
    assert (got.n == len(rows)).all()
    at = got.vec_id.map(place).to_numpy()
    assert (got.deviation.to_numpy() == (apart**2).sum(1)[at]).all()
    for component, mine in got.groupby("component"):
        want = apart[mine.vec_id.map(place)] / len(rows) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want @ mine.whitened)
        assert np.allclose(mine.whitened, sign * want, atol=1e-8)
        assert np.allclose(mine.explained, values[component - 1] / values.sum(), rtol=1e-9)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], "x", 7), (2, [0.0, 1.0], None, 7), (2, [0.0, 1.0], "x", 7), (None, [3.0, 3.5], "x", 7),
        (3, None, "x", 7), (4, [None, 1.0], "x", 7), (5, [float("nan"), 1.0], "x", 7), (6, [float("inf"), 1.0], "x", 7),
        (7, [], "x", 7), (8, [1.0, 2.0, 3.0], "x", 7),
    ]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in got} == {4}


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_factor_of_a_matrix_of_lower_rank():
    wide = np.random.default_rng(5).normal(size=(9, 4))
    factor = rotate_apart(pivoted_cholesky(wide @ wide.T))
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, wide @ wide.T)
    products = factor.T @ factor
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-12)

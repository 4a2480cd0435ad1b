"""Whitening against numpy's eigenvectors and plain sums."""

import numpy as np
import pytest

from agrolake.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (12, 5), (64, 64), (5, 0)])
def test_axes_match_numpy(size, rank):
    draw = np.random.default_rng(size)
    x = draw.normal(size=(200, rank)) @ draw.normal(size=(rank, size)) * 10.0 ** draw.integers(-3, 3, size)
    square = x.T @ x
    factor = wh.pivoted_cholesky(square)
    assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, square, rtol=1e-6, atol=1e-10 * square.max(initial=0))
    axes, variances = wh.principal_axes(square)
    expected = np.linalg.eigvalsh(square)[::-1][:len(variances)]
    assert np.allclose(variances, expected, rtol=1e-9, atol=1e-13 * expected.max(initial=0))
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-7) and (rank == 0) == (len(axes) == 0)


def test_projections_match_numpy(spark):
    draw = np.random.default_rng(1)
    x = (draw.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)] + [(400, x[0].tolist(), "own"), (400, x[0].tolist(), "own")]
    odd = [(500, None, ""), (501, [1.0, None] * 3, ""), (502, [float("nan")] * 6, ""), (503, [float("inf")] * 6, ""), (504, [], ""), (505, [1.0] * 5, "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    model = wh.learn_whitening(vectors)
    whole = np.floor(x.astype(float) * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-9
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = wh.whitened(vectors, model).collect()
    assert sorted(r["vec_id"] for r in got) == [*range(300), 400, 400]
    for r in got:
        row = whole[r["vec_id"] % 400]
        assert int(r["deviation"]) == ((n * row - sums) ** 2).sum()
        expected = (row - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], SCHEMA)
    model = wh.learn_whitening(same)
    assert model.n == 1 and [r["whitened"] for r in wh.whitened(same, model).collect()] == [[], []]
    assert wh.learn_whitening(same.limit(0)) is None and wh.whitened(same, None).count() == 0


def test_large_sums_stay_exact():
    model = wh.Whitening(10 ** 9, [10 ** 9, 7], np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[3, -250]], np.int32)) == [(2 * 10 ** 9) ** 2 + (250 * 10 ** 9 + 7) ** 2]


def test_stored_embeddings(spark, odd_dir):
    got = wh.embedding_whitening(spark, odd_dir)
    usable = wh.whole_vectors(spark.read.parquet(odd_dir + "/embeddings.parquet"), "vec_id").count()
    assert got.count() == 4 * usable > 0 and got.filter("deviation is null or whitened is null or identity_error > 0.0001").count() == 0

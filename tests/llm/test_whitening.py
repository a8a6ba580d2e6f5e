"""Whitened embeddings against a plain eigendecomposition, with unusable and repeated vectors among the rows."""

import numpy as np
import pytest

from rillet.llm import whitening


def plain(vectors, count):
    """Whitened coordinates up to their sign, deviations and shares of variance of finite vectors."""
    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for v in vectors]).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    centred = once - once.mean(0)
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:count], parts[:, ::-1][:, :count]
    return (x - once.mean(0)) @ parts / np.sqrt(values), ((n * x - sums) ** 2).sum(1), values / centred.var(0).sum(), n


@pytest.mark.parametrize("size", [5, 40])
def test_whitening_equals_eigenvectors(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((400, size)) * np.linspace(1, 9, size) + 20
    vectors[100:250] = vectors[100]  # one vector many times over
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * size, "x"), (903, [None] * size, "x"), (904, [float("inf")] * size, "x"), (905, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string")
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    count = min(16, size)
    white, deviation, explained, n = plain(vectors, count)
    assert got.vec_id.tolist() == np.repeat(np.arange(400), count).tolist()
    assert got.component.tolist() == list(range(1, count + 1)) * 400
    assert set(got.n) == {n} == {251}
    assert got.deviation.tolist() == np.repeat(deviation, count).tolist()
    assert np.allclose(got.explained[:count], explained, rtol=1e-9)
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, count)), np.abs(white), atol=1e-7)
    assert got.identity_error.max() < 1e-9


def test_directions_without_variance_have_no_component(spark):
    """Two equal variances, and a dimension that never changes."""
    rows = [(i, [a / 64, b / 64, 3.0]) for i, (a, b) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
    assert sorted(set(got.component)) == [1, 2] and np.allclose(got.explained, 0.5) and got.identity_error.max() < 1e-9


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []


def test_search_ends_before_the_basis_is_complete():
    """Few strong directions among many weak ones: some passes are enough."""
    rng = np.random.default_rng(1)
    x = rng.standard_normal((2000, 200)) * np.concatenate([np.linspace(900, 300, 8), np.full(192, 1.0)])
    passes = []
    product = lambda z: (passes.append(z.shape[1]), x.T @ (x @ z))[1]
    values, vectors = whitening.bidiagonalise(product, 200, (x**2).sum(), 4, 8)
    assert np.allclose(values, np.linalg.svd(x, compute_uv=False)[:4], rtol=1e-10) and sum(passes) < 100
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)

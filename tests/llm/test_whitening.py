import numpy as np
import pytest

from epiwave.llm.bidiagonal import right_singular_vectors
from epiwave.llm.whitening import whiten

rng = np.random.default_rng(5)
TURNED = np.linalg.qr(rng.standard_normal((30, 30)))[0]
CHAIN = np.diag(np.abs(np.arange(-10, 11.0)) + 1) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)  # values in very close pairs


@pytest.mark.parametrize("matrix", [rng.standard_normal((50, 50)), np.eye(9), np.zeros((4, 4)), np.diag(np.repeat([4.0, 2, 1], 10)) @ TURNED,
                                    np.vstack([rng.standard_normal((6, 20)), np.zeros((14, 20))]), CHAIN, np.array([[2.0]])])
def test_singular_vectors(matrix):
    most = np.linalg.matrix_rank(matrix) or 2
    squares, vectors = right_singular_vectors(matrix, most)
    size = max(1, np.linalg.norm(matrix, 2) ** 2)
    assert np.allclose(squares, np.linalg.svd(matrix, compute_uv=False)[:most] ** 2, atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(most), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * squares, atol=1e-12 * size)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string").repartition(4)


def test_whitening_equals_a_direct_computation(spark):
    vectors = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 50).tolist()
    odd = [None, [], [1.0, 2.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    got = sorted(whiten(table(spark, vectors + vectors[:50] + odd), components=4, block=64).collect(), key=lambda r: r.vec_id)
    x = np.floor(64 * np.array(vectors + vectors[:50])).astype(np.int64)
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == list(range(n)) and {r.n for r in got} == {n}
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)
    assert [r.deviation for r in got] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    assert got[0].identity_error < 1e-10


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 3.0], [5.0, 6.0]], 1),
                                                 ([[1e300, 0.0], [-1e300, 1.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    got = whiten(table(spark, vectors)).collect()
    assert len(got) == sum(v is not None for v in vectors)
    assert all(len(r.whitened) == components and np.isfinite(r.whitened).all() for r in got)

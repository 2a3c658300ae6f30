"""Whitening against the eigenvectors that numpy finds, on vectors that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.llm import whitening

RNG = np.random.default_rng(4)
CASES = {
    "falling variances": RNG.standard_normal((300, 40)) * np.geomspace(1, 1e-5, 40),
    "equal variances": np.repeat(np.eye(9), 2, axis=0) * 3,
    "nearly equal variances": np.diag(np.r_[np.full(6, 1.0), np.full(4, 1 + 1e-12)]) @ np.linalg.qr(RNG.standard_normal((10, 10)))[0],
    "rank 2": RNG.standard_normal((50, 2)) @ RNG.standard_normal((2, 12)),
    "fewer rows than dimensions": RNG.standard_normal((3, 10)),
    "one dimension": RNG.standard_normal((20, 1)),
    "nothing": np.zeros((4, 6)),
}


@pytest.mark.parametrize("name", CASES)
def test_directions_are_orthonormal_eigenvectors(name):
    x = CASES[name]
    reduced, size = np.linalg.qr(x, mode="r"), x.shape[1]
    r = np.zeros((size, size))
    r[:len(reduced)] = reduced
    values, vectors = whitening.principal_directions(r, 8)
    gram, largest = x.T @ x, max(np.linalg.norm(x, 2) ** 2, 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(gram)[::-1][:8], atol=1e-13 * largest)
    assert np.allclose(gram @ vectors, vectors * values, atol=1e-12 * largest)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_small_singular_values_keep_their_digits():
    a, b = np.array([1.0, 1e-5, 1e-10]), np.array([1e-3, 1e-8])
    product = np.prod(whitening.squared_singular_values(a, b))
    assert product == pytest.approx(np.prod(a) ** 2, rel=1e-12)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, v array<double>, whitened int")


def test_far_from_the_origin_with_odd_rows(spark):
    x = np.floor(RNG.standard_normal((500, 12)) * 900) + 1e8
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    vectors = frame(spark, rows + odd).repartition(7)
    model = whitening.fit_whitening(vectors, "v", 5)
    assert model.n == 500 and model.sums.tolist() == x.sum(axis=0).tolist()
    values, directions = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    result = whitening.whiten(vectors, "v", model)
    got = np.array([r.whitened for r in result.orderBy("vec_id").collect()])
    wanted = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9)
    assert whitening.identity_error(result, 5) < 1e-10


def test_constant_and_missing_vectors(spark):
    same = frame(spark, [(i, [2.0, 3.0]) for i in range(3)])
    model = whitening.fit_whitening(same, "v")
    assert model.explained.tolist() == [0, 0]
    assert [r.whitened for r in whitening.whiten(same, "v", model).collect()] == [[0, 0]] * 3
    nothing = frame(spark, [(1, None)])
    assert whitening.whiten(nothing, "v", whitening.fit_whitening(nothing, "v")).collect() == []
    with pytest.raises(ValueError):
        whitening.fit_whitening(frame(spark, [(1, [1.0]), (2, [1.0, 2.0])]).select("v", F.lit(1)), "v")

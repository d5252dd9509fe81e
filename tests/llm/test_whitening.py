"""Whitening against plain linear algebra, on vectors made up for the tests."""

import random

import numpy as np
import pytest

from starmart.llm import whitening


def faddeev(matrix):
    """The characteristic polynomial by the Faddeev-LeVerrier recurrence in exact integers."""
    n, m, c = len(matrix), np.zeros_like(matrix), [1]
    for k in range(1, n + 1):
        m = matrix @ m + np.diag([c[-1]] * n).astype(object)
        c.append(-int(np.trace(matrix @ m)) // k)
    return c[::-1]


@pytest.mark.parametrize("n", [1, 2, 5, 9])
def test_characteristic_polynomial_is_exact(spark, n):
    rng = random.Random(n)
    a = np.array([[rng.randint(-10 ** 12, 10 ** 12) * rng.randint(0, 1) for _ in range(n)]
                  for _ in range(n)], object)
    assert whitening.characteristic_polynomial(spark, a + a.T) == faddeev(a + a.T)


def test_repeated_and_zero_roots(spark):
    turn = np.array([[3, 4, 0, 0], [-4, 3, 0, 0], [0, 0, 5, 0], [0, 0, 0, 5]], object)
    matrix = turn @ np.diag([7, 2, 7, 0]).astype(object) @ turn.T
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 4)
    assert [(round(r / 2 ** whitening.ROOT_BITS, 9), c) for r, c in roots] == [(175, 2), (50, 1)]
    vectors = whitening.components_of(spark, matrix, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(3))
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [175, 175, 50])


def test_scatter_is_exact_for_large_entries(spark):
    rng = random.Random(5)
    rows = [[rng.randint(-10 ** 13, 10 ** 13) for _ in range(3)] for _ in range(40)]
    df = spark.createDataFrame([(r,) for r in [*rows, [1, 2]]], "x array<long>").repartition(5)
    n, sums, matrix = whitening.scatter(df)
    x = np.array(rows, object)
    assert n == 40 and sums == x.sum(axis=0).tolist()
    assert (matrix == 40 * (x.T @ x) - np.outer(x.sum(axis=0), x.sum(axis=0))).all()


def test_whitened_vectors_of_odd_rows(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    odd = [None, [], [None] * 5, [float("nan")] + [0.0] * 4, [float("inf")] * 5, x[0]]
    table = spark.createDataFrame([(i, v, 3) for i, v in enumerate(x + odd)],
                                  "id long, v array<float>, component int")
    vectors = whitening.integer_vectors(table, "id", "v", 1000.0)
    got = whitening.whiten_embeddings(vectors, "id", 3).toPandas()
    assert sorted(got["id"].unique()) == [*range(300), 305] and (got["n"] == 301).all()
    values = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(values.T @ values / 301, np.eye(3)) and got["identity_error"][0] < 1e-9
    exact = np.floor(np.float32(x + [x[0]]).astype(float) * 1000)
    variance = np.linalg.eigvalsh(np.cov(exact.T, bias=True))[::-1]
    assert np.allclose(sorted(set(got["explained"]), reverse=True), (variance / variance.sum())[:3])
    deviation = ((301 * exact - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(v) for v in got[got["component"] == 1].sort_values("id")["deviation"]] == deviation.tolist()


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [2, 3]), (2, [2, 3])]):
        table = spark.createDataFrame(rows, "id long, x array<long>")
        assert whitening.whiten_embeddings(table, "id").count() == 0

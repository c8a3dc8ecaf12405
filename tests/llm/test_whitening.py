"""Whitening against NumPy's eigenvectors, with exact sums in Python numbers."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np

from visitlens.llm.whitening import SCALE, characteristic_polynomial, largest_roots, null_space, whiten, whitened_embeddings


def test_roots_are_exact_and_repeat(spark):
    # Eigenvalues 7, 7, 5, 0 in a basis of whole numbers.
    h = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = h @ np.diag([28, 28, 20, 0]).astype(object) @ h.T  # 16 times too large, as h @ h.T is 4
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -112 * 112 * 80, 112 * 112 + 2 * 112 * 80, -304, 1]
    assert [x / 2**96 for x in largest_roots(polynomial, 8)] == [112, 112, 80]


def test_close_eigenvalues_are_told_apart(spark):
    h = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = h @ np.diag([10**15 + 1, 10**15, 3, 1]).astype(object) @ h.T
    roots = largest_roots(characteristic_polynomial(spark, matrix), 4)
    assert [x / 2**96 for x in roots] == [4 * 10**15 + 4, 4 * 10**15, 12, 4]
    for i, root in enumerate(roots):
        vector = null_space(matrix, Decimal(root) / 2**96, 1)[:, 0]
        assert np.allclose(np.abs(vector @ h.astype(float) / 2), np.eye(4)[i], atol=1e-14)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x")]
    odd = [(900, None, "x"), (901, [None] + [0.0] * 11, "x"), (902, [math.nan] * 12, "x"), (903, [math.inf] * 12, "x"), (904, [1.0], "x"), (905, [], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, deviation string").repartition(5)
    got, model = whiten(frame, k=20)
    whole = np.floor(SCALE * np.array([r[1] for r in rows])).astype(np.int64)
    n = len(whole)
    apart = n * whole - whole.sum(axis=0)
    values, vectors = np.linalg.eigh((whole - whole.mean(axis=0)).T @ (whole - whole.mean(axis=0)) / n)
    wanted = (apart / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    found = {r["vec_id"]: r for r in got.collect()}
    assert len(found) == 300 and model.n == n == 301 and got.count() == 301
    white = np.array([found[r[0]]["whitened"] for r in rows])
    assert np.allclose(white * np.sign(white[0]) * np.sign(wanted[0]), wanted, atol=1e-8)
    assert [found[i]["deviation"] for i in range(300)] == (apart[:300] ** 2).sum(axis=1).tolist()
    assert np.allclose(model.roots / model.trace, values[::-1] / values.sum())


def test_vectors_without_variance_and_empty_tables(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert [(r["deviation"], r["whitened"]) for r in whiten(frame)[0].collect()] == [(0, [])] * 5
    assert whiten(frame.where("false"))[0].count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {len(r["whitened"]) for r in whiten(line)[0].collect()} == {1}


def test_all_embeddings(spark, sf001):
    got = whitened_embeddings(spark, sf001).toPandas()
    assert set(got["component"]) == set(range(1, 9)) and got["identity_error"].max() < 1e-9
    assert got["explained"].between(0, 1).all()

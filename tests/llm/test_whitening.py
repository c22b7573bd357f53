"""Whitened embeddings against exact sums over made-up vectors."""

import math

import numpy as np
import pytest

from lobbylens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("least,most", [(0, 1), (-300, 260), (-(2**40), 2**41)])
def test_bit_slices_give_exact_sums(least, most):
    rows = np.random.default_rng(1).integers(least, most, (777, 9))
    rows[:, 4] = least
    products, sums = whitening.scatter(rows)
    exact = rows.astype(object)
    assert (products == exact.T @ exact).all() and (sums == exact.sum(axis=0)).all()


def test_rows_are_whitened(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((500, 6)) @ draw.standard_normal((6, 6)) + 3).tolist()
    vectors += vectors[:150] + [[0.0] * 6, [-0.0] * 6]
    odd = [None, [], [float("nan")] * 6, [1.0, None] * 3, [float("inf")] * 6]
    frame = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors + odd)], SCHEMA)
    found = whitening.whiten(frame.repartition(5)).collect()
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    out = np.full((len(vectors), 4), np.nan)
    for r in found:
        out[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9 and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(np.linalg.eigvalsh(covariance)[-r.component] / np.trace(covariance), rel=1e-9)
    assert len(found) == 4 * len(vectors)
    of_fit = out[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(of_fit.T @ of_fit / n, np.eye(4), atol=1e-9) and np.allclose(of_fit.mean(axis=0), 0, atol=1e-9)


def test_few_and_constant_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [5.0]), (4, [1e300, -1e300, 0.0]), (5, [0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.component): (r.n, r.whitened) for r in whitening.whiten(frame).collect()}
    assert found[1, 1][0] == 2 and abs(found[1, 1][1]) == pytest.approx(1) and found[1, 2] == (2, None) and found[3, 1] == (1, None)
    assert abs(found[4, 1][1]) == pytest.approx(1) and found[4, 2][1] is None
    assert whitening.whiten(frame.limit(0)).count() == 0

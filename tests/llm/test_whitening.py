"""Whitened vectors against numpy, with odd vectors among them."""

import math
from fractions import Fraction

import numpy as np
import pytest

from staylake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, white string, deviation int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "w", 1) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up_vectors():
    """Correlated vectors far from the origin; one makes up a third of the rows."""
    draw = np.random.default_rng(3)
    free = draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) + [1000, -500, 0, 3, 0.25]
    return [*free.tolist(), *[free[0].tolist()] * 30]


def test_components_match_numpy(spark):
    vectors = made_up_vectors()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    rows, fitted, error = whitening.whiten(table(spark, vectors + odd))
    found = {r.vec_id: r for r in rows.collect()}
    assert set(found) == set(range(len(vectors))) and rows.columns == ["vec_id", "deviation", "white"]
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert (fitted.count, fitted.sums) == (n, sums.tolist())
    covariance = np.cov(distinct.T.astype(float), bias=True)
    assert np.allclose(fitted.covariance, covariance, rtol=1e-9)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    for k, row in enumerate(x):
        assert found[k].white.deviation == ((n * row - sums) ** 2).sum()
        assert np.allclose(np.abs(found[k].white.whitened), np.abs((row - sums / n) @ directions / np.sqrt(values)), atol=1e-7)
    assert np.allclose(fitted.explained, values / np.trace(covariance)) and error < 1e-9


def test_covariances_are_exact(spark):
    """Sums of squares that doubles and longs cannot hold still give the covariance to the last digit."""
    vectors = [[float(1 << 35), 1.0], [float(1 << 35) + 1, 2.0], [0.0, 3.0]]
    _, fitted, _ = whitening.whiten(table(spark, vectors))
    x = [[int(256 * c) for c in v] for v in vectors]
    means = [Fraction(sum(v[d] for v in x), 3) for d in range(2)]
    for i in range(2):
        for j in range(2):
            assert fitted.covariance[i, j] == float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in x) / 3)


@pytest.mark.parametrize("vectors, kept", [([], 0), ([None], 0), ([[1.0, 2.0]], 1), ([[1.0, 2.0]] * 3, 3), ([[]], 1)])
def test_no_variance_gives_no_values(spark, vectors, kept):
    rows, fitted, error = whitening.whiten(table(spark, vectors))
    found = rows.collect()
    assert len(found) == kept and error is None
    assert all(value is None for row in found for value in row.white.whitened) and not fitted.explained.any()


def test_shorter_vectors_end_in_zeros_and_lines_have_one_direction(spark):
    rows, fitted, error = whitening.whiten(table(spark, [[1.0, 0.0], [2.0], [3.0, 0.0]]))
    assert fitted.sums == [6 * 256, 0] and error < 1e-9
    assert sorted(round(r.white.whitened[0], 6) for r in rows.collect()) == [-1.224745, 0.0, 1.224745]

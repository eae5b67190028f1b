"""Whitening of small made-up vectors against exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n string, x string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "other", None) for i, v in enumerate(vectors)], VECTORS)


def _expected(vectors):
    """Sums, covariance and squared distances by fractions, over the different grid vectors."""
    grid = [tuple(math.floor(64 * float(np.float32(c))) for c in v) for v in vectors]
    fit = sorted(set(grid))
    n, size = len(fit), len(fit[0])
    means = [Fraction(sum(v[i] for v in fit), n) for i in range(size)]
    covariance = [[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in fit) / n) for j in range(size)] for i in range(size)]
    return grid, fit, n, means, np.array(covariance)


@pytest.mark.parametrize("scale", [1, 3_000_000])
def test_against_fractions(spark, scale):
    chance = np.random.default_rng(4)
    good = (chance.normal(size=(60, 5)) @ chance.normal(size=(5, 5)) * scale + 3 * scale).tolist()
    good += good[:10]
    odd = [None, [], [1.0] * 4 + [None], [1.0] * 4 + [math.nan], [1.0] * 4 + [math.inf], [1e30] * 5, [1.0] * 7]
    rows = whiten(_frame(spark, good + odd), components=3).orderBy("vec_id").collect()
    grid, fit, n, means, covariance = _expected(good)
    assert [row.vec_id for row in rows] == list(range(len(good)))
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    np.testing.assert_allclose(rows[0].explained, values[:3] / values.sum(), rtol=1e-9)
    for row, x in zip(rows, grid):
        exact = sum((n * c - n * mean) ** 2 for c, mean in zip(x, means))
        assert (row.n, row.deviation) == (n, int(exact) if exact < 2**63 else None)
        assert row.identity_error < 1e-9
    whitened = np.array([row.whitened for row in rows])
    once = whitened[[grid.index(x) for x in fit]]
    np.testing.assert_allclose(once.T @ once / n, np.eye(3), atol=1e-8)
    # Projecting back onto the grid vectors gives the axes: unit eigenvectors of the covariance.
    axes = (np.array(fit, float) - np.array(means, float)).T @ once / n / np.sqrt(values[:3])
    np.testing.assert_allclose(covariance @ axes, axes * values[:3], rtol=1e-6, atol=1e-6 * values[0])


def test_few_or_no_vectors(spark):
    assert whiten(_frame(spark, [])).count() == whiten(_frame(spark, [None, []])).count() == 0
    same = whiten(_frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(row.n, row.deviation, row.whitened, row.explained) for row in same] == [(1, 0, [None, None], [0.0, 0.0])] * 3
    line = whiten(_frame(spark, [[0.0, 0.0], [1.0, 0.0]])).orderBy("vec_id").collect()
    assert sorted(row.whitened[0] for row in line) == pytest.approx([-1, 1]) and line[0].whitened[1] is None

"""Links of thousands of made-up vectors against exhaustive comparison."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import vector_links
from marketlens.llm.vector_links import link_vectors


def _compare(spark, x, least_recall=0.98):
    frame = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, embedding array<float>").repartition(8)
    rows = link_vectors(frame).orderBy("vec_id").collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([row.n_links for row in rows])
    assert (links <= near.sum(1)).all() and links.sum() >= least_recall * near.sum() > 0
    return rows


@pytest.mark.parametrize("spread", [0.035, 0.01])
def test_groups_of_many_sizes(spark, spread):
    chance = np.random.default_rng(6)
    sizes = [1] * 3_000 + [2] * 300 + [40] * 10 + [2_400]
    centres = chance.normal(size=(len(sizes), 32))
    x = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), sizes, axis=0)
    x = (x + chance.normal(size=x.shape) * spread).astype(np.float32)
    rows = _compare(spark, x)
    if spread == 0.01:  # All of a group are linked, so the groups are known; the search may miss a few.
        first = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        assert (np.array([row.component_id for row in rows]) == first).mean() > 0.999


def test_centres_are_apart_and_cover_all():
    chance = np.random.default_rng(2)
    rows = chance.normal(size=(3_000, 4))
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    kept = vector_links._far_apart(rows)
    near = kept @ kept.T - 2 * np.eye(len(kept))
    assert near.max() < vector_links.APART and (rows @ kept.T).max(1).min() >= vector_links.APART

"""Neighbours against the products of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import vectors
from flowlens.llm.vectors import nearest_neighbours

SCHEMA = "vec_id long, vector array<float>, label int"


def recall(found, data, nearest=20):
    ids, all_vectors = zip(*data)
    ids, matrix, hits, wanted = np.array(ids), np.array(all_vectors, np.float32).astype(float), 0, 0
    by_query = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append(row)
    for at in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[at]
        others = np.flatnonzero(ids != ids[at])
        true = others[np.lexsort([ids[others], -scores[others]])][:nearest]
        rows = sorted(by_query[ids[at]], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(true) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len({int(ids[i]) for i in true} & {r.vec_id for r in rows})
        wanted += len(true)
    return hits / wanted


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (100, 10)])
def test_recall(spark, monkeypatch, blocks):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", blocks[1])
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    points = (centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 24))) * rng.uniform(0.5, 2, (4000, 1))
    points[1000:1400] = points[0]
    data = [(i, p.tolist()) for i, p in enumerate(points)]
    found = nearest_neighbours(spark.createDataFrame([(*r, 1) for r in data], SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert recall(found, data) > 0.95


@pytest.mark.parametrize("length", [1e6, 1e20, 1e-20])
def test_single_vectors_of_another_length(spark, length):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[[7, 40]] *= length
    data = [(i, p.tolist()) for i, p in enumerate(points)]
    found = nearest_neighbours(spark.createDataFrame([(*r, 1) for r in data], SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) == 150 * 20
    assert recall(found, data) > 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    data = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [-1.0, 0.5])]
    odd = [(40, None), (60, [0.0, 0.0]), (80, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [1.0]), (10, [])]
    df = spark.createDataFrame([(*r, None) for r in data + odd], SCHEMA)
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    assert recall(found, data) == 1
    assert nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0

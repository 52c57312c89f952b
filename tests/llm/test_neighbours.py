"""Recall and exact scores against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alarmlens.llm import neighbours


@pytest.mark.parametrize("spread_out", [True, False])
def test_recall_and_scores(spark, spread_out):
    pick = np.random.default_rng(3)
    points = pick.normal(size=(3000, 16))
    if not spread_out:
        points = points[:40].repeat(75, axis=0) + 0.1 * points
        points[:700] = points[0]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        exact = points @ points[query]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, exact[own.vec_id])
        exact[query] = -np.inf
        best = np.lexsort((np.arange(len(points)), -exact.round(9)))[:20]
        hits += len(set(best) & set(own.vec_id))
    assert got.query_id.nunique() == 150
    assert hits / (20 * 150) >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(20, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    assert sorted(tuple(r) for r in neighbours.nearest_neighbours(df, asks).collect()) == [(20, 1, 1, 1.0), (20, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), asks).collect() == []


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recall_on_many_clusters(spark, seed):
    """With 50 lists in tight clusters, the nearest centroid can lie behind farther ones."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(50, 64))
    points = centres[pick.integers(50, size=20_000)] + 0.1 * pick.normal(size=(20_000, 64))
    schema = "vec_id long, embedding array<double>"
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(points)), "embedding": list(points)}), schema)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        exact = points @ points[query]
        exact[query] = -np.inf
        hits += len(set(np.argsort(-exact)[:20]) & set(own.vec_id))
    assert len(got) == 20 * 200
    assert hits / (20 * 200) >= 0.9

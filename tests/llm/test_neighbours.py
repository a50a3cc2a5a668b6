"""Nearest-neighbour search against all pairs, on random vectors made here."""

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm import neighbours


def test_recall_and_ties(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((2500, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:160] = x[100]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [1.0] * 23 + [None]), (3020, [float("inf")] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    out = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    queries = range(0, 2500, 20)
    assert set(out.query_id) == set(queries) and (out.groupby("query_id").size() == 10).all()
    hits = 0
    for q in queries:
        found = out[out.query_id == q].sort_values("rank")
        best = np.lexsort((np.arange(2500), -exact[q].round(12)))[:10]
        hits += len(set(best) & set(found.vec_id))
        assert np.allclose(found.score, exact[q][found.vec_id]) and (np.diff(found.score) <= 0).all()
    assert hits / 10 / len(queries) >= 0.95
    assert out[out.query_id == 100].vec_id.tolist() == list(range(101, 111))


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert neighbours.nearest(df.filter("vec_id = 0"), F.lit(True)).isEmpty()
    assert neighbours.nearest(df.filter("false"), F.lit(True)).isEmpty()


def test_isolated_cluster_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(5)
    x = np.abs(rng.standard_normal((2500, 16)))
    x[:6] *= -1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = neighbours.nearest(df, F.col("vec_id") < 6).toPandas()
    exact = x[:6] @ x.T
    for q in range(6):
        exact[q, q] = -np.inf
        found = out[out.query_id == q].vec_id
        assert len(found) == 20 and len(set(found) & set(np.argsort(-exact[q])[:20])) >= 18


def test_nearest_are_exact_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 22, raising=False)
    monkeypatch.setattr(neighbours, "BLOCK", 100, raising=False)
    x = np.random.default_rng(11).standard_normal((4000, 48)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    out = neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").toPandas()
    exact = x[::20].astype(float) @ x.astype(float).T
    exact[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    assert (out.vec_id.to_numpy().reshape(200, 20) == np.argsort(-exact, axis=1)[:, :20]).all()


def test_walks_find_most_by_themselves():
    x = np.random.default_rng(3).standard_normal((4000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    places, scores = neighbours._walk(x[:100], x, neighbours._linked(x), neighbours.BEAM)
    found = np.take_along_axis(places, np.argsort(-scores, axis=1)[:, :20], 1)
    best = np.argsort(-(x[:100] @ x.T), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(b)) / 20 for f, b in zip(found, best)]) >= 0.9

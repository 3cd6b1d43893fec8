"""Nearest vectors against a search of all rows."""

import numpy as np
from pyspark.sql import functions as F

from vaultflow.llm.neighbours import nearest_neighbours


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 12_000)] + 0.5 * rng.normal(size=(12_000, 24))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, id string")
    found = nearest_neighbours(rows, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        assert near["rank"].tolist() == list(range(1, 11)) and query not in set(near["vec_id"])
        assert np.allclose(near["score"], distance[near["vec_id"]], rtol=1e-12) and near["score"].is_monotonic_increasing
        distance[query] = np.inf
        hits += len(set(near["vec_id"]) & set(np.argsort(distance)[:10]))
    assert found["query_id"].nunique() == 120 and hits / 1200 >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]),
            (8, [1.0, 0.0]), (100, [0.0, 0.0]), (200, None), (None, [1.0, 0.0]), (9, []), (8, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 8, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_queries_are_not_broadcast_once_for_every_block_of_rows(spark, capsys):
    rows = spark.createDataFrame([(k, [float(k % 7), float(k)]) for k in range(300)], "vec_id long, embedding array<double>")
    nearest_neighbours(rows, F.col("vec_id") % 100 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Nearest neighbours: recall against comparing all, exact scores, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from regionlens.llm.nearest import BLOCK_ROWS, _best, _blocks, nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (30, 12))
    vectors = (centres[rng.integers(0, 30, 2500)] + rng.normal(0, 0.4, (2500, 12))).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (None, [1.0] * 12), (20, vectors[20].tolist())]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] and
                                  [*((i, v.tolist(), "x") for i, v in enumerate(vectors)), *((i, v, "x") for i, v in odd)], SCHEMA)
    got = nearest_by_inner_product(spark, table, F.col("vec_id") % 20 == 0).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
        np.testing.assert_allclose(own["score"], exact[own["vec_id"]] @ exact[query], rtol=1e-12)
        assert list(zip(-own["score"], own["vec_id"])) == sorted(zip(-own["score"], own["vec_id"]))
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += (own["score"] >= np.sort(scores)[-20] - 1e-9).sum()
    assert got["query_id"].nunique() == 125 and hits / len(got) >= 0.9


def test_few_rows_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x")], SCHEMA)
    assert [tuple(r) for r in nearest_by_inner_product(spark, table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_by_inner_product(spark, table.limit(0), F.col("vec_id") == 0).count() == 0


def test_outlying_query_among_copies_gets_all_its_rows(spark):
    # The outlier is alone in its leaf, and all other queries find their copies in the first one.
    vectors = np.r_[np.repeat(np.eye(9)[1:], 50, axis=0), 3 * np.eye(1, 9)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_by_inner_product(spark, table, F.col("vec_id") % 5 == 0).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {i: 20 for i in range(0, 401, 5)}


def test_best_equals_sorting_all_scores_of_visited_leaves():
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (300, 9)) * rng.choice([1e-3, 1, 1e3], (300, 1))
    vectors[50:120] = vectors[50]
    vectors[120:180] = vectors[120] * (1 + 1e-15 * rng.integers(0, 9, (60, 1)))
    ids, leaves, queries = rng.permutation(300), rng.integers(0, 5, 300), np.arange(0, 300, 3)
    visited = rng.random((len(queries), 5)) < 0.6
    got = _best(ids[queries], vectors[queries], ids, vectors, 7, leaves, visited)
    expected = []
    for query, open_leaves in zip(queries, visited):
        scores = np.zeros(300)
        for part in range(9):
            scores += vectors[query, part] * vectors[:, part]
        others = [(-scores[i], ids[i]) for i in range(300) if i != query and open_leaves[leaves[i]]]
        expected += [(ids[query], i, -score) for score, i in sorted(others)[:7]]
    assert list(got.itertuples(index=False, name=None)) == expected


def test_small_neighbouring_leaves_share_a_block_and_large_ones_are_split():
    half = BLOCK_ROWS // 2
    assert _blocks({4: half, 0: half, 1: half, 2: 3 * BLOCK_ROWS + 1, 6: 1}) == {
        0: (0, 1), 1: (0, 1), 2: (1, 4), 4: (2, 1), 6: (2, 1)}


def test_queries_meet_every_part_of_a_split_leaf(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(0, 1, (50, 4))
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    monkeypatch.setattr("regionlens.llm.nearest.BLOCK_ROWS", 7)
    got = nearest_by_inner_product(spark, table, F.col("vec_id") == 0, k=49).collect()
    assert sorted(r.vec_id for r in got) == list(range(1, 50))

"""Bit-sliced search against sorting all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionlens.llm.bitslices import SlicedBlock, top_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, block string"


def plainly(rows, every, k):
    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows}
    return sorted(
        (q, rank, i, score)
        for q in whole if q % every == 0
        for rank, (score, i) in enumerate(sorted(
            ((sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q),
            key=lambda s: (-s[0], s[1]))[:k], 1))


@pytest.mark.parametrize("rows", [1, 63, 200])
def test_block_takes_best_rows_with_ties_by_id(rows):
    rng = np.random.default_rng(rows)
    ids, vectors = rng.permutation(rows), rng.integers(-3, 3, (rows, 5))
    block = SlicedBlock(ids, vectors)
    for query in rng.integers(-4, 4, (20, 5)):
        best = sorted((-int(v @ query), i) for i, v in zip(ids, vectors) if i != 0)[:7]
        assert sorted(block.ids[block.top(query, 7, 0)]) == sorted(i for _, i in best)


@pytest.mark.parametrize("largest", [1, 40, 2**20])
def test_slices_add_up_to_inner_products(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (150, 7))
    vectors[:, 2] = 5
    block = SlicedBlock(np.arange(150), vectors)
    for query in [*rng.integers(-largest, largest + 1, (20, 7)), np.eye(7, dtype=int)[2], np.zeros(7, int)]:
        slices = block.score_slices(query)
        sums = sum((np.unpackbits(s.view(np.uint8), bitorder="little")[:150].astype(np.int64) << place
                    for place, s in enumerate(slices)), np.zeros(150, np.int64))
        assert len(set((sums - vectors @ query).tolist())) == 1


def test_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[40:140] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [float("inf")] + [0.1] * 7),
           (1060, [None] + [0.1] * 7), (None, [0.1] * 8), rows[20]]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA)
    got = top_by_inner_product(table, F.col("vec_id") % 20 == 0, k=20)
    assert sorted(map(tuple, got.collect())) == plainly(rows, 20, 20)


def test_few_rows_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x")], SCHEMA)
    assert [tuple(r) for r in top_by_inner_product(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048)]
    assert top_by_inner_product(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_large_components(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (60, 4)).astype(np.float32)
    vectors[7, 1] = vectors[41, 1] = 1e9
    vectors[20, 2] = -3e9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, top_by_inner_product(table, F.col("vec_id") % 20 == 0, k=5).collect())) == plainly(rows, 20, 5)
    huge = spark.createDataFrame([(i, [3e38, 1.0], "x") for i in range(3)], SCHEMA)
    assert [tuple(r) for r in top_by_inner_product(huge, F.col("vec_id") == 0, k=1).collect()] == [(0, 1, 1, 2**63 - 1)]

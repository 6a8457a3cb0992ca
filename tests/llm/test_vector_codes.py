"""Vector codes against a plain search of every entry."""

import math
import os
from hashlib import sha256

import numpy as np
import pytest

from regionlens.llm import queries
from regionlens.llm.vector_codes import Codebook, learn_codebooks, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plainly(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks in plain Python."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, *_ in sorted(rows)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(own[n]) for c in zip(*own[n])) if n in own else entry
                        for n, entry in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (bytes(n for _, n in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize("size, spread", [(1, 5), (2, 1), (40, 2), (256, 60)])
def test_list_search_equals_reading_all_entries(size, spread):
    rng = np.random.default_rng(size)
    book = Codebook(rng.integers(-spread, spread, (size, 3)))
    parts = rng.integers(-spread, spread, (500, 3))
    entries, distances = book.nearest(parts)
    every = ((parts[:, None] - book.entries) ** 2).sum(axis=2)
    assert (entries == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


def test_equals_plain_codes(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (400, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x"), (1001, [float("nan")] * 8, 1, "x"), (1002, [None] + [0.1] * 7, 1, "x"),
           (1003, [float("-inf")] + [0.1] * 7, 1, "x"), (1004, [], 1, "x"), (1005, [0.1] * 4, 1, "x"),
           (None, [0.1] * 8, 1, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    coder = learn_codebooks(table, entries=30)
    got = with_label_errors(coder.encode(table)).collect()
    codes, digest = plainly(rows, entries=30)
    assert {r.vec_id: (r.code.hex(), r.error) for r in got} == codes and len(got) == len(codes)
    assert coder.sha256 == digest
    sums = {}
    for i, _, label, _ in rows:
        sums[label] = sums.get(label, 0) + codes[i][1]
    assert all(r.label_error == sums[r.label] for r in got)


def test_large_values_repeated_rows_and_empty_table(spark):
    rows = [(1, [1e30, 0.0, 0.0, 0.0], 1, "x"), (2, [-1e30, 0.0, 0.0, 0.0], 1, "x"), (2, [-1e30, 0.0, 0.0, 0.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    coder = learn_codebooks(table)
    got = sorted((r.vec_id, r.code.hex(), r.error) for r in coder.encode(table).collect())
    assert got == [(1, "00000000", 0), (2, "01000000", 0), (2, "01000000", 0)]
    none = learn_codebooks(table.limit(0)).encode(table.limit(0))
    assert none.columns == ["vec_id", "embedding", "label", "code", "error"] and none.count() == 0


def test_query_over_tables(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    codes, digest = plainly(rows)
    got = queries.vector_part_codes(spark, sf001).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes
    assert {r.codebooks_sha256 for r in got} == {digest}

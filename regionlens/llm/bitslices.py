"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  A block of rows is stored as bitmaps: slice
``b`` of a dimension holds bit ``b`` of that component for every row of the
block.  The scores of all rows for one query are then sums of whole bitmaps,
added 64 rows at a time with full adders.  The best rows are chosen from the
most significant slice of the sum downward; the rows that tie at the boundary
are taken by smallest id, so the result is exact.

Every query meets every block once.  Blocks and groups of queries are dealt out
over the cluster in pairs, each of which keeps ``k`` rows a query; a second step
merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block (bitmaps of 2 KB), and queries that a task compares with it.
BLOCK_ROWS = 16_384
QUERY_ROWS = 1024
# Components beyond this count as this: differences of two stay in 64 bits.
LARGEST = 2**61


def _slices(values: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of the non-negative integers ``values``, lowest bit first."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros(rows, np.int64)
    padded[:len(values)] = values
    return [np.packbits((padded >> bit).astype(np.uint8) & 1, bitorder="little").view(np.uint64)
            for bit in range(int(values.max(initial=0)).bit_length())]


def _add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The lowest bit of each row's sum, and the bitmaps to carry to the next
    place.  Full adders take a third of the bitmaps each at once, in place."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a, b, c = bitmaps[:third], bitmaps[third:2 * third], bitmaps[2 * third:3 * third]
        half = a ^ b
        a &= b
        a |= half & c
        c ^= half
        carries.append(a)
        bitmaps = bitmaps[2 * third:]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


class SlicedBlock:
    """A block's rows, in the order of their ids, as bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rows = np.zeros(-(-len(ids) // 64) * 64, np.uint8)
        rows[:len(ids)] = 1
        self.all = np.packbits(rows, bitorder="little").view(np.uint64)
        slices = [_slices(column) for column in (self.vectors - self.vectors.min(axis=0)).T]
        # The component and the bit of it that each bitmap holds.
        self.component = np.repeat(np.arange(len(slices)), [len(own) for own in slices])
        self.bit = np.array([bit for own in slices for bit in range(len(own))], np.int64)
        up = np.array([bitmap for own in slices for bitmap in own], np.uint64).reshape(-1, len(self.all))
        # Weights below 0 take the complements, so that only non-negative numbers are added.
        self.bitmaps = np.concatenate([up, ~up])

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of ``query . row`` less a constant, lowest bit first."""
        weights = np.abs(query)[self.component]
        own = np.arange(len(weights)) + len(weights) * (query < 0)[self.component]
        places = int(weights.max(initial=0)).bit_length() + int(self.bit.max(initial=0))
        # A bitmap counts once for each bit of its weight, as many places higher.
        shift = np.arange(places)[:, None] - self.bit
        counts = (shift >= 0) & (weights >> shift.clip(0, 63) & 1 == 1)
        out, carries = [], []
        while len(out) < places or carries:
            added = [self.bitmaps[own[counts[len(out)]]]] if len(out) < places else []
            total, carries = _add(np.concatenate(added + carries))
            out.append(total)
        return out

    def top(self, query: np.ndarray, k: int, but: int) -> np.ndarray:
        """Positions of the ``k`` rows with the highest scores, ties by id; the
        row with the id ``but`` takes no part."""
        open_rows, sure = self.all.copy(), np.zeros_like(self.all)
        own = np.searchsorted(self.ids, but)
        while own < len(self.ids) and self.ids[own] == but:
            open_rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
            own += 1
        missing = k
        for bitmap in reversed(self.score_slices(query)):
            above = open_rows & bitmap
            found = int(np.bitwise_count(above).sum())
            if found <= missing:
                sure |= above
                open_rows &= ~bitmap
                missing -= found
                if not missing:
                    break
            else:
                open_rows = above
        rows = _positions(sure)
        return np.r_[rows, _positions(open_rows)[:missing]] if missing else rows


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products; those beyond 64 bits count as the last that fits."""
    if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max(initial=0) < 2**62:
        return vectors @ query
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(score, -2**63), 2**63 - 1) for score in exact], np.int64)


def _search(k: int):
    def search(blocks: pd.DataFrame, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        if not len(blocks) or not len(queries):
            return empty
        block = SlicedBlock(blocks["vec_id"].to_numpy(), np.stack(list(blocks["vector"])).astype(np.int64))
        query_ids, points = queries["vec_id"].to_numpy(), np.stack(list(queries["vector"])).astype(np.int64)
        best = [block.top(query, k, query_id) for query_id, query in zip(query_ids, points)]
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, [len(rows) for rows in best]),
            "vec_id": block.ids[np.concatenate(best)],
            "score": np.concatenate([_scores(block.vectors[rows], query) for rows, query in zip(best, points)])})

    return search


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``, ``x`` as a
    double.  Rows with a null id or vector, or a null or non-finite component,
    are left out; a repeated row counts once.

    Components beyond ``LARGEST`` count as it."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    limit = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(-limit, F.least(limit, F.lit(float(scale)) * x.cast("double")))))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    whole.alias("vector")).dropDuplicates(["vec_id"]))


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that the column
    ``is_query`` marks, the ``k`` other rows with the highest integer inner
    product: ``query_id``, ``rank`` (from 1; ties by smaller id), ``vec_id``
    and ``score``.  All vectors have the same length."""
    rows = quantised(vectors, scale)
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()

    def dealt(parts: int, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    n_blocks, n_groups = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // QUERY_ROWS))
    # A pair of a block and a group of queries is a task's work, whatever the table's size.
    blocks = rows.withColumn("block", dealt(n_blocks, 1)).withColumn("queries", every(n_groups))
    queries = rows.where(is_query).withColumn("queries", dealt(n_groups, 2)).withColumn("block", every(n_blocks))
    found = blocks.groupBy("block", "queries").cogroup(queries.groupBy("block", "queries")).applyInPandas(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

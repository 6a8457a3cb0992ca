"""Approximate nearest neighbours by inner product over a k-means tree.

A tree of centres is grown by k-means on a bounded sample of vectors: each node
splits in ``BRANCHES`` until a leaf holds few of the sample.  Every vector goes to
its leaf.  A query walks the tree best bin first: a priority queue holds the
branches not taken, and the next leaf is the one whose branch looks nearest.

How many leaves to visit is measured, not guessed: for a sample of queries the
true neighbours are found by comparing with all vectors, and the visit widens
until the neighbours' leaves are reached as often as ``recall`` asks.

Inner products are turned into distances by one more component that gives all
vectors the same length, so vectors of any length are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.components import saved

BRANCHES = 8
SAMPLE = 20_000
LEAF_SAMPLE = 60
CALIBRATION_QUERIES = 100
# Vectors that meet their queries in one task step.
BLOCK_ROWS = 4096


class Tree:
    """Centres by node; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.longest = float((sample**2).sum(axis=1).max(initial=0))
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaves: list[int] = []
        self._grow(self._lifted(sample), np.random.default_rng(seed))
        self.leaf_of = {node: leaf for leaf, node in enumerate(self.leaves)}

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as points: the nearest point has the largest inner product."""
        rest = np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))
        return np.c_[vectors, rest]

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(None)
        distinct = np.unique(points, axis=0) if len(points) > LEAF_SAMPLE else points[:1]
        if len(distinct) <= BRANCHES:
            self.leaves.append(node)
            return node
        centres = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(10):
            own = _nearest(points, centres)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c]
                                for c in range(BRANCHES)])
        own = _nearest(points, centres)
        used = np.flatnonzero(np.bincount(own, minlength=BRANCHES))
        if len(used) < 2:
            self.leaves.append(node)
            return node
        self.centres[node] = centres[used]
        self.children[node] = [self._grow(points[own == c], rng) for c in used]
        return node

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to."""
        points, at = self._lifted(vectors), np.zeros(len(vectors), np.int64)
        moving = np.ones(len(vectors), bool)
        while moving.any():
            for node in np.unique(at[moving]):
                here = np.flatnonzero(at == node)
                if not self.children[node]:
                    moving[here] = False
                    continue
                at[here] = np.array(self.children[node])[_nearest(points[here], self.centres[node])]
        return np.array([self.leaf_of[node] for node in at], np.int32)

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on."""
        length = np.sqrt((query**2).sum())
        point = np.r_[query / length * np.sqrt(self.longest), 0.0] if length else np.r_[query, 0.0]
        queue, pushed = [(0.0, 0, 0)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            while self.children[node]:
                far = ((self.centres[node] - point) ** 2).sum(axis=1)
                order = np.argsort(far)
                for branch in order[1:]:
                    pushed += 1
                    heapq.heappush(queue, (float(far[branch]), pushed, self.children[node][branch]))
                node = self.children[node][order[0]]
            yield self.leaf_of[node]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _scores(queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products of the pairs of rows given by ``query`` and ``vector``, in
    double precision, summed in the order of components, so that equal vectors
    get equal scores wherever they stand."""
    out = np.zeros(len(query))
    for a, b in zip(queries.T, vectors.T):
        out += a[query] * b[vector]
    return out


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
          leaves: np.ndarray, visited: np.ndarray) -> pd.DataFrame:
    """The ``k`` best others of each query, ties by smaller id, among the vectors
    whose leaf it visits: ``visited`` has a row for each query and a column for
    each leaf, ``leaves`` the column of each vector.

    A matrix product finds the candidates; only they are scored exactly."""
    # More than twice what the order of summation can change, for a query of length 1.
    error = 8 * vectors.shape[1] * np.finfo(float).eps * np.sqrt((vectors**2).sum(axis=1).max())
    out = []
    for start in range(0, len(queries), 64):
        own_ids, own = query_ids[start:start + 64], queries[start:start + 64]
        others = visited[start:start + 64, leaves] & (own_ids[:, None] != ids)
        near = own @ vectors.T
        near[~others] = -np.inf
        if len(ids) > k:
            limit = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k]
            others &= ~(near < (limit - error * np.sqrt((own**2).sum(axis=1)))[:, None])
        query, vector = np.nonzero(others)
        scores = _scores(own, vectors, query, vector)
        order = np.lexsort((ids[vector], -scores, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        out.append(pd.DataFrame({"query_id": own_ids[query[order]], "vec_id": ids[vector[order]], "score": scores[order]}))
    return pd.concat(out)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(list(column)).astype(np.float64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero or non-finite vectors and null
    ids; a repeated row counts once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
            .where(F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .dropDuplicates(["vec_id"]))


def _blocks(held: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each leaf, by the number of vectors it holds, its block and the parts
    of that block.  Neighbouring leaves share a block while they fit in one; a
    leaf with very many vectors is split, and its queries go to every part."""
    blocks, block, filled = {}, 0, 0
    for leaf in sorted(held):
        if filled and filled + held[leaf] > BLOCK_ROWS:
            block, filled = block + 1, 0
        filled += held[leaf]
        blocks[leaf] = block, -(-held[leaf] // BLOCK_ROWS)
    return blocks


def _calibrated_visits(tree: Tree, leaves: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of the given
    queries lie in them.  The queries are compared with every vector."""
    query_ids, points = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                best = _best(query_ids, points, part["vec_id"].to_numpy(), _matrix(part["embedding"]), k,
                             np.zeros(len(part), int), np.ones((len(points), 1), bool))
                yield best.merge(part[["vec_id", "leaf"]], on="vec_id")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (leaves.mapInPandas(compare, "query_id long, vec_id long, score double, leaf int")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "leaf").toPandas())
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(p), 1)} for q, p in zip(query_ids, points)}
    needed = sorted(place[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"]))
    return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1


def nearest_by_inner_product(spark: SparkSession, vectors: DataFrame, is_query, k: int = 20,
                             recall: float = 0.97) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that the column
    ``is_query`` marks, the ``k`` nearest others found: ``query_id``, ``rank``
    (from 1; ties by smaller id), ``vec_id`` and ``score``, the inner product of
    the original vectors.

    The tree is fitted on at most ``SAMPLE`` vectors and holds all of them.
    ``recall`` is the share of true neighbours that the calibration asks for.
    """
    rows = usable_vectors(vectors)
    by_hash = F.xxhash64("vec_id")
    sample = rows.orderBy(by_hash, "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(_matrix(sample["embedding"]))

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.assign(leaf=tree.leaf(_matrix(part["embedding"])))

    leaves = saved(spark, rows.mapInPandas(assign, "vec_id long, embedding array<double>, leaf int"), "leaves")
    queries = leaves.where(is_query)
    some = queries.orderBy(by_hash, "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "embedding").toPandas()
    visits = _calibrated_visits(tree, leaves, some, k, recall) if len(some) else 1

    held = {r.leaf: r["count"] for r in leaves.groupBy("leaf").count().collect()}
    blocks = _blocks(held)

    def visited(query: np.ndarray) -> list[int]:
        """The calibrated number of leaves, and more until they hold ``k`` others."""
        found, reached = [], 0
        for leaf in tree.visits(query):
            if len(found) >= visits and reached > k:
                break
            found.append(leaf)
            reached += held.get(leaf, 0)
        return found

    def walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for query_id, query in zip(part["vec_id"], part["embedding"]):
                met: dict[int, list[int]] = {}
                for leaf in visited(query):
                    if leaf in blocks:
                        met.setdefault(blocks[leaf][0], []).append(leaf)
                rows += [(block, blocks[own[0]][1], query_id, query, own) for block, own in met.items()]
            if rows:
                yield pd.DataFrame(rows, columns=["block", "n", "vec_id", "embedding", "leaves"])

    # One row for each leaf, of which the sample allows only so many.
    block_of = F.broadcast(spark.createDataFrame(
        [(leaf, *block) for leaf, block in blocks.items()], "leaf int, block int, n int"))
    filled = leaves.join(block_of, "leaf").select(
        "block", F.pmod(by_hash, F.col("n")).cast("int").alias("part"), "vec_id", "embedding", "leaf")
    asked = queries.select("vec_id", "embedding").mapInPandas(
        walk, "block int, n int, vec_id long, embedding array<double>, leaves array<int>").select(
            "block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part"), "vec_id", "embedding", "leaves")

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        present, column = np.unique(own["leaf"], return_inverse=True)
        return _best(asking["vec_id"].to_numpy(), _matrix(asking["embedding"]),
                     own["vec_id"].to_numpy(), _matrix(own["embedding"]), k,
                     column, np.array([np.isin(present, met) for met in asking["leaves"]]))

    found = filled.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

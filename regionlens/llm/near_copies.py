"""Groups of near-identical documents, by circulant MinHash and exact checks.

A document's set holds the distinct runs of ``shingle_words`` words, A-Z in
lower case; a shorter text counts as one run.  Two documents are linked when
their sets overlap by at least ``percent`` % of their union, and a group is
what links connect.

- **Signature.** One permutation places every shingle on a circle of 2**32
  places; a second, shifted by one place for each coordinate, orders the places.
  Two permutations so give all coordinates.  Bands of coordinates that agree
  make two documents candidates; ``bands_for`` picks the bands so that a linked
  pair is missed with a probability below ``MISS``.
- **One of each set.** Documents with equal sets are one from here on.
- **Against the first.** In each bucket of a band, every member is checked
  against the bucket's first document on their full sets: as many checks as
  rows, however large the bucket.
- **Among the rest.** Members that were not linked to the first may be linked to
  each other.  They differ from the first by few shingles, so only these
  differences are kept, and blocks of them are compared exactly by a sparse
  matrix product.  A block returns a spanning forest of its links, never all
  its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm.components import first_with_same, saved, smallest_reachable
from regionlens.llm.words import gram_hashes, mix, signed, slices, word_hashes

MISS = 1e-5
COORDINATES = 256
# Documents compared with one copy of a bucket's first text, and rows in a block.
CHUNK = 256
BLOCK = 1024


def bands_for(percent: int) -> tuple[int, int]:
    """(bands, rows): the widest bands within ``COORDINATES`` that miss a pair
    at the limit with a probability of at most ``MISS``."""
    for rows in range(COORDINATES, 0, -1):
        bands = math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** rows)))
        if bands * rows <= COORDINATES:
            return bands, rows
    raise ValueError("the similarity is too low for banding")


def _shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, ends = word_hashes([t.lower() if t else t for t in texts])
    grams = gram_hashes(hashes, n)
    sets, start = [], 0
    for end in ends:
        size = end - start
        if size >= n:
            sets.append(np.unique(grams[start:end - n + 1]))
        else:
            sets.append(gram_hashes(hashes[start:end], size) if size else np.empty(0, np.uint64))
        start = end
    return sets


def _permuted(places: np.ndarray) -> np.ndarray:
    """A permutation of the 2**32 places of the circle."""
    x = (places ^ (places >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def _sketches(n: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = _shingle_sets(part.column("text").to_pylist(), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(sets), bands), np.uint64)
            one = two = np.zeros(len(sets), np.uint64)
            if len(full):
                shingles = np.concatenate([sets[i] for i in full])
                starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
                one, two = one.copy(), two.copy()
                one[full] = np.add.reduceat(mix(shingles), starts)
                two[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5555555555555555)), starts)
                places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(_permuted(places - np.uint32(k)), starts)
                    band = k // rows
                    keys[full, band] = mix(keys[full, band] + least + np.uint64(band + 1))
            lists = pa.FixedSizeListArray.from_arrays(signed(keys.ravel()), bands).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), signed(one), signed(two), lists],
                names=["doc_id", "n_shingles", "one", "two", "keys"])

    return sketch


def _compare_with_first(n: int, percent: int):
    """For one first document and up to about ``CHUNK`` others: which are
    linked, and how each differs from the first."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        is_first = group["doc_id"] == group["first"]
        first = group[is_first].iloc[0]
        base = _shingle_sets([first["text"]], n)[0]
        others = group[~is_first]
        out = []
        for start in range(0, len(others), 64):
            part = others.iloc[start:start + 64]
            for doc_id, own in zip(part["doc_id"], _shingle_sets(list(part["text"]), n)):
                both = len(np.intersect1d(own, base, assume_unique=True))
                linked = 100 * both >= percent * (len(own) + len(base) - both)
                apart = np.setxor1d(own, base, assume_unique=True).view(np.int64)
                out.append((first["doc_id"], doc_id, linked, len(own), apart))
        return pd.DataFrame(out, columns=["first", "doc_id", "linked", "size", "apart"])

    return compare


def _link_block(percent: int):
    """Links inside one block, or between two, as a spanning forest."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids, size = rows["doc_id"].to_numpy(), rows["size"].to_numpy()
        lengths = np.array([len(a) for a in rows["apart"]])
        owner = np.repeat(np.arange(len(rows)), lengths)
        _, token, seen = np.unique(np.concatenate(list(rows["apart"])), return_inverse=True, return_counts=True)
        shared = seen[token] > 1
        tokens, owner = token[shared], owner[shared]
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        bounds = np.r_[np.flatnonzero(np.diff(tokens, prepend=-1)), len(tokens)]
        common = np.zeros((len(rows), len(rows)), np.int32)
        for start, end in zip(bounds[:-1], bounds[1:]):
            group = owner[start:end]
            common[np.ix_(group, group)] += 1
        # |X ^ Y| = |X ^ first| + |Y ^ first| - 2 |common differences|
        apart = lengths[:, None] + lengths[None, :] - 2 * common
        total = size[:, None] + size[None, :]
        both = (total - apart) // 2
        close = np.triu(100 * both >= percent * (total - both), 1)
        root = np.arange(len(rows))
        out = []

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, j in zip(*np.nonzero(close)):
            a, b = find(i), find(j)
            if a != b:
                root[b] = a
                out.append((ids[i], ids[j]))
        return pd.DataFrame(out, columns=["a", "b"])

    return link


def _blocks(rest: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks its own block is part of.  A
    group of up to ``BLOCK`` rows is one block."""
    counts = rest.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    return (rest.join(counts, "first").withColumn("own", own).withColumn("other", other)
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("own", "other", "n"))


def near_copy_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id its links reach) and
    ``kept`` (whether that is its own).

    Null and empty texts have no shingles and are linked with nothing.  Rows
    with a null id are left out.  A repeated row comes back as often as it is
    given, with the same result.
    """
    bands, rows = bands_for(percent)
    utf8 = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = saved(spark, utf8.mapInArrow(
        _sketches(shingle_words, bands, rows),
        "doc_id long, n_shingles long, one long, two long, keys array<long>"), "sketches")

    alike = sketches.where("n_shingles > 0").groupBy("one", "two").agg(
        F.min("doc_id").alias("first"), F.min_by("keys", "doc_id").alias("keys"))
    buckets = alike.select(F.col("first").alias("doc_id"), F.posexplode("keys").alias("band", "key"))
    firsts = buckets.groupBy("band", "key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    pairs = saved(spark, buckets.join(firsts, ["band", "key"]).where("doc_id <> first")
                  .select("first", "doc_id").distinct(), "candidates")
    checked = saved(spark, _checked(pairs, utf8, shingle_words, percent), "checked")
    linked = checked.where("linked").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    # Groups in which some member was not linked to the first, and has company.
    unsure = checked.groupBy("first").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("loose")).where("n > 1 and loose > 0")
    rest = checked.join(unsure.select("first"), "first").select("first", "doc_id", "size", "apart")
    among = _blocks(rest).groupBy("first", "low", "high").applyInPandas(_link_block(percent), "a long, b long")

    copies = first_with_same(sketches.where("n_shingles > 0").select("doc_id", "one", "two"), ["one", "two"])
    moved = smallest_reachable(spark, linked.union(among).union(copies))
    component = F.coalesce("component", "doc_id")
    return sketches.join(moved, F.col("doc_id") == F.col("vertex"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _checked(pairs: DataFrame, utf8: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every pair compared on full sets.  A first document with many others is
    copied once for every ``CHUNK`` of them, and so shared by several tasks."""
    chunks = pairs.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / F.lit(CHUNK)).cast("int").alias("n"))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    others = pairs.join(chunks, "first").select("first", "doc_id", chunk.alias("chunk"))
    firsts = chunks.select("first", F.col("first").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    # Candidates grow with the corpus, so the texts meet them in a merge join at every size.
    return others.union(firsts).join(utf8.hint("merge"), "doc_id").groupBy("first", "chunk").applyInPandas(
        _compare_with_first(shingle_words, percent),
        "first long, doc_id long, linked boolean, size long, apart array<long>")

"""Vectors as codes of a few bytes, with exact nearest-entry search.

Vectors are turned into whole numbers and cut into parts.  Each part has a
codebook, and a vector's code names the nearest entry for each of its parts.
Codebooks start as parts of the vectors with the smallest ids and follow the
means of the parts assigned to them for a few rounds.

The nearest entry is found by walking lists.  Every entry keeps all entries in
order of their distance from it.  A search reads the list of the best entry so
far, moves to the list of any nearer one it meets, skips entries it has seen,
and stops at entries more than twice as far from the best one as the vector is:
by the triangle inequality none of them can be nearer.

Only codebooks, their sums and the vectors they start from reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors searched together, and list places each of them reads at a time.
TOGETHER = 2048
PLACES = 8
_FAR = np.iinfo(np.int64).max


class Codebook:
    """Entries for one part, each with a list of all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the nearest entry (ties to the first) and its squared distance."""
        found = [self._nearest(parts[i:i + TOGETHER]) for i in range(0, len(parts), TOGETHER)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        entries, distances = zip(*found)
        return np.concatenate(entries), np.concatenate(distances)

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        best = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        place = np.zeros(len(parts), np.int64)
        seen = np.zeros((len(parts), size), bool)
        seen[:, 0] = True
        searching = np.arange(len(parts))
        while len(searching):
            own, places = best[searching, None], place[searching, None] + np.arange(PLACES)
            within = places < size
            places = np.minimum(places, size - 1)
            within &= self.gaps[own, places] <= 4 * distance[searching, None]
            listed = self.lists[own, places]
            row, column = np.nonzero(within & ~seen[searching[:, None], listed])
            entry, part = listed[row, column], searching[row]
            seen[part, entry] = True
            met = np.full(listed.shape, _FAR)
            met[row, column] = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
            least = met.min(axis=1)
            first = np.where(met == least[:, None], listed, size).min(axis=1)
            nearer = (least < distance[searching]) | ((least == distance[searching]) & (first < best[searching]))
            moved = searching[nearer]
            best[moved], distance[moved] = first[nearer], least[nearer]
            place[searching] += PLACES
            place[moved] = 0
            searching = searching[nearer | within[:, -1]]
        return best, distance


@dataclass(frozen=True)
class VectorCoder:
    """Codebooks for vectors of ``width`` components, one for each part."""

    width: int
    scale: int
    codebooks: list[np.ndarray]

    @cached_property
    def sha256(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist())
                              .encode()).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """The usable rows of ``vectors`` with ``code`` (a byte for each part)
        and ``error`` (squared distance from the coded vector), replaced where
        they exist."""
        columns = [c for c in vectors.columns if c not in ("code", "error")]
        if not self.codebooks:
            return vectors.select(*columns, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
        coded = F.arrow_udf(_coded(self), "code binary, error long")(F.col("embedding"))
        return _usable(vectors, self.width).select(*columns, coded.alias("_coded")).select(
            *columns, "_coded.code", "_coded.error")


def _usable(vectors: DataFrame, width: int | None = None) -> DataFrame:
    size = F.size("embedding") > 0 if width is None else F.size("embedding") == width
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(size & finite)


def whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for all components.  Values too large for squared
    distances of 64 bits count as the largest that is not."""
    limit = (1 << 29) // (isqrt(width - 1) + 1)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(flat * scale), -limit, limit).astype(np.int64).reshape(-1, width)


def _cuts(width: int, parts: int) -> list[slice]:
    return [slice(width * i // parts, width * (i + 1) // parts) for i in range(parts)]


def _coded(coder: VectorCoder):
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        books = [Codebook(book) for book in coder.codebooks]
        for batch in batches:
            vectors = whole(batch, coder.width, coder.scale)
            found = [book.nearest(vectors[:, cut]) for book, cut in zip(books, _cuts(coder.width, len(books)))]
            codes = np.stack([entries for entries, _ in found], axis=1).astype(np.uint8)
            errors = sum(distances for _, distances in found)
            yield pa.StructArray.from_arrays(
                [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors, pa.int64())],
                names=["code", "error"])

    return code


def _sums(coder: VectorCoder):
    """For every part and entry, how many parts of a task's vectors are nearest
    to it, and their componentwise sum."""
    cuts = _cuts(coder.width, len(coder.codebooks))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in coder.codebooks]
        counts = [np.zeros(len(book), np.int64) for book in coder.codebooks]
        sums = [np.zeros_like(book) for book in coder.codebooks]
        for batch in batches:
            vectors = whole(batch.column("embedding"), coder.width, coder.scale)
            for book, cut, count, total in zip(books, cuts, counts, sums):
                entries, _ = book.nearest(vectors[:, cut])
                order = np.argsort(entries, kind="stable")
                used, starts, own = np.unique(entries[order], return_index=True, return_counts=True)
                count[used] += own
                if len(used):
                    total[used] += np.add.reduceat(vectors[order, cut], starts)
        for part, (count, total) in enumerate(zip(counts, sums)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(count[used]),
                 pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    return add


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, scale: int = 1024,
                    rounds: int = 4) -> VectorCoder:
    """Codebooks learned from all rows of ``vectors`` (``vec_id``, ``embedding``).

    ``entries`` (at most 256) vectors with the smallest ids are the first
    entries, fewer where there are fewer.  Each round replaces an entry by the
    mean, rounded down, of the parts nearest to it; an entry without any stays.

    Rows without an id or vector, with a null or non-finite component, or with
    another length than the vector of the smallest id are left out.  Repeated
    rows count each time."""
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = vectors.select("vec_id", "embedding")
    width = _usable(vectors).agg(F.min(F.struct("vec_id", F.size("embedding").alias("width")))["width"]).first()[0]
    if width is None:
        return VectorCoder(0, scale, [])
    vectors = _usable(vectors, width)
    # The ids alone are sorted; the few vectors are then read by them.
    last = vectors.select("vec_id").orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    start = vectors.where(F.col("vec_id") <= F.lit(last)).orderBy("vec_id", "embedding").limit(entries).collect()
    start = [r.embedding for r in start]
    first = whole(pa.array(start, pa.list_(pa.float64())), width, scale)
    cuts = _cuts(width, min(parts, width))
    coder = VectorCoder(width, scale, [first[:, cut] for cut in cuts])
    widest = max(cut.stop - cut.start for cut in cuts)
    for _ in range(rounds):
        sums = (vectors.mapInArrow(_sums(coder), "part int, entry int, n long, sums array<long>")
                .groupBy("part", "entry")
                .agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(widest)]))
        books = [book.copy() for book in coder.codebooks]
        for part, entry, n, *total in sums.collect():
            book = books[part]
            book[entry] = np.array(total[:book.shape[1]], np.int64) // n
        coder = VectorCoder(width, scale, books)
    return coder


def with_label_errors(coded: DataFrame, label: str = "label", salts: int = 32) -> DataFrame:
    """``coded`` with ``label_error``: the sum of ``error`` over all rows with
    the same label, nulls together; null if it leaves 64 bits.  The rows of a
    common label are dealt out over ``salts`` tasks.  ``coded`` is read twice,
    so save it first."""
    totals = coded.groupBy(F.col(label).alias("label")).agg(F.try_sum("error").alias("label_error")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = coded.select(F.struct("*").alias("row"), F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("part"))
    same = F.col(f"row.{label}").eqNullSafe(F.col("label")) & (F.col("part") == F.col("salt"))
    return rows.join(totals, same).select("row.*", "label_error")

"""Shards of near-equal size that never split a group of equal texts.

Groups stand in the order of a hash of their text, and each shard takes a run of
them.  The smallest capacity for which ``shards`` runs suffice is found by binary
search, filling shards greedily to check a capacity.  The cuts then keep to that
capacity and leave the shards as equal as it allows.

The search needs group sizes only where a cut may fall.  Sizes are first summed
over ``2**RANGE_BITS`` equal ranges of the hash.  A range that a cut may fall into
for a capacity still in question is split into finer ranges, until each of them
holds one group; all others stay whole.  So the driver handles a bounded number
of sums whatever the number of groups.
"""

from __future__ import annotations

import bisect

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.components import saved

RANGE_BITS = 14
FINER_BITS = 4
# Rows numbered by one task, about.
SLOT_ROWS = 100_000


def greedy_cuts(sizes: list[int], shards: int, capacity: int) -> list[int] | None:
    """Start of each shard when every shard takes all that fits, or None if
    ``shards`` of them are too few."""
    ends = np.cumsum(sizes).tolist()
    cuts, start, filled = [], 0, 0
    while start < len(sizes):
        if len(cuts) == shards:
            return None
        cuts.append(start)
        end = bisect.bisect_right(ends, filled + capacity)
        if end == start:
            return None
        start, filled = end, ends[end - 1]
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity that ``greedy_cuts`` can work with."""
    low, high = max([-(-sum(sizes) // shards), *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Start of each shard, none above ``capacity`` and each as near to an
    equal share of what is left as the groups allow."""
    n, ends = len(sizes), [0, *np.cumsum(sizes).tolist()]
    # needed[j]: where the last j shards have to start at the earliest.
    needed = [n]
    while len(needed) <= shards:
        needed.append(bisect.bisect_left(ends, ends[needed[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        if start == n:
            break
        cuts.append(start)
        share = ends[start] + (ends[n] - ends[start]) / left
        end = bisect.bisect_left(ends, share)
        if end > start + 1 and share - ends[end - 1] < ends[end] - share:
            end -= 1
        most = bisect.bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(end, needed[left - 1], start + 1), most)
    return cuts


def _sums(groups: DataFrame, bits: int) -> DataFrame:
    """Size and number of groups per hash range of ``2**(64 - bits)`` hashes."""
    return groups.groupBy(F.shiftright("place", 64 - bits).alias("range")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"),
        F.min("place").alias("first"), F.max("size").alias("largest"))


def shard_starts(groups: DataFrame, shards: int, range_bits: int = RANGE_BITS) -> list[int]:
    """The first ``place`` of each shard, for ``groups`` of ``place`` (long,
    distinct) and ``size`` (long, above 0)."""
    bits = range_bits
    # Sums in the order of places: (first place, size, groups, largest group).
    parts = [(r["first"], r["size"], r["groups"], r["largest"])
             for r in _sums(groups, bits).orderBy("range").collect()]
    while True:
        sizes = [p[1] for p in parts]
        if not sizes:
            return []
        # No capacity below `low` can do.  Whole ranges can do with `high`, and
        # so can the groups in them.
        low = max(-(-sum(sizes) // shards), max(p[3] for p in parts))
        high = smallest_capacity(sizes, shards)
        # At most one run of neighbouring parts for each cut.
        unsure = _where_cuts_fall(sizes, shards, low, high)
        if all(parts[i][2] == 1 for i in unsure):
            return [parts[i][0] for i in even_cuts(sizes, shards, high)]
        bits = min(64, bits + FINER_BITS)
        ranges = F.lit(False)
        for first, last in _runs(unsure):
            end = parts[last + 1][0] if last + 1 < len(parts) else None
            inside = F.col("place") >= parts[first][0]
            ranges = ranges | (inside if end is None else inside & (F.col("place") < end))
        finer = groups.where(ranges)
        split = _sums(finer, bits) if bits < 64 else finer.select(
            F.col("place").alias("range"), "size", F.lit(1).alias("groups"),
            F.col("place").alias("first"), F.col("size").alias("largest"))
        unsure = set(unsure)
        parts = sorted([p for i, p in enumerate(parts) if i not in unsure]
                       + [(r["first"], r["size"], r["groups"], r["largest"]) for r in split.collect()])


def _where_cuts_fall(sizes: list[int], shards: int, low: int, high: int) -> list[int]:
    """Parts that a greedy cut may fall into for some capacity from low to
    high: each cut comes no earlier than between whole parts with ``low``, and no
    later than if groups filled ``high`` without a gap."""
    ends = np.r_[0, np.cumsum(sizes)]
    earliest, latest, found = 0, 0, set()
    for _ in range(shards):
        earliest = int(ends[np.searchsorted(ends, earliest + low, side="right") - 1])
        latest = min(latest + high, int(ends[-1]))
        found.update(range(int(np.searchsorted(ends, earliest, side="right")) - 1,
                           int(np.searchsorted(ends, latest, side="left"))))
    return sorted(i for i in found if i < len(sizes))


def _runs(positions: list[int]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for i in positions:
        if runs and runs[-1][1] == i - 1:
            runs[-1] = (runs[-1][0], i)
        else:
            runs.append((i, i))
    return runs


def sharded(spark: SparkSession, docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with its shard: ``doc_id``, ``size`` (bytes
    of the text and ``overhead``), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (the row's number in its shard, from 0 without gaps).

    Equal texts share a shard, so one text with very many copies can make its
    shard larger than the others.  Null texts count as no bytes and as equal.
    Every row takes a slot, repeated rows and null ids too.
    """
    rows = saved(spark, docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("place")), "sizes")
    groups = saved(spark, rows.groupBy("place").agg(F.sum("size").alias("size")), "groups")
    starts = F.array(*[F.lit(s) for s in shard_starts(groups, shards)]).cast("array<long>")
    shard = F.greatest(F.size(F.filter(starts, lambda s: s <= F.col("place"))) - 1, F.lit(0))
    placed = rows.withColumn("shard", shard)
    # Slots are numbered in parts of a shard, each after the rows of the parts before it.
    n_parts = rows.count() // (shards * SLOT_ROWS) + 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "place"), F.lit(n_parts)))
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).drop("n")
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1 + F.col("before")
    return placed.join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))

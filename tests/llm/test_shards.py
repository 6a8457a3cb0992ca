"""Shards: smallest capacity, equal texts together, slots without gaps."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from regionlens.llm.shards import even_cuts, shard_starts, sharded, smallest_capacity


def loads(sizes, cuts):
    return [sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]


@pytest.mark.parametrize("seed", range(30))
def test_smallest_capacity_equals_trying_all_cuts(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 5, 30]) for _ in range(rng.randint(1, 9))]
    shards = rng.randint(1, 4)
    best = min(max(loads(sizes, [0, *cuts])) for n in range(min(shards, len(sizes)))
               for cuts in combinations(range(1, len(sizes)), n))
    assert smallest_capacity(sizes, shards) == best
    cuts = even_cuts(sizes, shards, best)
    assert len(cuts) <= shards and max(loads(sizes, cuts)) == best


def test_search_over_ranges_equals_search_over_groups(spark):
    rng = random.Random(1)
    groups = sorted((rng.randrange(-2**63, 2**63), rng.choice([20, 100, 4000])) for _ in range(3000))
    starts = shard_starts(spark.createDataFrame(groups, "place long, size long"), 7, range_bits=6)
    sizes = [s for _, s in groups]
    cuts = [[p for p, _ in groups].index(s) for s in starts]
    assert max(loads(sizes, cuts)) == smallest_capacity(sizes, 7)


def test_every_row_has_a_slot(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["é" * rng.randint(0, 500), "same", None, ""])) for i in range(2000)]
    rows += [rows[0], (None, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    slots, places, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    texts = dict(rows)
    got = sharded(spark, docs, shards=10).collect()
    assert len(got) == len(rows)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert max(sizes.values()) < 1.5 * min(sizes.values())


def test_empty_table(spark):
    assert sharded(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0

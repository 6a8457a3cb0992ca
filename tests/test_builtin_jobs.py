"""Jobs that use the built-in dictionary, against plain-Python counting."""

import collections
import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from regionlens.plans import jobs
from regionlens.sources.builtin import lookup_builtin

# Made-up posts naming real and unknown countries, with mixed-case tags.
COUNTRIES = ["Germany", "France", "Japan", "Brazil", "Atlantis", "germany", None]
TAGS = ["Covid19", "masks", "MASKS", "Beach", "vaccine", "Lockdown"]


def _posts_folder(seed=5, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        country = rng.choice(COUNTRIES)
        place = None if rng.random() < 0.2 else {"country": country}
        tags = [{"text": rng.choice(TAGS)} for _ in range(rng.randint(0, 4))]
        rows.append((i, place, {"hashtags": tags}))
    folder = tempfile.mkdtemp(prefix="builtin-posts-")
    pq.write_table(pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "created_at": pa.array([dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        "place": pa.array([r[1] for r in rows], pa.struct([("country", pa.string())])),
        "entities": pa.array([r[2] for r in rows],
                             pa.struct([("hashtags", pa.list_(pa.struct([("text", pa.string())])))])),
    }), os.path.join(folder, "posts.parquet"))
    return folder, rows


def test_builtin_region_dim_counts_located_posts(spark):
    folder, rows = _posts_folder()
    expected = collections.Counter(r[1]["country"] for r in rows if r[1] is not None)
    got = {r.country: (r.region, r.posts) for r in jobs.builtin_region_dim(spark, folder).collect()}
    assert len(got) == 231
    for country, (region, posts) in got.items():
        assert region == lookup_builtin(country)
        assert posts == expected.get(country, 0)


def test_hashtags_by_builtin_region_brute_force(spark):
    folder, rows = _posts_folder()
    counts = collections.Counter()
    for _, place, entities in rows:
        if place is None:
            continue
        region = lookup_builtin(place["country"])
        for tag in entities["hashtags"]:
            counts[(region, tag["text"].lower())] += 1
    expected = sorted(((r, h, c) for (r, h), c in counts.items()), key=lambda t: (-t[2], t[0], t[1]))[:100]
    got = [tuple(r) for r in jobs.hashtags_by_builtin_region(spark, folder).collect()]
    assert got == expected

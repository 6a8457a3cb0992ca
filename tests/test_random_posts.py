"""Post and hashtag jobs on randomly generated dirty posts equal the
reference statements."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regionlens.plans import jobs
from regionlens.plans.reference_sql import reference_sql
from tests.compare import duck, same_rows

# Made-up places and tags: case variants, spaces, accents, topic terms inside
# longer tags, and one country listed under two regions.
COUNTRIES = ["Aland", "aland", " Aland", "Borea", "Cote d'Ivoire", "São Kakaka", "Nowhere", None]
TAGS = ["COVID19", "covid19", "LongCovid", "coronaKrise", "Masks", "masks", "Beach", "ÇALIŞMA",
        "vaccine", "stayHome", "", "スポーツ", "scold", None]
REGIONS = [("North", ["Aland", "Borea"]), ("South", ["Cote d'Ivoire", "São Kakaka", "Borea"]),
           ("Empty", [])]

JOBS = ["ingest_posts", "post_regions", "tag_counts", "tag_counts_by_region", "multi_tag_posts",
        "posts_with_topic", "hashtags_by_region", "hashtags_each_region", "cooccurring_hashtags",
        "daily_topic_posts", "topic_share_by_region", "weekly_tag_trend_by_region",
        "discussion_trend", "peak_discussion_days", "live_hashtag_counts", "unknown_countries",
        "cohort_discussion_correlation"]

HASHTAG = pa.struct([("text", pa.string())])
PLACE = pa.struct([("country", pa.string())])


def _folder(seed: int) -> str:
    rng = random.Random(seed)
    ids, times, places, entities = [], [], [], []
    start = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
    for i in range(600):
        created = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 120))
        roll = rng.random()
        place = None if roll < 0.3 else {"country": rng.choice(COUNTRIES)}
        if rng.random() < 0.05:
            ent = None
        elif rng.random() < 0.05:
            ent = {"hashtags": None}
        else:
            ent = {"hashtags": [None if rng.random() < 0.03 else {"text": rng.choice(TAGS)}
                                for _ in range(rng.randint(0, 6))]}
        copies = 2 if rng.random() < 0.05 else 1
        for _ in range(copies):
            ids.append(1000 + i)
            times.append(created)
            places.append(place)
            entities.append(ent)
    folder = tempfile.mkdtemp(prefix=f"random-posts-{seed}-")
    pq.write_table(pa.table({
        "id": pa.array(ids, pa.int64()),
        "created_at": pa.array(times, pa.timestamp("us", tz="UTC")),
        "place": pa.array(places, PLACE),
        "entities": pa.array(entities, pa.struct([("hashtags", pa.list_(HASHTAG))])),
    }), os.path.join(folder, "posts.parquet"))
    pq.write_table(pa.table({"name": [r for r, _ in REGIONS], "countries": [c for _, c in REGIONS]}),
                   os.path.join(folder, "region_dict.parquet"))
    monday = dt.date(2020, 3, 2)
    ages = [(c, monday + dt.timedelta(weeks=w), a, float(rng.randint(-1, 50)) if rng.random() > 0.05 else None)
            for c in ("Aland", "Borea") for w in range(18) for a in (-1, 0, 5, 10, 30, 35)]
    pq.write_table(pa.table({"country": [a[0] for a in ages], "date": [a[1] for a in ages],
                             "age": pa.array([a[2] for a in ages], pa.int32()),
                             "new_cases": [a[3] for a in ages]}),
                   os.path.join(folder, "age_cases.parquet"))
    for name, cols in (("daily_cases", ("country", "iso_code", "date", "total_cases", "new_cases",
                                         "total_cases_per_million", "new_cases_per_million")),
                       ("gdp_years", ("name", "year", "gdp_currentprices", "gdp_percap_currentprices"))):
        pq.write_table(pa.table({c: pa.array([], pa.string()) for c in cols}),
                       os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("seed", [11, 29])
def test_random_posts_match_reference(spark, seed):
    folder = _folder(seed)
    con = duck(folder)
    for name in JOBS:
        got = getattr(jobs, name)(spark, folder).collect()
        expected = con.execute(reference_sql(name)).fetchall()
        problem = same_rows(got, expected)
        assert problem is None, f"{name}: {problem}"

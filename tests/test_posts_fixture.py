"""Hashtag reports on a handful of posts read from JSON lines."""

import json

import pytest

from regionlens.operators.hashtags import flatten_posts, post_regions
from regionlens.plans import hashtag_reports
from regionlens.sources.builtin import builtin_dimension, lookup_builtin
from regionlens.sources.readers import read_posts

# Made-up posts.
POSTS = [
    {"id": 1, "place": {"country": "Germany"},
     "entities": {"hashtags": [{"text": "COVID19"}, {"text": "Masks"}, {"text": "masks"}]}},
    {"id": 2, "place": {"country": "France"}, "entities": {"hashtags": [{"text": "covid19"}]}},
    {"id": 3, "place": None, "entities": {"hashtags": [{"text": "CoronaVirus"}, {"text": "Lockdown"}]}},
    {"id": 4, "place": {"country": "Atlantis"}, "entities": {"hashtags": [{"text": "Masks"}, {"text": "Beach"}]}},
    {"id": 5, "place": {"country": None},
     "entities": {"hashtags": [{"text": "LongCovid"}, {"text": "covid19"}]}},
    {"id": 6, "place": {"country": "Japan"}, "entities": {"hashtags": []}},
    {"id": 7, "place": {"country": "Japan"}, "entities": None},
]


@pytest.fixture(scope="module")
def flat(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("posts") / "posts.json"
    path.write_text("\n".join(json.dumps(p) for p in POSTS))
    return flatten_posts(read_posts(spark, str(path), fmt="json"))


@pytest.fixture(scope="module")
def located(spark, flat):
    return post_regions(flat, builtin_dimension(spark))


def test_builtin_lookup():
    assert lookup_builtin("Germany") == "Europe"
    assert lookup_builtin("Atlantis") == "Country Not Found"


def test_builtin_dimension_size(spark):
    dim = builtin_dimension(spark)
    assert dim.count() == 231
    assert dim.select("region").distinct().count() == 8


def test_flattened_tags(flat):
    rows = {r.id: r for r in flat.collect()}
    assert rows[1].tags == ["covid19", "masks", "masks"]
    assert rows[7].tags == [] and rows[6].tags == []
    assert rows[3].located is False and rows[5].located is True and rows[5].country is None


def test_hashtags_by_region(located):
    got = {(r.region, r.hashtag): r["count"] for r in
           hashtag_reports.hashtags_by_region(located).collect()}
    assert got == {("Europe", "covid19"): 2, ("Europe", "masks"): 2,
                   ("Country Not Found", "beach"): 1, ("Country Not Found", "covid19"): 1,
                   ("Country Not Found", "longcovid"): 1, ("Country Not Found", "masks"): 1}
    one = hashtag_reports.hashtags_by_region(located, region="Europe").collect()
    assert {r.hashtag for r in one} == {"covid19", "masks"}


def test_hashtags_each_region(spark, located):
    regions = spark.createDataFrame([(r,) for r in ("Europe", "Asia")], "region string")
    rows = hashtag_reports.hashtags_each_region(located, regions).collect()
    per_region = {(r.scope, r.hashtag) for r in rows if r.scope != "all"}
    assert per_region == {("Europe", "covid19"), ("Europe", "masks")}
    assert sum(1 for r in rows if r.scope == "all") == 6


def test_cooccurring_hashtags(flat):
    got = {r.hashtag: r["count"] for r in hashtag_reports.cooccurring_hashtags(flat).collect()}
    assert got == {"masks": 2, "lockdown": 1}


def test_hashtags_by_builtin_region_places_posts_with_builtin_dictionary(spark, sf0001):
    from regionlens.plans import jobs
    rows = jobs.hashtags_by_builtin_region(spark, sf0001).collect()
    assert 0 < len(rows) <= 100
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)

"""Approximate jobs stay within their stated bounds of the exact answers."""


from regionlens.plans import jobs
from tests.compare import duck

_LOWERED = """
    WITH t AS (SELECT unnest(list_transform(entities.hashtags, lambda h: lower(
        regexp_replace(replace(h.text, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')))) AS tag,
        place FROM posts)
"""


def test_distinct_tags_within_five_percent(spark, sf001):
    exact = dict(jobs.tag_counts_by_region(spark, sf001).groupBy("region").count().collect())
    for row in jobs.approx_distinct_tags_by_region(spark, sf001).collect():
        assert abs(row.distinct_tags - exact[row.region]) <= 0.05 * exact[row.region]
    assert jobs.approx_distinct_tags_by_region(spark, sf001).count() == len(exact)


def test_heavy_hitters_guarantees(spark, sf001):
    con = duck(sf001)
    counts = dict(con.execute(_LOWERED + "SELECT tag, count(*) FROM t WHERE tag IS NOT NULL GROUP BY tag").fetchall())
    total = sum(counts.values())
    got = {r.hashtag: r.est_count for r in jobs.approx_top_hashtags(spark, sf001).collect()}
    for tag, c in counts.items():
        if c >= 0.001 * total:
            assert tag in got
        if c < 0.0005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.0005 * total


def test_quantile_ranks(spark, sf001):
    values = {}
    for r in jobs.cases_with_region(spark, sf001).where("new_cases IS NOT NULL").collect():
        values.setdefault(r.region, []).append(r.new_cases)
    for row in jobs.approx_new_cases_quantiles(spark, sf001).collect():
        v = sorted(values[row.region])
        n = len(v)
        assert row.n == n
        for q, got in ((0.5, row.median_new_cases), (0.9, row.p90_new_cases)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_sketch_bounds_when_summaries_overflow(spark):
    import collections
    import random

    from regionlens.operators.approx import heavy_hitters
    rng = random.Random(7)
    # Made-up skewed stream: a few hot items over a long tail of rare ones.
    items = [f"hot{rng.randint(0, 4)}" if rng.random() < 0.5 else f"tail{rng.randint(0, 5000)}"
             for _ in range(40_000)]
    df = spark.createDataFrame([(t,) for t in items], "tag string").repartition(6)
    support, tolerance = 0.05, 0.02   # 100 counters per task, far fewer than distinct items
    got = {r.tag: r.est_count for r in heavy_hitters(df, "tag", support, tolerance).collect()}
    exact = collections.Counter(items)
    n = len(items)
    for tag, c in exact.items():
        if c >= support * n:
            assert tag in got
        if c < (support - tolerance) * n:
            assert tag not in got
    for tag, est in got.items():
        assert exact[tag] - tolerance * n <= est <= exact[tag]


def test_heavy_hitters_with_empty_partitions(spark):
    from regionlens.operators.approx import heavy_hitters
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "tag string").repartition(8)
    assert sorted(tuple(r) for r in heavy_hitters(df, "tag", 0.5, 0.2).collect()) == [("a", 2)]
    empty = spark.createDataFrame([], "tag string").repartition(3)
    assert heavy_hitters(empty, "tag").count() == 0

"""Audits, pairs of hashtags, waves and border steps on small made-up tables."""

import datetime as dt
from collections import Counter
from itertools import combinations

from regionlens.operators.hashtags import related_tags
from regionlens.plans import jobs
from regionlens.plans.borders import border_steps
from regionlens.plans.discussion import discussion_lag
from regionlens.plans.situation import case_forecast, case_waves, weekly_situation
from regionlens.plans.validation import case_feed_audit, rejected_cases
from regionlens.schemas import CASE_FEED

FIRST = dt.date(2020, 3, 2)  # a Monday
FLAT = "id long, tags array<string>"
CASES = "region string, country string, date date, new_cases double"


def test_related_tags_with_one_tag_in_every_post(spark):
    posts = {i: ["all", *(f"t{n}" for n in range(12) if (i + n) % (n + 2) == 0), "all"] for i in range(200)} | {900: [], 901: ["x"]}
    rows = list(posts.items()) * 2
    ids = {tag: {i for i, tags in posts.items() if tag in tags} for tags in posts.values() for tag in tags}
    both = Counter(pair for tags in posts.values() for pair in combinations(sorted(set(tags)), 2))
    expected = {(a, b, n, n / len(ids[a] | ids[b])) for (a, b), n in both.items()}
    assert {tuple(r) for r in related_tags(spark.createDataFrame(rows, FLAT).repartition(5)).collect()} == expected


def test_lags_count_calendar_days(spark):
    days = [0, 1, 2, 4, 9]
    table = spark.createDataFrame(
        [("R", FIRST + dt.timedelta(d), float(d), d * 2) for d in days] + [("R", FIRST + dt.timedelta(3), None, 50)]
        + [("Only", FIRST, 1.0, 1), ("None", FIRST, None, 1)],
        "region string, date date, new_cases double, topic_posts long")
    got = {(r.region, r.lag): (r.days, r.correlation) for r in discussion_lag(table, 5).collect()}
    assert got.keys() == {(region, lag) for region in ("R", "Only") for lag in range(6)}
    assert {lag: got["R", lag][0] for lag in range(6)} == {0: 5, 1: 2, 2: 2, 3: 1, 4: 1, 5: 1}
    assert abs(got["R", 1][1] - 1) < 1e-9 and got["R", 3][1] is None and got["Only", 4] == (0, None)


def test_audit_and_unchanged_rejected_rows(spark, tmp_path):
    def row(country, date, new, total="1", deaths="0"):
        return (country, None, date, total, new, "1", "1", deaths, None)

    rows = [row("A", "2020-03-01", "5"), row("A", "2020-03-01", "5"), row("A", "2020-03-01", "5.0"),
            row("A", "2020-03-04", "NULL"), row("A", "2020-03-04", "-1", deaths="2"), row("A", "2020-02-30", "7"),
            row("A", None, "7", total="a\\tb"), row("a ", "NULL", "1")]
    feed = spark.createDataFrame(rows, CASE_FEED)
    assert sorted(map(tuple, case_feed_audit(feed).collect())) == [("A", 7, 2, 1, 1, 1, 1, 2), ("a ", 1, 1, 0, 0, 0, 0, 0)]
    assert sorted(map(tuple, rejected_cases(feed).collect()), key=str) == sorted(rows[5:], key=str)
    feed.write.parquet(str(tmp_path / "daily_cases.parquet"))
    jobs.case_feed_audit(spark, str(tmp_path), str(tmp_path / "rejected"))
    kept = spark.read.parquet(str(tmp_path / "rejected"))
    assert kept.columns == CASE_FEED.fieldNames() and kept.exceptAll(feed.where("false").union(feed)).count() == 0
    assert kept.count() == 3


def test_waves_end_at_gaps_and_missing_weeks_give_no_change(spark):
    weekly = {0: 5, 1: 6, 2: 9, 4: 10, 5: 12, 6: 12, 7: 20}
    cases = spark.createDataFrame([("R", "A", FIRST + dt.timedelta(7 * w + 2), float(n)) for w, n in weekly.items()] * 2, CASES)
    waves = sorted(((r.first_week - FIRST).days // 7, r.weeks, r.new_cases, r.peak_cases) for r in case_waves(cases).collect())
    assert waves == [(1, 2, 15.0, 9.0), (5, 1, 12.0, 12.0), (7, 1, 20.0, 20.0)]
    trend = spark.createDataFrame([("R", FIRST, "b", 2), ("R", FIRST, "a", 2), ("R", FIRST, "0", 1)],
                                  "region string, week date, hashtag string, count long")
    population = spark.createDataFrame([("R", 2.0)], "region string, population double")
    report = {(r.week - FIRST).days // 7: r for r in weekly_situation(cases, trend, population).collect()}
    assert report.keys() == weekly.keys() and report[4].change_pct is None and report[2].change_pct == 50.0
    assert (report[0].top_hashtag, report[1].top_hashtag, report[0].cases_per_million) == ("a", None, 2.5)


def test_border_steps_over_a_long_chain(spark):
    chain = [(f"C{i}", f"C{i + 1}") for i in range(12)] + [("C3", "C9"), ("C3", "C3"), ("Far", "Off"), ("C0", "C1")]
    cases = spark.createDataFrame([("R", "C0", FIRST, 1.0), ("R", "C5", FIRST, 0.0), ("R", "Lone", FIRST, 2.0),
                                   ("R", "C5", FIRST + dt.timedelta(1), 3.0)], CASES)
    got = {r.country: r.steps for r in border_steps(spark, cases, spark.createDataFrame(
        chain, "country string, neighbor string")).collect()}
    near = {"C0": 0, "C1": 1, "C2": 2, "C3": 3, "C4": 4, "C5": 5, "C6": 6, "C7": 6, "C8": 5, "C9": 4, "C10": 5, "C11": 6, "C12": 7}
    assert got == near | {"Lone": 0, "Far": None, "Off": None}
    none = border_steps(spark, cases.where("false"), spark.createDataFrame(chain, "country string, neighbor string"))
    assert {r.steps for r in none.collect()} == {None}


def test_forecast_follows_weekdays_and_ignores_later_reports(spark, sf001):
    first = dt.date(2020, 11, 20)
    rows = []
    for n in range(-60, 14):
        day = first + dt.timedelta(n)
        rows.append(("R", "Weekly", day, {6: 0.0, 0: 200.0}.get(day.weekday(), 100.0)))
    rows += [("R", "New", first - dt.timedelta(2), 8.0), ("R", "Later", first, 5.0)]
    cases = spark.createDataFrame(rows, CASES)
    got = {(r.country, r.date): r for r in case_forecast(cases).collect()}
    assert len(got) == 28 and {country for country, _ in got} == {"Weekly", "New"}
    assert all(abs(r.predicted - r.actual) < 1e-6 for (country, _), r in got.items() if country == "Weekly")
    assert all((r.predicted, r.actual) == (8.0, None) for (country, _), r in got.items() if country == "New")
    cases = jobs.Inputs(spark, sf001).cases_r
    full = {(r.region, r.country, r.date): r for r in case_forecast(cases).collect()}
    blind = {(r.region, r.country, r.date): r for r in case_forecast(cases.where(f"date < '{first}'")).collect()}
    assert {k: r.predicted for k, r in full.items()} == {k: r.predicted for k, r in blind.items()}
    known = [r for r in full.values() if r.actual is not None]
    assert sum(abs(r.predicted - r.actual) for r in known) <= sum(abs(r.baseline - r.actual) for r in known)

"""Plan shape: no Python evaluation, pruned scans, no unpartitioned windows."""

import inspect
import re

import pytest

from regionlens import schemas
from regionlens.plans import hashtag_reports, jobs
from tests.compare import same_rows

# Jobs that write or stream as they run; their plans are checked elsewhere.
SIDE_EFFECTS = {"ingest_daily_cases", "ingest_gdp_years", "stage_panel_table", "hashtags_by_region",
                "hashtags_each_region", "cooccurring_hashtags", "live_region_totals",
                "live_hashtag_counts", "region_dimension"}
# The one job with a pandas step: a bounded per-partition sketch over Arrow batches.
ARROW_BATCHED = {"approx_top_hashtags"}
BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if fn.__module__ == jobs.__name__ and not name.startswith("_")
                    and name not in SIDE_EFFECTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_and_partitioned_windows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan.replace(
        "MapInPandas", "" if name in ARROW_BATCHED else "MapInPandas")
    for partition_spec in re.findall(r"\bWindow \[.*?\], \[(.*?)\], \[", plan):
        assert partition_spec.strip(), f"unpartitioned window in {name}"


def test_case_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(jobs.total_cases(spark, sf0001))
    scans = [line for line in plan.splitlines() if "daily_cases" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "total_deaths" not in schema and "iso_code" not in schema


def test_post_scan_prunes_nested_fields(spark, sf0001):
    plan = _plan(jobs.tag_counts(spark, sf0001))
    schema = [line for line in plan.splitlines() if "posts" in line and "ReadSchema" in line][0]
    assert "indices" not in schema and "full_name" not in schema and "lang" not in schema


@pytest.mark.parametrize("name,column,descending", [
    ("rank_sum", "new_cases", True), ("rank_latest", "total_cases", True),
    ("total_cases", "total_cases", False), ("gdp_change", "delta_gdp", True)])
def test_rankings_are_ordered(spark, sf001, name, column, descending):
    rows = getattr(jobs, name)(spark, sf001).collect()
    values = [r[column] for r in rows if r[column] is not None]
    assert values == sorted(values, reverse=descending)


def test_ordered_outputs(spark, sf001):
    dates = [r.date for r in jobs.cases_with_region(spark, sf001).select("date").collect()]
    assert dates == sorted(dates, reverse=True)
    panel = [(r.region, r.gdp_per_capita) for r in
             jobs.case_economy_panel(spark, sf001).select("region", "gdp_per_capita").collect()]
    assert panel == sorted(panel, key=lambda t: (t[0], t[1] is not None, t[1] or 0.0))
    regions = [r.region for r in jobs.list_regions(spark, sf001).collect()]
    assert regions == sorted(regions)


def test_typed_tables_take_predicates_at_the_scan(spark, sf0001):
    from regionlens.operators import rollups, series
    from regionlens.settings import new_work_dir
    from regionlens.sources.sinks import write_table
    raw = jobs.Inputs(spark, sf0001)
    cases_path, economy_path = new_work_dir(spark, "typed-cases"), new_work_dir(spark, "typed-econ")
    write_table(raw.cases, cases_path)
    write_table(raw.economy, economy_path)
    typed = jobs.Inputs.from_typed(spark, sf0001, cases_path, economy_path)
    series_plan = _plan(series.region_series(typed.cases_r))
    change_plan = _plan(rollups.period_change(typed.economy_r))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(date,", series_plan)
    assert re.search(r"PushedFilters: \[[^\]]*In\(year, \[2019,2020\]\)", change_plan)


AVERAGE_JOBS = ["avg_new_cases", "avg_new_case_rates_summed", "avg_new_cases_per_million", "rollup_avg",
                "rollup_avg_per_million", "regional_scorecard", "border_rate_gaps", "landlocked_rate_gaps"]


@pytest.mark.parametrize("name", AVERAGE_JOBS)
def test_raw_case_rows_are_hashed_not_sorted(spark, sf0001, name):
    lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "daily_cases" in line]
    assert scans
    for scan in scans:
        nearest = next(line for line in reversed(lines[:scan]) if "Aggregate" in line)
        assert re.search(r"[ -]HashAggregate", nearest), nearest
    assert "ObjectHashAggregate" not in "".join(lines)


def test_shared_reports_read_feeds_once_and_equal_single_reports(spark, tmp_path):
    def case(country, day, new):
        return {"country": country, "date": day, "total_cases": "90", "total_cases_per_million": "3",
                "new_cases": new, "new_cases_per_million": new}

    # Made-up rows: repeats, unknown and missing countries, a country of two regions, posts without tags.
    cases = [case(c, f"2020-03-{d:02d}", str(d * d % 37)) for c in ("Aa", "Bb", "Nowhere", None) for d in range(1, 30)]
    tables = {
        "daily_cases": (schemas.RAW_CASES, cases + cases[:9] + [case("Aa", "2020-04-01", None)]),
        "gdp_years": (schemas.RAW_ECONOMY, [
            {"name": n, "year": y, "gdp_currentprices": g, "gdp_percap_currentprices": g}
            for n, y, g in [("Aa", "2019", "5"), ("Aa", "2020", "4"), ("Bb", "2020", "7"), ("Bb", "2020", "7"), (None, "2020", "1")]]),
        "region_dict": (schemas.REGION_DICT, [
            {"name": "North", "countries": ["Aa", "Bb", None]}, {"name": "South", "countries": ["Bb"]}, {"name": "Empty", "countries": None}]),
        "posts": (schemas.POSTS, [
            {"place": place and {"country": place}, "entities": None if tags is None else {"hashtags": [{"text": t} for t in tags]}}
            for place in ("Aa", "Bb", "Nowhere", None) for tags in (["Covid", "x"], ["x", "x", None], [None], [], None)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.json(str(tmp_path / f"{name}.json"))
    inputs = jobs.Inputs(spark, str(tmp_path), formats=dict.fromkeys(tables, "json"))
    together = jobs.reports_together(spark, inputs)
    assert "FileScan json" not in _plan(together)
    single = [(name, r["region"], None, r[value]) for name, value in (
        ("gdp_peak_correlation", "correlation"), ("days_to_first_peak", "avg_days"))
        for r in getattr(jobs, name)(spark, inputs).collect()]
    single += [(r.report, r.region, None, r.value) for r in jobs.regional_scorecard(spark, inputs).collect()]
    single += [("hashtags_by_region", r.region, r.hashtag, float(r["count"]))
               for r in hashtag_reports.hashtags_by_region(inputs.post_regions).collect()]
    single += [("cooccurring_hashtags", None, r.hashtag, float(r["count"]))
               for r in hashtag_reports.cooccurring_hashtags(inputs.flat_posts).collect()]
    assert {row[0] for row in single} > {"hashtags_by_region", "cooccurring_hashtags", "days_to_first_peak"}
    assert same_rows(together.collect(), single) is None

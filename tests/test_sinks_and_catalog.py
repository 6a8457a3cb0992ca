"""Exports, staged tables and SQL views round-trip their rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regionlens.plans import jobs
from regionlens.sources.sinks import write_csv_by_region
from regionlens.plans.hashtag_reports import export_each_region, export_top
from regionlens.sources import catalog
from regionlens.sources.readers import read_case_reports, read_gdp_years


def test_export_top_writes_one_headerless_csv_and_refuses_existing(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "top")
    df = spark.createDataFrame([("a", 3), ("b, c", 2), ('q"x', 1)], "hashtag string, count long")
    saved = export_top(df.orderBy(F.col("count").desc()).limit(2), out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.schema("hashtag string, count long").csv(out)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in saved.collect()] == [("a", 3), ("b, c", 2)]
    with pytest.raises(Exception):
        export_top(df.limit(1), out)


def test_export_each_region_folders(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "each")
    ranked = spark.createDataFrame(
        [("all", "Amber Coast", "x", 5), ("Amber Coast", "Amber Coast", "x", 5),
         ("all", "Country Not Found", "y", 4)],
        "scope string, region string, hashtag string, count long")
    export_each_region(ranked, out)
    assert sorted(os.listdir(os.path.join(out, "regions")))[-1] == "AmberCoast"
    assert not any("Country" in d for d in os.listdir(os.path.join(out, "regions")))
    assert spark.read.csv(os.path.join(out, "all")).count() == 2


def test_regions_that_differ_in_spaces_share_a_folder_and_stay_apart(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "each")
    rows = [("North America", 2), ("NorthAmerica", 1), ("Europe", 3)]
    write_csv_by_region(spark.createDataFrame(rows, "region string, n int"), out)
    assert sorted(os.listdir(out)) == ["Europe", "NorthAmerica"]
    assert {tuple(r) for r in spark.read.csv(f"{out}/NorthAmerica").collect()} == {
        ("North America", "2"), ("NorthAmerica", "1")}


def test_staged_panel_reads_back_and_is_dropped(spark, sf0001):
    staged = jobs.stage_panel_table(spark, sf0001, name="panel_stage_test")
    panel = jobs.case_economy_panel(spark, sf0001)
    assert staged.columns == panel.columns
    assert staged.exceptAll(panel).count() == 0 and panel.exceptAll(staged).count() == 0
    assert not spark.catalog.tableExists("panel_stage_test")


def test_staged_table_dropped_after_failure(spark):
    df = spark.createDataFrame([("r 'x", "Cote d'Ivoire", 1)], "region string, country string, v int")
    with pytest.raises(RuntimeError):
        with catalog.staged_table(df, "stage_failure_test", "region", "country", 4) as table:
            assert [tuple(r) for r in table.collect()] == [("r 'x", "Cote d'Ivoire", 1)]
            raise RuntimeError("stop")
    assert not spark.catalog.tableExists("stage_failure_test")


def test_country_series_binds_the_name(spark, sf001):
    rows = jobs.country_series(spark, sf001).collect()
    assert rows and rows == sorted(rows, key=lambda r: (r.date, r.new_cases is not None, r.new_cases))
    assert jobs.country_series(spark, sf001, country="x' OR '1'='1").count() == 0


def test_delimited_readers_pick_columns_by_header(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "cases.tsv")
    with open(path, "w") as f:
        f.write("new_cases\tcountry\tdate\ttotal_cases\ttotal_cases_per_million\tnew_cases_per_million\n")
        f.write("5\tAland\t2020-01-02\t9\t4.5\tNULL\n")
    row = read_case_reports(spark, path, fmt="tsv").collect()[0]
    assert (row.country, row.date, row.new_cases, row.new_cases_per_million) == ("Aland", "2020-01-02", "5", "NULL")
    econ = os.path.join(folder, "gdp.csv")
    with open(econ, "w") as f:
        f.write("year,name,gdp_currentprices,gdp_percap_currentprices\n2020,Aland,80,NULL\n")
    assert tuple(read_gdp_years(spark, econ, fmt="csv").collect()[0]) == ("Aland", "2020", "80", "NULL")


def test_reports_from_typed_tables_equal_reports_from_raw(spark, sf0001):
    from regionlens.settings import new_work_dir
    from regionlens.sources.sinks import write_table
    raw = jobs.Inputs(spark, sf0001)
    cases_path, economy_path = new_work_dir(spark, "typed-cases"), new_work_dir(spark, "typed-econ")
    write_table(raw.cases, cases_path)
    write_table(raw.economy, economy_path)
    typed = jobs.Inputs.from_typed(spark, sf0001, cases_path, economy_path)
    a = jobs.regional_scorecard(spark, typed)
    b = jobs.regional_scorecard(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staged_series_reads_one_bucket(spark, sf0001):
    panel = jobs.Inputs(spark, sf0001).panel
    with catalog.staged_table(panel, "stage_series_test", "region", "country") as table:
        series = catalog.staged_series(table, "country", "new_cases", country="Port d'Ambre")
        plan = series._jdf.queryExecution().executedPlan().toString()
        rows = series.collect()
    assert "SelectedBucketsCount: 1 out of 40" in plan
    expected = jobs.country_series(spark, sf0001).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]


def test_region_dimension_reports_countries_in_two_regions(spark, tmp_path):
    from regionlens.operators.prepare import multi_region_countries, region_dimension
    from regionlens.plans.validation import report_multi_region_countries
    # Made-up dictionary with one country under two regions.
    records = spark.createDataFrame([("North", ["Aland", "Borea"]), ("South", ["Borea", None, ""])],
                                    "name string, countries array<string>")
    dim = region_dimension(records)
    assert sorted(tuple(r) for r in dim.collect()) == [("North", "Aland"), ("North", "Borea"), ("South", "Borea")]
    assert report_multi_region_countries(multi_region_countries(dim), str(tmp_path / "findings")) == 1


def test_write_top_csv_keeps_order(spark):
    from regionlens.sources.sinks import write_top_csv
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "top")
    df = spark.createDataFrame([(f"t{i}", i % 7) for i in range(50)], "hashtag string, count long")
    write_top_csv(df, out, [F.col("count").desc(), F.col("hashtag")], n=10)
    back = [tuple(r) for r in spark.read.schema("hashtag string, count long").csv(out).collect()]
    assert back == sorted(((f"t{i}", i % 7) for i in range(50)), key=lambda t: (-t[1], t[0]))[:10]


def test_region_dictionary_from_json_lines(spark, tmp_path):
    import json

    from regionlens.operators.prepare import region_dimension
    from regionlens.sources.readers import read_region_dict
    path = tmp_path / "regions.json"
    # Made-up dictionary records, one region split over two records.
    records = [{"name": "North Reach", "countries": ["Aland", "Cote d'Ivoire"]},
               {"name": "North Reach", "countries": ["Borea", None]},
               {"name": "Empty", "countries": []}, {"name": "Lost", "countries": None}]
    path.write_text("\n".join(json.dumps(r) for r in records))
    dim = region_dimension(read_region_dict(spark, str(path), fmt="json"))
    assert sorted(tuple(r) for r in dim.collect()) == [
        ("North Reach", "Aland"), ("North Reach", "Borea"), ("North Reach", "Cote d'Ivoire")]


def test_regional_export_runs_one_job_and_keeps_order(spark, tmp_path):
    rows = [(f"Region {i % 12}", n) for n, i in enumerate(range(120))]
    jobs_before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    write_csv_by_region(spark.createDataFrame(rows, "region string, n int"), str(tmp_path / "out"), order=[F.col("n").desc()])
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - jobs_before
    assert jobs_run <= 3, "jobs grow with the regions"
    for i in range(12):
        own = [int(r._c1) for r in spark.read.csv(str(tmp_path / "out" / f"Region{i}")).coalesce(1).collect()]
        assert own == [n for n in range(119, -1, -1) if n % 12 == i]


def test_feeds_keep_every_value(spark, tmp_path):
    from regionlens.sources.sinks import write_feed
    # Made-up values that text formats tend to change.
    values = ['say "hi"', 'back\\slash', '\\"', "tab\there", "line\nbreak", "dos\r\nbreak", " outer  ", "'", ",", '""', '"',
              "NULL", "#no comment", "\\N", "é漢", "a\rb", "\t", "x\\"]
    rows = [(v, "2020-01-01", v, None, "", str(i)) for i, v in enumerate(values)]
    names = "country string, date string, total_cases string, total_cases_per_million string, new_cases string, new_cases_per_million string"
    table = spark.createDataFrame(rows, names)
    for fmt in ("tsv", "csv", "json"):
        write_feed(table, str(tmp_path / fmt), fmt)
        back = [tuple(r) for r in read_case_reports(spark, str(tmp_path / fmt), fmt).select(table.columns).collect()]
        expected = rows if fmt == "json" else [tuple(v or None for v in r) for r in rows]
        assert sorted(back, key=lambda r: int(r[-1])) == expected, fmt

"""The command-line runner lists jobs and runs one."""

import pytest

from regionlens.__main__ import job_names, main
from regionlens.plans import jobs
from tests.compare import same_rows


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "regional_scorecard" in listed and listed == job_names()


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "total_cases"
    assert main(["total_cases", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_runs_a_report_from_typed_tables(spark, sf0001, tmp_path):
    cases, economy, out = (str(tmp_path / name) for name in ("cases", "economy", "report"))
    jobs.ingest_daily_cases(spark, sf0001).limit(0).write.parquet(cases)
    jobs.ingest_gdp_years(spark, sf0001).write.parquet(economy)
    typed = ["--typed-cases", cases, "--typed-economy", economy]
    assert main(["rank_sum", sf0001, "--out", out, *typed]) == 0
    assert spark.read.parquet(out).count() == 0, "the raw cases were read"
    with pytest.raises(SystemExit):
        main(["rank_sum", sf0001, *typed[:2]])


def test_reads_feeds_and_passes_region_and_terms(spark, sf0001, tmp_path):
    from regionlens.schemas import CASE_FEED
    from regionlens.sources.sinks import write_feed
    formats = {"daily_cases": "tsv", "gdp_years": "csv", "region_dict": "json", "posts": "json"}
    for name, fmt in formats.items():
        write_feed(spark.read.parquet(f"{sf0001}/{name}.parquet"), str(tmp_path / f"{name}.{fmt}"), fmt)
    given = [option for pair in formats.items() for option in ("--format", "=".join(pair))]
    out = str(tmp_path / "out")
    assert main(["reports_together", str(tmp_path), *given, "--region", "Amber Coast", "--term", "vaccine",
                 "--term", "mask", "--out", out]) == 0
    expected = jobs.reports_together(spark, sf0001, "Amber Coast", ["vaccine", "mask"])
    assert same_rows(spark.read.parquet(out).collect(), expected.collect()) is None
    assert jobs.Inputs(spark, str(tmp_path), formats=formats).tables.case_feed().columns == CASE_FEED.fieldNames()
    with pytest.raises(SystemExit):
        main(["total_cases", str(tmp_path), *given, "--region", "Amber Coast"])

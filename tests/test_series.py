"""Scaled daily sums, worked out by hand."""

import pytest

from regionlens.operators.series import daily_scaled


def test_daily_scaled_rounds_once_and_takes_any_size(spark):
    sums = {"a": 1005.0, "b": -1005.0, "c": 1004.9999, "d": 1e33}
    cases = spark.createDataFrame([(r, "2021-01-01", v) for r, v in sums.items()], "region string, date string, new_cases double")
    got = {r.region: r.new_cases_thousands for r in daily_scaled(cases).collect()}
    assert got == pytest.approx({"a": 1.01, "b": -1.01, "c": 1.0, "d": 1e30}, rel=1e-12)

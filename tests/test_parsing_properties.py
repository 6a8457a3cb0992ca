"""Text parsing agrees with plain-Python statements of the rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from regionlens.functions.text import iso_date, metric_or_zero, whole_number

_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def metric_plain(text):
    if text == "NULL":
        return 0.0
    if text is not None and _DECIMAL.fullmatch(text):
        return float(text)
    return None


def date_plain(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def year_plain(text):
    if text is None or not re.fullmatch(r"[0-9]+", text) or int(text) > 2**31 - 1:
        return None
    return int(text)


numbers = st.one_of(
    st.none(), st.just("NULL"), st.just("null"), st.just(""), st.just(" 5"), st.just("12\n"),
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{1,3})?", fullmatch=True),
    st.from_regex(r"[0-9]{1,3}[.,eE][0-9]{0,2}", fullmatch=True),
    st.text(alphabet="0123456789.-+ aN", max_size=6))
dates = st.one_of(
    st.none(), st.just("null"), st.just("NULL"), st.just("2021-06-31"), st.just("2021-01-01\n"), st.just("2020-1-2"),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(dt.date(2019, 1, 1), dt.date(2022, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.from_regex(r"20[0-9]{2}-[0-9]{2}-[0-9]{2}", fullmatch=True))
years = st.one_of(st.none(), st.from_regex(r"[0-9]{1,12}", fullmatch=True), st.just("2020 "), st.just("2020\n"),
                  st.just("-2020"), st.just("20.0"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(numbers, dates, years), min_size=1, max_size=60))
def test_parsers_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "m string, d string, y string")
    out = df.select(metric_or_zero(df.m).alias("m"), iso_date(df.d).alias("d"),
                    whole_number(df.y).alias("y")).collect()
    for (m, d, y), r in zip(rows, out):
        assert r.m == metric_plain(m), m
        assert r.d == date_plain(d), d
        assert r.y == year_plain(y), y

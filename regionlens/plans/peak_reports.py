"""Peak-based reports: when countries reach their first major peak, and how
peak height relates to GDP per capita, computed for every country in one job
instead of one driver round trip per country."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.numeric import pearson
from regionlens.functions.time import DEFAULT_EPOCH, day_index
from regionlens.operators.peaks import first_local_peak, first_major_peak
from regionlens.operators.stats import grouped_correlation

KEYS = ("region", "country")


def daily_points(cases_r: DataFrame, value: str, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Distinct (region, country, date, value) rows, NULL values included,
    with the day index.  Drop NULL values before searching for peaks."""
    return (cases_r.select(*KEYS, "date", value).distinct()
            .withColumn("day", day_index(F.col("date"), epoch)))


def _peak_columns(peaks: DataFrame) -> DataFrame:
    return peaks.select(*KEYS, "found", F.col("peak_x").alias("peak_day"), "peak_value",
                        F.col("first_x").alias("first_day"), "first_value")


def country_major_peaks(cases_r: DataFrame, value: str = "new_cases", neighbors: int = 7,
                        percent_difference: float = 10.0, min_percent: float = 5.0) -> DataFrame:
    """First major peak of each country's daily series of ``value`` ->
    (region, country, found, peak_day, peak_value, first_day, first_value)."""
    points = daily_points(cases_r, value).where(F.col(value).isNotNull())
    return _peak_columns(first_major_peak(points, KEYS, ("date", value), value, "day",
                                          neighbors, percent_difference, min_percent))


def country_local_peaks(cases_r: DataFrame, value: str = "new_cases", neighbors: int = 7,
                        min_difference: float = 50.0) -> DataFrame:
    """First strict local peak of each country's daily series of ``value``."""
    points = daily_points(cases_r, value).where(F.col(value).isNotNull())
    return _peak_columns(first_local_peak(points, KEYS, ("date", value), value, "day",
                                          neighbors, min_difference))


def days_to_first_peak(panel_cases_r: DataFrame, value: str = "new_cases", neighbors: int = 7,
                       percent_difference: float = 10.0, min_percent: float = 5.0) -> DataFrame:
    """Per region, the mean day index of its countries' first major peaks;
    NULL when none has one -> (region, avg_days).  ``panel_cases_r`` holds the
    case rows of the panel's countries.  Countries whose values are all NULL
    take part as placeholders, so every panel region gets a row from the one
    pass over the case rows."""
    points = daily_points(panel_cases_r, value).withColumn("_has", F.col(value).isNotNull())
    peaks = first_major_peak(points, KEYS, ("date", value), value, "day",
                             neighbors, percent_difference, min_percent, member="_has")
    return peaks.groupBy("region").agg(
        F.avg(F.when(F.col("found"), F.col("peak_x"))).alias("avg_days"))


def panel_day_values(panel_cases_r: DataFrame, value: str = "new_cases_per_million") -> DataFrame:
    """Distinct (region, country, date, value) of the panel's case rows, NULL
    values included, with the day's largest total cases per million.  The
    region list, the GDP points and the per-country maxima all derive from
    this one aggregate, so the case table is read once."""
    return (panel_cases_r.groupBy(*KEYS, "date", value)
            .agg(F.max("total_cases_per_million").alias("_rate_max")))


def _gdp_points(day_values: DataFrame, economy_r: DataFrame, year: int, value: str) -> DataFrame:
    """The panel's distinct (region, country, date, value, gdp_per_capita)
    rows of ``year`` with both figures present.  The economy side is one row
    per country and year, so the join is keyed and small."""
    gdp = (economy_r.where((F.col("year") == year) & F.col("gdp_per_capita").isNotNull())
           .select(*KEYS, "gdp_per_capita").distinct())
    return (day_values.where(F.col(value).isNotNull()).select(*KEYS, "date", value)
            .join(gdp, list(KEYS)))


def gdp_points(panel_cases_r: DataFrame, economy_r: DataFrame, year: int = 2020,
               value: str = "new_cases_per_million") -> DataFrame:
    """The panel's distinct (region, country, date, value, gdp_per_capita)
    rows of ``year`` with both figures present."""
    return _gdp_points(panel_day_values(panel_cases_r, value), economy_r, year, value)


def country_mean_gdp(panel_cases_r: DataFrame, economy_r: DataFrame, year: int = 2020) -> DataFrame:
    """Per country, mean GDP per capita over its distinct daily panel points
    -> (region, country, gdp_per_capita)."""
    return (gdp_points(panel_cases_r, economy_r, year)
            .groupBy(*KEYS).agg(F.avg("gdp_per_capita").alias("gdp_per_capita")))


def gdp_peak_correlation(panel_cases_r: DataFrame, economy_r: DataFrame, year: int = 2020,
                         value: str = "new_cases_per_million", neighbors: int = 7,
                         percent_difference: float = 10.0, min_percent: float = 5.0) -> DataFrame:
    """Per region, Pearson r across countries of mean GDP per capita and the
    first-major-peak height of ``value`` (the first value when there is no
    peak) -> (region, correlation); every panel region has a row.

    One pass over the case rows: distinct daily values left-joined to the
    country's distinct GDP values of ``year``; rows lacking either figure are
    placeholders that keep their country and region in the output."""
    gdp = (economy_r.where((F.col("year") == year) & F.col("gdp_per_capita").isNotNull())
           .select(*KEYS, "gdp_per_capita").distinct())
    points = (panel_day_values(panel_cases_r, value).drop("_rate_max")
              .join(gdp, list(KEYS), "left")
              .withColumn("day", day_index(F.col("date")))
              .withColumn("_point", F.col(value).isNotNull() & F.col("gdp_per_capita").isNotNull()))
    peaks = first_major_peak(points, KEYS, ("date", value, "gdp_per_capita"), value, "day",
                             neighbors, percent_difference, min_percent,
                             carry=["gdp_per_capita", "_point"],
                             extra=[F.avg(F.when(F.col("_point"), F.col("gdp_per_capita"))).alias("x")],
                             member="_point")
    pairs = peaks.select("region", "x", F.coalesce("peak_value", "first_value").alias("y"))
    return grouped_correlation(pairs, ["region"], "x", "y")


def gdp_rate_correlation(panel_cases_r: DataFrame, economy_r: DataFrame, year: int = 2020) -> DataFrame:
    """Per region, Pearson r across countries of mean GDP per capita and the
    highest total cases per million -> (region, correlation, countries).

    One chain over one read of the case rows: distinct daily values, a left
    join to the country's distinct GDP values of ``year`` (small), then
    country and region aggregates.  Countries without GDP points or without
    a highest rate give a NULL x or y and drop out of the statistic, while
    their region keeps its row."""
    gdp = (economy_r.where((F.col("year") == year) & F.col("gdp_per_capita").isNotNull())
           .select(*KEYS, "gdp_per_capita").distinct())
    rate = "new_cases_per_million"
    points = panel_day_values(panel_cases_r, rate).join(gdp, list(KEYS), "left")
    per_country = points.groupBy("region", "country").agg(
        F.avg(F.when(F.col(rate).isNotNull(), F.col("gdp_per_capita"))).alias("x"),
        F.max("_rate_max").alias("y"))
    paired = F.col("x").isNotNull() & F.col("y").isNotNull()
    return per_country.groupBy("region").agg(
        pearson(F.col("y"), F.col("x")).alias("correlation"),
        F.count(F.when(paired, 1)).alias("countries"))


def share_rising(cases_r: DataFrame, value: str = "new_cases", window: int = 7) -> DataFrame:
    """Share of countries whose mean of the last ``window`` values exceeds the
    mean of the ``window`` before, among countries with at least twice
    ``window`` values -> one row (countries, rising, share_pct)."""
    points = daily_points(cases_r, value).where(F.col(value).isNotNull())
    newest_first = Window.partitionBy(*KEYS).orderBy(F.col("date").desc(), F.col(value).desc())
    ranked = points.select(*KEYS, value, F.row_number().over(newest_first).alias("_r"))
    recent = ranked.where(F.col("_r") <= 2 * window)
    per_country = recent.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(F.col("_r") <= window, F.col(value))).alias("_last"),
        F.avg(F.when(F.col("_r") > window, F.col(value))).alias("_before"))
    counted = per_country.where(F.col("_n") == 2 * window)
    rising = F.col("_last") > F.col("_before")
    return counted.agg(
        F.count(F.lit(1)).alias("countries"),
        F.count(F.when(rising, 1)).alias("rising"),
        F.try_divide(F.count(F.when(rising, 1)) * F.lit(100.0), F.count(F.lit(1))).alias("share_pct"))

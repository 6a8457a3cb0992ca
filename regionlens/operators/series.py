"""Daily regional series: sums per (region, date), normalized or scaled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.numeric import safe_ratio
from regionlens.functions.time import DEFAULT_EPOCH, day_index

DEFAULT_CUTOFF = dt.date(2020, 11, 20)


def daily_normalized(cases_r: DataFrame, population: DataFrame, metric: str = "new_cases",
                     k: float = 1.0, name: str = "new_cases_per_million") -> DataFrame:
    """Per (region, date): round(sum(metric / (population / k)), 2), a sum of
    ratios over rows of regions that have a population.  A zero population or
    an all-NULL group gives NULL."""
    joined = cases_r.join(population.select("region", "population"), "region")
    ratio = safe_ratio(F.col(metric), F.col("population") / F.lit(k))
    return (joined.groupBy("region", "date")
            .agg(F.round(F.sum(ratio), 2).alias(name)))


def daily_scaled(cases_r: DataFrame, metric: str = "new_cases", k: int = 1000,
                 name: str = "new_cases_thousands") -> DataFrame:
    """Per (region, date): round(sum(metric) / k, 2), halves away from zero
    (1005 / 1000 -> 1.01)."""
    return (cases_r.groupBy("region", "date")
            .agg(F.round(F.sum(metric) / F.lit(k), 2).alias(name)))


def region_series(cases_r: DataFrame, metric: str = "new_cases",
                  cutoff: dt.date = DEFAULT_CUTOFF, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Daily sums per region strictly before ``cutoff``, with the day index
    from ``epoch`` -> (region, date, day, metric)."""
    return (cases_r.where(F.col("date") < F.lit(cutoff))
            .groupBy("region", "date").agg(F.sum(metric).alias(metric))
            .select("region", "date", day_index(F.col("date"), epoch).alias("day"), metric))


def series_per_million(series: DataFrame, population: DataFrame, metric: str = "new_cases",
                       name: str = "new_cases_per_million") -> DataFrame:
    """A regional series divided by the region's population; regions without
    a population are dropped."""
    return (series.join(population.select("region", "population"), "region")
            .select("region", "date", "day",
                    safe_ratio(F.col(metric), F.col("population")).alias(name)))


def daily_values(cases_r: DataFrame, value: str = "new_cases") -> DataFrame:
    """One value for each (region, country, date): the largest non-null one of
    the day's reports.  Days without one are left out."""
    return (cases_r.where(F.col(value).isNotNull())
            .groupBy("region", "country", "date").agg(F.max(value).alias(value)))

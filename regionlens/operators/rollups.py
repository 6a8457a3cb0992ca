"""Country-then-region roll-ups of case and economy measures.

All case roll-ups come from one aggregation pass:

1. per (region, country, date, value): maxima and row counts, so repeated
   reports collapse in the map-side partial aggregation before anything is
   shuffled (skipped by reports that average nothing);
2. per (region, country): means over distinct (date, value) pairs, maxima,
   the inferred population and the row count (the panel's GDP weight);
3. per region: sums of the country figures.

Every region-level report is a projection of step 3, so computing several
reports together costs one scan and three shrinking shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.numeric import nonzero, percent_change, safe_ratio

KEYS = ("region", "country")


AVERAGED = ("new_cases", "new_cases_per_million")


def country_case_stats(cases_r: DataFrame, averages: Sequence[str] = AVERAGED) -> DataFrame:
    """Per (region, country) statistics of case rows.

    new_cases_mean / new_cases_per_million_mean: mean of the value rounded
    half away from zero over distinct (date, value) pairs, after dropping
    NULL and 0; NULL for a metric not in ``averages``.  total_cases_max /
    total_cases_per_million_max: numeric maxima.  total_cases_kept_max:
    maximum of rounded, non-zero totals.  population: largest total_cases /
    total_cases_per_million (millions).  rows: number of case rows, repeats
    counted."""
    largest = {
        "total_cases_max": F.col("total_cases"),
        "total_cases_per_million_max": F.col("total_cases_per_million"),
        "total_cases_kept_max": nonzero(F.round("total_cases")),
        "population": safe_ratio(F.col("total_cases"), F.col("total_cases_per_million")),
    }
    maxima = [F.max(value).alias(name) for name, value in largest.items()]
    missing = {f"{m}_mean": F.lit(None).cast("double") for m in AVERAGED if m not in averages}
    if not averages:
        return cases_r.groupBy(*KEYS).agg(*maxima, F.count(F.lit(1)).alias("rows")).withColumns(missing)
    # One row per case row and averaged metric, so that plain hash aggregation
    # finds the distinct values, however many times they repeat.
    values = F.array(*[F.struct(F.lit(m).alias("metric"), nonzero(F.round(m)).alias("value")) for m in averages])
    distinct = (cases_r.select("*", F.inline(values))
                .groupBy(*KEYS, "date", "metric", "value")
                .agg(*maxima, F.count(F.lit(1)).alias("rows")))

    def of(metric: str, column: str) -> Column:
        return F.when(F.col("metric") == F.lit(metric), F.col(column))

    return distinct.groupBy(*KEYS).agg(
        *[safe_ratio(F.sum(of(m, "value")), F.count(of(m, "value"))).alias(f"{m}_mean") for m in averages],
        *[F.max(name).alias(name) for name in largest],
        F.sum(of(averages[0], "rows")).alias("rows")).withColumns(missing)


@dataclass(frozen=True)
class YearPair:
    """The two economic years compared by the GDP change reports."""
    base: int = 2019
    later: int = 2020


GDP_VALUES = ("current_prices_gdp", "gdp_per_capita")


def economy_year_sums(economy_r: DataFrame, years: YearPair = YearPair(),
                      values: Sequence[str] = GDP_VALUES) -> DataFrame:
    """Per (region, country): for each value and year, the sum over rows with
    a non-null value (repeats counted) and the number of such rows."""
    aggs = []
    for value in values:
        for tag, year in (("base", years.base), ("later", years.later)):
            picked = F.when(F.col("year") == F.lit(year), F.col(value))
            aggs.append(F.sum(picked).alias(f"{value}_{tag}"))
            aggs.append(F.count(picked).alias(f"{value}_{tag}_n"))
    return economy_r.groupBy(*KEYS).agg(*aggs)


def regional_measures(cases_r: DataFrame, economy_r: DataFrame | None = None,
                      years: YearPair = YearPair(), averages: Sequence[str] = AVERAGED) -> DataFrame:
    """Region-level sums of ``country_case_stats``; the sums of means that are
    not in ``averages`` are NULL.

    With ``economy_r`` the countries are those of the case/economy panel and
    GDP sums weighted by each country's case-row count are added, which
    equals summing the panel's repeated rows without building the panel."""
    stats = country_case_stats(cases_r, averages)
    sums = [
        F.sum("new_cases_mean").alias("new_cases_mean_sum"),
        F.sum("new_cases_per_million_mean").alias("new_cases_per_million_mean_sum"),
        F.sum("total_cases_max").alias("total_cases_max_sum"),
        F.sum("total_cases_per_million_max").alias("total_cases_per_million_max_sum"),
        F.sum("total_cases_kept_max").alias("total_cases_kept_max_sum"),
        F.sum("population").alias("population"),
    ]
    if economy_r is None:
        return stats.groupBy("region").agg(*sums)
    joined = stats.join(economy_year_sums(economy_r, years), list(KEYS))
    for value in GDP_VALUES:
        for tag in ("base", "later"):
            sums.append(F.sum(F.col(f"{value}_{tag}") * F.col("rows")).alias(f"{value}_{tag}_w"))
            sums.append(F.sum(f"{value}_{tag}_n").alias(f"{value}_{tag}_n"))
    return joined.groupBy("region").agg(*sums)


@dataclass(frozen=True)
class Report:
    """A region-level report: output column, value and when a region has a row."""
    column: str
    value: Column
    present: Column


def _weighted_change(value: str) -> tuple[Column, Column]:
    base, later = F.col(f"{value}_base_w"), F.col(f"{value}_later_w")
    present = (F.col(f"{value}_base_n") > 0) & (F.col(f"{value}_later_n") > 0)
    return percent_change(base, later, later), present


def _case_report_definition(name: str) -> Report:
    """The definition of one case report of ``regional_measures``."""
    new = F.col("new_cases_mean_sum")
    kept = F.col("total_cases_kept_max_sum")
    pop = F.col("population")
    if name == "avg_new_cases":
        return Report("new_cases", new, new.isNotNull())
    if name == "avg_new_case_rates_summed":
        rates = F.col("new_cases_per_million_mean_sum")
        return Report("new_cases_per_million", rates, rates.isNotNull())
    if name == "avg_new_cases_per_million":
        return Report("new_cases_per_million", safe_ratio(new, pop), new.isNotNull())
    if name == "total_cases":
        totals = F.col("total_cases_max_sum")
        return Report("total_cases", totals, totals.isNotNull())
    if name == "total_case_rates_summed":
        rates = F.col("total_cases_per_million_max_sum")
        return Report("total_cases_per_million", rates, rates.isNotNull())
    if name == "total_cases_per_million":
        return Report("total_cases_per_million", safe_ratio(kept, pop), kept.isNotNull())
    if name == "region_population":
        return Report("population", pop, pop.isNotNull())
    raise ValueError(f"unknown case report: {name}")


def averages_of(name: str) -> tuple[str, ...]:
    """The metrics that the case report averages."""
    if name == "avg_new_case_rates_summed":
        return ("new_cases_per_million",)
    return ("new_cases",) if name.startswith("avg_") else ()


def case_report(measures: DataFrame, name: str) -> DataFrame:
    """One case report of ``regional_measures`` -> (region, <column>)."""
    report = _case_report_definition(name)
    return measures.where(report.present).select("region", report.value.alias(report.column))


def gdp_change(measures: DataFrame, value: str = "current_prices_gdp") -> DataFrame:
    """Percent change of the case-weighted GDP sums, over the later year:
    (S_later - S_base) / S_later * 100 -> (region, delta_gdp).  A region
    lacking a contributing row in either year is absent."""
    change, present = _weighted_change(value)
    return measures.where(present).select("region", change.alias("delta_gdp"))


SCORECARD = ("avg_new_cases", "avg_new_case_rates_summed", "avg_new_cases_per_million",
             "total_cases", "total_case_rates_summed", "total_cases_per_million",
             "gdp_change", "gdp_per_capita_change")


def scorecard(measures: DataFrame) -> DataFrame:
    """The eight scorecard reports stacked as (report, region, value), from
    one pass over the panel measures."""
    entries = []
    for name in SCORECARD:
        if name == "gdp_change":
            value, present = _weighted_change("current_prices_gdp")
        elif name == "gdp_per_capita_change":
            value, present = _weighted_change("gdp_per_capita")
        else:
            report = _case_report_definition(name)
            value, present = report.value, report.present
        entries.append(F.struct(F.lit(name).alias("report"), present.alias("present"),
                                value.cast("double").alias("value")))
    return (measures.select("region", F.inline(F.array(*entries)))
            .where(F.col("present"))
            .select("report", "region", "value"))


def year_totals(economy_r: DataFrame, value: str, years: YearPair = YearPair()) -> DataFrame:
    """Per region, unweighted sums of ``value`` in the two years, each row once
    and repeats counted; regions lacking either year are dropped.
    -> (region, base, later)."""
    base = F.when(F.col("year") == F.lit(years.base), F.col(value))
    later = F.when(F.col("year") == F.lit(years.later), F.col(value))
    # Other years add nothing; filtering them lets typed tables skip them at the scan.
    return (economy_r.where(F.col("year").isin(years.base, years.later))
            .groupBy("region")
            .agg(F.sum(base).alias("base"), F.count(base).alias("base_n"),
                 F.sum(later).alias("later"), F.count(later).alias("later_n"))
            .where((F.col("base_n") > 0) & (F.col("later_n") > 0))
            .select("region", "base", "later"))


def period_change(economy_r: DataFrame, value: str = "current_prices_gdp",
                  years: YearPair = YearPair(), denominator: str = "base") -> DataFrame:
    """Unweighted percent change of a regional sum between two years.

    ``denominator='base'`` gives the usual (later - base) / base * 100;
    ``'later'`` divides by the later year.  -> (region, change_pct)."""
    totals = year_totals(economy_r, value, years)
    denom = F.col("base") if denominator == "base" else F.col("later")
    return totals.select("region", percent_change(F.col("base"), F.col("later"), denom)
                         .alias("change_pct"))


def pair_years(economy_r: DataFrame, value: str = "gdp_per_capita",
               years: YearPair = YearPair()) -> DataFrame:
    """Two years' regional sums side by side -> (region, gdp_<base>, gdp_<later>)."""
    return year_totals(economy_r, value, years).select(
        "region", F.col("base").alias(f"gdp_{years.base}"),
        F.col("later").alias(f"gdp_{years.later}"))


def with_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Append the region's population to every row; rows of regions without
    one are dropped.  ``population`` has one row per region."""
    return (df.join(population.select("region", "population"), "region")
            .select(*df.columns, "population"))


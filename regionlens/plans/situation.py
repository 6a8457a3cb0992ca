"""Situation reports: weeks, waves, income groups and how regions fared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.numeric import percent_change
from regionlens.functions.time import week_start
from regionlens.operators.rollups import regional_measures, scorecard
from regionlens.operators.series import daily_values

KEYS = ("region", "country")


def _country_weeks(cases_r: DataFrame) -> DataFrame:
    """New cases per country and week starting Monday, a day counted once."""
    return (daily_values(cases_r)
            .groupBy(*KEYS, week_start(F.col("date")).alias("week")).agg(F.sum("new_cases").alias("new_cases")))


def weekly_situation(cases_r: DataFrame, tag_trend: DataFrame, population: DataFrame) -> DataFrame:
    """Per region and week with reports: new cases, reporting countries, the
    change on the calendar week before, cases per million people, and the most
    used hashtag of ``tag_trend`` (region, week, hashtag, count), the first by
    code point on ties."""
    weeks = _country_weeks(cases_r).groupBy("region", "week").agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("countries"))
    # Each region has one row for a week, so a window is bounded by the calendar.
    by_week = Window.partitionBy("region").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("new_cases").over(by_week))
    weeks = weeks.withColumn("_before", before)
    top = tag_trend.groupBy("region", "week").agg(
        F.min(F.struct((-F.col("count")).alias("n"), "hashtag"))["hashtag"].alias("top_hashtag"))
    previous = F.when(F.col("_before") > 0, F.col("_before"))
    return (weeks.join(population.select("region", "population"), "region", "left")
            .join(top, ["region", "week"], "left")
            .select("region", "week", "new_cases", "countries",
                    percent_change(previous, F.col("new_cases"), previous).alias("change_pct"),
                    F.try_divide("new_cases", "population").alias("cases_per_million"), "top_hashtag"))


def case_waves(cases_r: DataFrame) -> DataFrame:
    """Every unbroken run of weeks in which a country's new cases rose on the
    calendar week before -> (region, country, first_week, last_week, weeks,
    new_cases, peak_cases)."""
    by_week = Window.partitionBy(*KEYS).orderBy("week")
    rises = ((F.lag("week").over(by_week) == F.date_sub("week", 7))
             & (F.col("new_cases") > F.lag("new_cases").over(by_week)))
    rising = _country_weeks(cases_r).withColumn("_rises", rises).where("_rises")
    # In a run of weeks, the week less its number stays the same.
    run = F.date_sub("week", (F.row_number().over(by_week) * 7).cast("int"))
    return (rising.withColumn("_run", run).groupBy(*KEYS, "_run")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                 F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("new_cases").alias("new_cases"),
                 F.max("new_cases").alias("peak_cases"))
            .drop("_run"))


def gdp_as_of(cases_r: DataFrame, economy_r: DataFrame, groups: int = 4) -> DataFrame:
    """Case rates by income group and year -> (year, income_group, countries,
    older_figures, gdp_from, gdp_to, median_rate).

    A country's rate is the sum of a year's daily new cases per million; its
    GDP per capita is the newest figure not after that year.  Each year's
    countries, poorest first, fall into ``groups`` of near-equal size."""
    rate = "new_cases_per_million"
    rates = (cases_r.where(F.col(rate).isNotNull())
             .groupBy("country", "date").agg(F.max(rate).alias(rate))
             .groupBy("country", F.year("date").alias("year")).agg(F.sum(rate).alias("rate")))
    figures = (economy_r.where(F.col("gdp_per_capita").isNotNull())
               .groupBy("country", F.col("year").alias("gdp_year")).agg(F.max("gdp_per_capita").alias("gdp")))
    # A country has a row for each year on either side, so the join stays small.
    known = (rates.join(figures, "country").where(F.col("gdp_year") <= F.col("year"))
             .groupBy("country", "year", "rate").agg(F.max(F.struct("gdp_year", "gdp")).alias("newest")))
    poorest = Window.partitionBy("year").orderBy("newest.gdp", "country")
    every = Window.partitionBy("year")
    group = F.floor((F.row_number().over(poorest) - 1) * groups / F.count(F.lit(1)).over(every)) + 1
    gdp = F.col("newest.gdp")
    return (known.withColumn("income_group", group.cast("int")).groupBy("year", "income_group")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.count(F.when(F.col("newest.gdp_year") < F.col("year"), 1)).alias("older_figures"),
                 F.min(gdp).alias("gdp_from"), F.max(gdp).alias("gdp_to"), F.median("rate").alias("median_rate")))


def regions_handling_best(cases_r: DataFrame, economy_r: DataFrame, first: dt.date = dt.date(2020, 1, 1),
                          last: dt.date = dt.date(2020, 10, 31)) -> DataFrame:
    """Regions ranked by infections per capita between two days and by change in
    GDP -> (region, infection_rate, delta_gdp, infection_rank, gdp_rank,
    place).  Both ranks count equally; a region lacking a value has no rank."""
    period = cases_r.where(F.col("date").between(F.lit(first), F.lit(last)))
    reports = scorecard(regional_measures(period, economy_r, averages=("new_cases",)))

    def value(report: str) -> Column:
        return F.max(F.when(F.col("report") == report, F.col("value")))

    regions = (reports.where(F.col("report").isin("avg_new_cases_per_million", "gdp_change")).groupBy("region")
               .agg(value("avg_new_cases_per_million").alias("infection_rate"), value("gdp_change").alias("delta_gdp"))
               .withColumn("_ranked", F.col("infection_rate").isNotNull() & F.col("delta_gdp").isNotNull()))
    # A row for each region.
    together = Window.partitionBy("_ranked")

    def rank(*order) -> Column:
        return F.when(F.col("_ranked"), F.rank().over(together.orderBy(*order)))

    return (regions.withColumns({"infection_rank": rank("infection_rate"), "gdp_rank": rank(F.desc("delta_gdp"))})
            .withColumn("place", rank(F.col("infection_rank") + F.col("gdp_rank"))).drop("_ranked"))


def case_forecast(cases_r: DataFrame, first: dt.date = dt.date(2020, 11, 20), days: int = 14,
                  history: int = 28) -> DataFrame:
    """Daily new cases of every country for ``days`` days from ``first``, from
    its reports before that day -> (region, country, date, predicted, baseline,
    actual).

    ``baseline`` is the mean of the last seven values.  A second model shares
    the same level out over the week as the last ``history`` days did, since many
    countries report little on some weekdays.  Both are first tried on the days
    just before ``first``: each country is forecast by the mix of the two that
    would have erred least there, and by the baseline where there is too little
    history to tell."""
    values = daily_values(cases_r)
    known = values.where(F.col("date") < F.lit(first))
    trial = first - dt.timedelta(days)
    shares = F.array(*[F.lit(n / 4) for n in range(5)])

    def models(known: DataFrame, start: dt.date) -> DataFrame:
        """Level and weekday model for each day from ``start``."""
        newest = Window.partitionBy(*KEYS).orderBy(F.desc("date"))
        level = (known.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= 7)
                 .groupBy(*KEYS).agg(F.avg("new_cases").alias("baseline")))
        recent = known.where(F.col("date") >= F.lit(start - dt.timedelta(history)))
        weekdays = recent.groupBy(*KEYS, F.dayofweek("date").alias("_day")).agg(
            F.avg("new_cases").alias("_own"), F.count(F.lit(1)).alias("_weeks"))
        # Seven weekdays for each country.
        week = Window.partitionBy(*KEYS)
        weekdays = weekdays.withColumn("_mean", F.avg("_own").over(week)).where(
            (F.col("_weeks") >= 2) & (F.col("_mean") > 0)).select(
            *KEYS, "_day", (F.col("_own") / F.col("_mean")).alias("_factor"))
        ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))).alias("date")
        return (level.select(*KEYS, "baseline", ahead).withColumn("_day", F.dayofweek("date"))
                .join(weekdays, [*KEYS, "_day"], "left")
                .withColumn("_weekly", F.col("baseline") * F.coalesce("_factor", F.lit(1.0))))

    def mixed(share: Column) -> Column:
        return F.col("baseline") + share * (F.col("_weekly") - F.col("baseline"))

    tried = (models(known.where(F.col("date") < F.lit(trial)), trial).join(known, [*KEYS, "date"])
             .select(*KEYS, F.posexplode(shares).alias("_i", "_share"), "baseline", "_weekly", "new_cases")
             .groupBy(*KEYS, "_share").agg(F.sum(F.abs(mixed(F.col("_share")) - F.col("new_cases"))).alias("_error"))
             .groupBy(*KEYS).agg(F.min(F.struct("_error", "_share"))["_share"].alias("_share")))
    return (models(known, first).join(tried, list(KEYS), "left")
            .join(values.withColumnRenamed("new_cases", "actual"), [*KEYS, "date"], "left")
            .select(*KEYS, "date", mixed(F.coalesce("_share", F.lit(0.0))).alias("predicted"), "baseline", "actual"))

"""Cleaning, typing and the joins that prepare cases, economy and the panel.

The region dimension is small (one row per dictionary entry) and is joined
without a hint: Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by AQE) and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.text import decimal_or_null, iso_date, metric_or_zero, whole_number
from regionlens.schemas import CASE_METRICS, NOT_FOUND, PANEL_COLUMNS


def typed_cases(raw: DataFrame) -> DataFrame:
    """Raw case text -> (country, date, four double metrics).

    Rows whose date is not an exact YYYY-MM-DD calendar day are dropped.  The
    literal 'NULL' in a metric counts as 0; other non-decimal text is NULL.
    Country names are kept exactly as written."""
    return (raw.select(
                F.col("country"),
                iso_date(F.col("date")).alias("date"),
                *[metric_or_zero(F.col(m)).alias(m) for m in CASE_METRICS])
            .where(F.col("date").isNotNull()))


def typed_economy(raw: DataFrame) -> DataFrame:
    """Raw GDP text -> (country, year, current_prices_gdp, gdp_per_capita).

    Rows whose year is not digits-only are dropped; 'NULL' and other
    non-decimal figures are missing, never 0."""
    return (raw.select(
                F.col("name").alias("country"),
                whole_number(F.col("year")).alias("year"),
                decimal_or_null(F.col("gdp_currentprices")).alias("current_prices_gdp"),
                decimal_or_null(F.col("gdp_percap_currentprices")).alias("gdp_per_capita"))
            .where(F.col("year").isNotNull()))


def region_dimension(region_dict: DataFrame) -> DataFrame:
    """Dictionary records (name, countries) -> distinct (region, country).

    Records with the same name together form one region; NULL or empty
    entries add nothing."""
    return (region_dict
            .select(F.col("name").alias("region"), F.explode("countries").alias("country"))
            .where(F.col("country").isNotNull() & (F.col("country") != ""))
            .distinct())


def multi_region_countries(dimension: DataFrame) -> DataFrame:
    """Validation finding: countries that the dictionary lists under more
    than one region -> (country, regions, region_count)."""
    return (dimension.groupBy("country")
            .agg(F.sort_array(F.collect_set("region")).alias("regions"),
                 F.count("region").alias("region_count"))
            .where(F.col("region_count") > 1))


def attach_region(facts: DataFrame, dimension: DataFrame, country: str = "country") -> DataFrame:
    """Inner join of fact rows to every dictionary region of their country
    (exact match); rows of unknown countries are dropped.  Region first."""
    dim = dimension.select("region", F.col("country").alias(country))
    return facts.join(dim, country).select("region", *facts.columns)


def lookup_region(facts: DataFrame, dimension: DataFrame, country: str = "country",
                  not_found: str = NOT_FOUND) -> DataFrame:
    """Left join: each row gets every region of its country, or ``not_found``
    when the country is unknown or NULL; every row is kept."""
    dim = dimension.select(F.col("region").alias("_region"), F.col("country").alias("_country"))
    joined = facts.join(dim, F.col(country) == F.col("_country"), "left")
    return (joined.withColumn("region", F.coalesce(F.col("_region"), F.lit(not_found)))
            .drop("_region", "_country"))


def economy_countries(economy_r: DataFrame) -> DataFrame:
    """Distinct (region, country) keys of the economy side of the panel."""
    return economy_r.select("region", "country").distinct()


def panel_cases(cases_r: DataFrame, economy_r: DataFrame) -> DataFrame:
    """Case rows of the countries that the panel keeps, without the panel's
    repeats: a semi-join on (region, country) to the economy's keys.

    Aggregates that ignore repeats (max, distinct, ...) give the same result
    over this as over the panel, at a seventh of the rows."""
    return cases_r.join(economy_countries(economy_r), ["region", "country"], "left_semi")


def case_economy_panel(cases_r: DataFrame, economy_r: DataFrame) -> DataFrame:
    """Each case row paired with every economy row of its (region, country),
    whatever the year.  Columns in panel order."""
    econ = economy_r.select("region", "country", "year", "current_prices_gdp", "gdp_per_capita")
    return cases_r.join(econ, ["region", "country"]).select(*PANEL_COLUMNS)


def distinct_observations(cases: DataFrame, value: str = "new_cases") -> DataFrame:
    """Distinct (region, country, date, value) rows; NULL is a value of its own."""
    return cases.select("region", "country", "date", value).distinct()


def region_countries(cases_r: DataFrame, economy_r: DataFrame) -> DataFrame:
    """Distinct (region, country) pairs present on both sides of the panel."""
    return (cases_r.select("region", "country").distinct()
            .join(economy_countries(economy_r), ["region", "country"]))


def list_regions(region_dict: DataFrame) -> DataFrame:
    """Distinct region names of the dictionary, including empty regions."""
    return region_dict.select(F.col("name").alias("region")).distinct()

"""Validation reports over the raw inputs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.text import MISSING_AS_ZERO, iso_date, metric_or_zero
from regionlens.schemas import CASE_METRICS

log = logging.getLogger(__name__)


def report_multi_region_countries(findings: DataFrame, path: str) -> int:
    """Write dictionary findings (countries under several regions) to
    ``path`` as Parquet, log how many there are, and return that number."""
    findings.write.mode("errorifexists").parquet(path)
    count = findings.sparkSession.read.parquet(path).count()
    if count:
        log.warning("%d countries are listed under more than one region; see %s", count, path)
    return count


def unknown_countries(raw_cases: DataFrame, raw_economy: DataFrame, posts: DataFrame,
                      dimension: DataFrame) -> DataFrame:
    """Country names no dictionary region lists, per source, with the number
    of input rows carrying each -> (source, country, rows).

    Each source is counted per name first (partial aggregation collapses
    repeated names before the shuffle), then anti-joined to the dictionary."""
    names = (
        raw_cases.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("daily_cases").alias("source"), "country", "rows")
        .unionByName(raw_economy.groupBy(F.col("name").alias("country"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("gdp_years").alias("source"), "country", "rows"))
        .unionByName(posts.where(F.col("place.country").isNotNull())
                     .groupBy(F.col("place.country").alias("country"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("posts").alias("source"), "country", "rows")))
    known = dimension.select("country").distinct()
    return names.join(known, "country", "left_anti").select("source", "country", "rows")


def rejected_cases(feed: DataFrame) -> DataFrame:
    """Raw case rows that typing drops for their date, unchanged."""
    return feed.where(iso_date(F.col("date")).isNull())


def case_feed_audit(feed: DataFrame) -> DataFrame:
    """What is wrong with the raw case rows of each country -> (country, rows,
    rejected_rows, placeholder_rows, repeated_rows, conflicting_days,
    negative_days, missing_days).

    The rows are read once.  Copies are counted together first, then a day's
    reports, then a country's days, so a hot country or row is small before
    it is gathered."""
    placeholder = F.lit(False)
    for metric in CASE_METRICS:
        placeholder = placeholder | F.coalesce(F.col(metric) == MISSING_AS_ZERO, F.lit(False))
    copies = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
              .select("country", iso_date(F.col("date")).alias("day"), "_n",
                      metric_or_zero(F.col("new_cases")).alias("value"), placeholder.alias("placeholder")))
    days = copies.groupBy("country", "day").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("different"),
        F.sum(F.when(F.col("placeholder"), F.col("_n")).otherwise(0)).alias("placeholders"),
        F.min("value").alias("least"), F.max("value").alias("most"))
    kept = F.col("day").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(kept, value)), F.lit(0))

    span = F.datediff(F.max("day"), F.min("day")) + 1 - F.count("day")
    return days.groupBy("country").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~kept, F.col("n"))), F.lit(0)).alias("rejected_rows"),
        total(F.col("placeholders")).alias("placeholder_rows"),
        total(F.col("n") - F.col("different")).alias("repeated_rows"),
        F.count(F.when(kept & (F.col("least") < F.col("most")), 1)).alias("conflicting_days"),
        F.count(F.when(kept & (F.col("least") < 0), 1)).alias("negative_days"),
        F.coalesce(span, F.lit(0)).cast("long").alias("missing_days"))

"""Ready-made jobs: one function per report, each taking a SparkSession and
the folder that holds the input tables (``TableSet`` names) or ``Inputs``
prepared from it, returning a DataFrame.  Jobs that export or stage data write under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.functions.tags import DEFAULT_TOPIC_TERMS
from regionlens.operators import approx, hashtags, prepare, rankings, rollups, series
from regionlens.plans import borders, discussion, hashtag_reports, peak_reports, situation, validation
from regionlens.settings import new_work_dir
from regionlens.sources import catalog, sinks
from regionlens.sources.builtin import builtin_dimension
from regionlens.sources.readers import TableSet

COUNTRY_SERIES_SQL = (
    "SELECT DISTINCT date, new_cases FROM panel WHERE country = :country "
    "ORDER BY date, new_cases")


class Inputs:
    """Prepared inputs of one data set, built lazily from ``TableSet``."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 cases: DataFrame | None = None, economy: DataFrame | None = None,
                 posts: DataFrame | None = None, formats: Mapping[str, str] | None = None):
        self.spark = spark
        self.tables = TableSet(spark, tables_dir, formats=formats)
        self._typed_cases = cases
        self._typed_economy = economy
        self._flat_posts = posts

    @classmethod
    def from_typed(cls, spark: SparkSession, tables_dir: str, cases_path: str,
                   economy_path: str, formats: Mapping[str, str] | None = None) -> "Inputs":
        """Inputs whose cases and economy come from typed tables written once
        by ``ingest_daily_cases`` and ``ingest_gdp_years``, so reports scan
        compact typed columns instead of parsing raw text every time."""
        return cls(spark, tables_dir, cases=spark.read.parquet(cases_path),
                   economy=spark.read.parquet(economy_path), formats=formats)

    def saved(self, posts: Column | bool = True) -> "Inputs":
        """These inputs prepared once and written under the checkpoint folder,
        for several reports to share: the region dictionary, cases with their
        regions, typed economy rows, and the typed posts that ``posts`` marks."""
        shared = Inputs(self.spark, self.tables.folder, self.cases,
                        sinks.saved(self.spark, self.economy, "typed-economy"),
                        sinks.saved(self.spark, self.flat_posts.where(F.lit(posts)), "flat-posts"),
                        self.tables.formats)
        shared.dimension = sinks.saved(self.spark, self.dimension, "region-dimension")
        shared.cases_r = sinks.saved(self.spark, shared.cases_r, "cases-with-region")
        return shared

    @cached_property
    def dimension(self) -> DataFrame:
        return prepare.region_dimension(self.tables.region_dict())

    @cached_property
    def cases(self) -> DataFrame:
        if self._typed_cases is not None:
            return self._typed_cases
        return prepare.typed_cases(self.tables.raw_cases())

    @cached_property
    def economy(self) -> DataFrame:
        if self._typed_economy is not None:
            return self._typed_economy
        return prepare.typed_economy(self.tables.raw_economy())

    @cached_property
    def cases_r(self) -> DataFrame:
        return prepare.attach_region(self.cases, self.dimension)

    @cached_property
    def economy_r(self) -> DataFrame:
        return prepare.attach_region(self.economy, self.dimension)

    @cached_property
    def panel_cases_r(self) -> DataFrame:
        return prepare.panel_cases(self.cases_r, self.economy_r)

    @cached_property
    def panel(self) -> DataFrame:
        return prepare.case_economy_panel(self.cases_r, self.economy_r)

    @cached_property
    def flat_posts(self) -> DataFrame:
        if self._flat_posts is not None:
            return self._flat_posts
        return hashtags.flatten_posts(self.tables.posts())

    @cached_property
    def post_regions(self) -> DataFrame:
        return hashtags.post_regions(self.flat_posts, self.dimension)

    def panel_measures(self, averages: Sequence[str] = ()) -> DataFrame:
        return rollups.regional_measures(self.cases_r, self.economy_r, averages=averages)

    def case_measures(self, averages: Sequence[str] = ()) -> DataFrame:
        return rollups.regional_measures(self.cases_r, averages=averages)

    def region_population(self) -> DataFrame:
        return rollups.case_report(self.panel_measures(), "region_population")


def _inputs(spark: SparkSession, tables: str | Inputs) -> Inputs:
    return tables if isinstance(tables, Inputs) else Inputs(spark, tables)


# Ingest and preparation

def ingest_daily_cases(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Type the raw case reports and write them as a Parquet table; returns
    the table as written."""
    out = new_work_dir(spark, "daily_cases")
    sinks.write_table(_inputs(spark, tables).cases, out)
    return spark.read.parquet(out)


def ingest_gdp_years(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Type the raw GDP rows and write them as a Parquet table; returns the
    table as written."""
    out = new_work_dir(spark, "gdp_years")
    sinks.write_table(_inputs(spark, tables).economy, out)
    return spark.read.parquet(out)


def region_dimension(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """One row per distinct (region, country) of the dictionary.  Countries
    listed under more than one region are written as a finding under the
    checkpoint folder and logged."""
    dimension = _inputs(spark, tables).dimension
    validation.report_multi_region_countries(
        prepare.multi_region_countries(dimension), new_work_dir(spark, "dictionary-findings"))
    return dimension


def multi_region_countries(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Dictionary check: countries listed under more than one region."""
    return prepare.multi_region_countries(_inputs(spark, tables).dimension)


def builtin_region_dim(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """The built-in dictionary as (region, country), with how many located
    posts of the data set name each country."""
    inputs = _inputs(spark, tables)
    located = (inputs.flat_posts.where(F.col("located")).groupBy("country")
               .agg(F.count(F.lit(1)).alias("posts")))
    return (builtin_dimension(spark).join(located, "country", "left")
            .select("region", "country", F.coalesce(F.col("posts"), F.lit(0)).alias("posts")))


def cases_with_region(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Valid case reports with their dictionary region, newest date first.
    The other keys let the sort split a day with very many rows."""
    return _inputs(spark, tables).cases_r.orderBy(F.col("date").desc_nulls_first(), "region", "country")


def economy_with_region(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Typed GDP rows with their dictionary region."""
    return _inputs(spark, tables).economy_r


def case_economy_panel(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """The panel, ordered by region then GDP per capita; the prepared cases,
    economy and panel are registered as the views cases, economy and panel."""
    inputs = _inputs(spark, tables)
    catalog.register_views({"cases": inputs.cases_r, "economy": inputs.economy_r,
                            "panel": inputs.panel})
    return inputs.panel.orderBy("region", "gdp_per_capita", "country", "date", "new_cases")


def stage_panel_table(spark: SparkSession, tables: str | Inputs, name: str | None = None) -> DataFrame:
    """Stage the panel as a table partitioned by region and bucketed by
    country, read it back, and drop it; returns the rows read back, saved as
    Parquet under the checkpoint folder before the drop.  Without ``name`` each run stages
    under a table name of its own; a given name replaces that table."""
    copy = new_work_dir(spark, "staged-panel")
    name = name or f"panel_stage_{uuid.uuid4().hex}"
    with catalog.staged_table(_inputs(spark, tables).panel, name, "region", "country",
                              by_bucket=False) as table:
        table.write.parquet(copy)
        return spark.read.schema(table.schema).parquet(copy)


def country_series(spark: SparkSession, tables: str | Inputs, country: str = "Port d'Ambre") -> DataFrame:
    """One country's distinct daily new-case values from the panel view,
    through SQL with the name as a bound parameter."""
    inputs = _inputs(spark, tables)
    catalog.register_views({"panel": inputs.panel})
    return catalog.sql(spark, COUNTRY_SERIES_SQL, country=country)


def distinct_observations(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Distinct daily (region, country, date, new_cases) observations of the panel."""
    return prepare.distinct_observations(_inputs(spark, tables).panel_cases_r)


def list_regions(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Distinct region names of the dictionary, ascending."""
    return prepare.list_regions(_inputs(spark, tables).tables.region_dict()).orderBy("region")


def region_countries(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """(region, country) pairs present on both sides of the panel."""
    inputs = _inputs(spark, tables)
    return prepare.region_countries(inputs.cases_r, inputs.economy_r)


def unknown_countries(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """Country names in cases, economy and posts that the dictionary lacks, with row counts."""
    inputs = _inputs(spark, tables)
    t = inputs.tables
    return validation.unknown_countries(t.raw_cases(), t.raw_economy(), t.posts(), inputs.dimension)


def case_feed_audit(spark, tables, quarantine_dir=None):
    """Per country, what is wrong with its raw case reports.  Rows that typing
    rejects are written unchanged, with all columns, to ``quarantine_dir``."""
    feed = _inputs(spark, tables).tables.case_feed()
    sinks.write_table(validation.rejected_cases(feed), quarantine_dir or new_work_dir(spark, "rejected-cases"))
    return validation.case_feed_audit(feed)


# Scorecard and roll-ups

def regional_scorecard(spark: SparkSession, tables: str | Inputs) -> DataFrame:
    """All eight scorecard reports as (report, region, value), one pass."""
    return rollups.scorecard(_inputs(spark, tables).panel_measures(rollups.AVERAGED))


def _panel_report(spark: SparkSession, tables: str | Inputs, name: str) -> DataFrame:
    report = rollups.case_report(_inputs(spark, tables).panel_measures(rollups.averages_of(name)), name)
    return rankings.order_ranking(report, report.columns[1], descending=False)


def _case_report(spark: SparkSession, tables: str | Inputs, name: str) -> DataFrame:
    report = rollups.case_report(_inputs(spark, tables).case_measures(rollups.averages_of(name)), name)
    return rankings.order_ranking(report, report.columns[1], descending=False)


def avg_new_cases(spark, tables):
    """Per region, the sum of its countries' mean daily new cases."""
    return _panel_report(spark, tables, "avg_new_cases")


def avg_new_case_rates_summed(spark, tables):
    """Per region, the sum of its countries' mean daily new cases per million."""
    return _panel_report(spark, tables, "avg_new_case_rates_summed")


def avg_new_cases_per_million(spark, tables):
    """Per region, summed mean daily new cases over the region's population."""
    return _panel_report(spark, tables, "avg_new_cases_per_million")


def total_cases(spark, tables):
    """Per region, the sum of its countries' highest running totals."""
    return _panel_report(spark, tables, "total_cases")


def total_case_rates_summed(spark, tables):
    """Per region, the sum of its countries' highest totals per million."""
    return _panel_report(spark, tables, "total_case_rates_summed")


def total_cases_per_million(spark, tables):
    """Per region, summed highest rounded totals over the region's population."""
    return _panel_report(spark, tables, "total_cases_per_million")


def region_population(spark, tables):
    """Per region, the population in millions inferred from its countries' totals."""
    return _inputs(spark, tables).region_population()


def panel_with_population(spark, tables):
    """Every panel row with its region's inferred population."""
    inputs = _inputs(spark, tables)
    return rollups.with_population(inputs.panel, inputs.region_population())


def gdp_change(spark, tables):
    """Per region, case-weighted percent change of GDP from 2019 to 2020."""
    report = rollups.gdp_change(_inputs(spark, tables).panel_measures(), "current_prices_gdp")
    return rankings.order_ranking(report, "delta_gdp")


def gdp_per_capita_change(spark, tables):
    """Per region, case-weighted percent change of summed GDP per capita."""
    report = rollups.gdp_change(_inputs(spark, tables).panel_measures(), "gdp_per_capita")
    return rankings.order_ranking(report, "delta_gdp")


def rollup_avg(spark, tables):
    """avg_new_cases over every reporting dictionary country."""
    return _case_report(spark, tables, "avg_new_cases")


def rollup_max(spark, tables):
    """total_cases over every reporting dictionary country."""
    return _case_report(spark, tables, "total_cases")


def rollup_avg_per_million(spark, tables):
    """rollup_avg over the population of every reporting dictionary country."""
    return _case_report(spark, tables, "avg_new_cases_per_million")


def rollup_max_per_million(spark, tables):
    """Summed highest rounded totals over every reporting country's population."""
    return _case_report(spark, tables, "total_cases_per_million")


def period_change(spark, tables):
    """Per region, unweighted percent change of GDP from 2019 to 2020 over 2019."""
    return rollups.period_change(_inputs(spark, tables).economy_r)


def pair_years(spark, tables):
    """Per region, summed GDP per capita of 2019 and 2020 side by side."""
    return rollups.pair_years(_inputs(spark, tables).economy_r)


# Rankings over every case row

def _ranking(spark, tables, metric, op):
    ranked = rankings.rank_by_metric(_inputs(spark, tables).cases_r, metric, op)
    return rankings.order_ranking(ranked, metric)


def rank_avg(spark, tables):
    """Regions by mean daily new cases per million over all rows, highest first."""
    return _ranking(spark, tables, "new_cases_per_million", "avg")


def rank_latest(spark, tables):
    """Every row on the latest date with its region and running total, highest first."""
    return _ranking(spark, tables, "total_cases", "latest")


def rank_max(spark, tables):
    """Regions by the largest total cases per million, highest first."""
    return _ranking(spark, tables, "total_cases_per_million", "max")


def rank_sum(spark, tables):
    """Regions by the sum of all daily new cases, highest first."""
    return _ranking(spark, tables, "new_cases", "sum")


# Daily series

def daily_normalized(spark, tables):
    """Per region and day, new cases over the region's population, two decimals."""
    inputs = _inputs(spark, tables)
    return series.daily_normalized(inputs.cases_r, inputs.region_population())


def daily_scaled(spark, tables):
    """Per region and day, new cases in thousands, two decimals."""
    return series.daily_scaled(_inputs(spark, tables).cases_r)


def region_series(spark, tables):
    """Daily new cases per region before the cutoff, with the day index."""
    return series.region_series(_inputs(spark, tables).cases_r)


def region_series_per_million(spark, tables):
    """region_series over the region's population."""
    inputs = _inputs(spark, tables)
    return series.series_per_million(series.region_series(inputs.cases_r),
                                     inputs.region_population())


# Peaks and correlations

def first_major_peak(spark, tables):
    """Each country's first major peak of daily new cases."""
    return peak_reports.country_major_peaks(_inputs(spark, tables).cases_r)


def first_local_peak(spark, tables):
    """Each country's first strict local peak of daily new cases, 50 above its neighbours."""
    return peak_reports.country_local_peaks(_inputs(spark, tables).cases_r)


def days_to_first_peak(spark, tables):
    """Per region, the mean day of its countries' first major peaks."""
    return peak_reports.days_to_first_peak(_inputs(spark, tables).panel_cases_r)


def gdp_peak_correlation(spark, tables):
    """Per region, correlation of 2020 GDP per capita with first-peak height."""
    inputs = _inputs(spark, tables)
    return peak_reports.gdp_peak_correlation(inputs.panel_cases_r, inputs.economy_r)


def country_mean_gdp(spark, tables):
    """Per country, mean 2020 GDP per capita over its distinct daily panel rows."""
    inputs = _inputs(spark, tables)
    return peak_reports.country_mean_gdp(inputs.panel_cases_r, inputs.economy_r)


def grouped_correlation(spark, tables):
    """Per region, correlation of 2020 GDP per capita with the highest rate."""
    inputs = _inputs(spark, tables)
    return peak_reports.gdp_rate_correlation(inputs.panel_cases_r, inputs.economy_r)


def share_rising(spark, tables):
    """Share of countries whose last week of new cases averages above the week before."""
    return peak_reports.share_rising(_inputs(spark, tables).cases_r)


def approx_new_cases_quantiles(spark, tables):
    """Per region, approximate median and 90th percentile of daily new cases."""
    return approx.approx_quantiles(_inputs(spark, tables).cases_r, ["region"], "new_cases",
                                   (0.5, 0.9), ("median_new_cases", "p90_new_cases"))


# Posts and hashtags

def ingest_posts(spark, tables):
    """Posts flattened to id, time, country, lower-cased tags and located."""
    return _inputs(spark, tables).flat_posts


def post_regions(spark, tables):
    """Located posts with their region, or Country Not Found."""
    return _inputs(spark, tables).post_regions


def tag_counts(spark, tables):
    """Occurrences of every hashtag across all posts."""
    return hashtags.tag_counts(_inputs(spark, tables).flat_posts)


def tag_counts_by_region(spark, tables):
    """Occurrences of every hashtag per region of located posts."""
    return hashtags.tag_counts(_inputs(spark, tables).post_regions, ["region"])


def multi_tag_posts(spark, tables):
    """Posts with two or more tags, repeats counted."""
    return hashtags.multi_tag_posts(_inputs(spark, tables).flat_posts)


def posts_with_topic(spark, tables):
    """Posts carrying a topic tag, with how many."""
    return hashtags.posts_with_topic(_inputs(spark, tables).flat_posts)


def hashtags_by_region(spark, tables, region=None, out_dir=None):
    """Top 100 (region, hashtag) counts, exported as one header-less CSV."""
    top = hashtag_reports.hashtags_by_region(_inputs(spark, tables).post_regions, region)
    return hashtag_reports.export_top(top, out_dir or new_work_dir(spark, "hashtags-by-region"))


def hashtags_each_region(spark, tables, out_dir=None):
    """Overall and per-region top 100 hashtag counts, exported per region."""
    inputs = _inputs(spark, tables)
    regions = prepare.list_regions(inputs.tables.region_dict())
    ranked = hashtag_reports.hashtags_each_region(inputs.post_regions, regions)
    return hashtag_reports.export_each_region(
        ranked, out_dir or new_work_dir(spark, "hashtags-each-region"))


def hashtags_by_builtin_region(spark, tables):
    """Top 100 (region, hashtag) counts of located posts placed with the
    built-in dictionary instead of the data set's dictionary file."""
    located = hashtags.post_regions(_inputs(spark, tables).flat_posts, builtin_dimension(spark))
    return hashtag_reports.hashtags_by_region(located)


def cooccurring_hashtags(spark, tables, out_dir=None, terms=DEFAULT_TOPIC_TERMS):
    """Top 100 non-topic tags of posts with a tag that contains one of
    ``terms``, exported as one header-less CSV."""
    top = hashtag_reports.cooccurring_hashtags(_inputs(spark, tables).flat_posts, terms)
    return hashtag_reports.export_top(top, out_dir or new_work_dir(spark, "cooccurring-hashtags"))


def related_hashtags(spark, tables):
    """For every two hashtags of a post, the posts that share them and how
    strongly they overlap."""
    return hashtags.related_tags(_inputs(spark, tables).flat_posts)


def hashtag_spread(spark, tables):
    """When each hashtag reached each region, and in which order."""
    return hashtags.tag_spread(_inputs(spark, tables).post_regions)


def daily_topic_posts(spark, tables):
    """Per day, distinct posts, distinct topic posts and their share."""
    return discussion.daily_topic_posts(_inputs(spark, tables).flat_posts)


def topic_share_by_region(spark, tables):
    """Per region, distinct located posts, topic posts and their share."""
    return discussion.topic_share_by_region(_inputs(spark, tables).post_regions)


def weekly_tag_trend_by_region(spark, tables):
    """Hashtag occurrences per region and ISO week."""
    return discussion.weekly_tag_trend(_inputs(spark, tables).post_regions)


def discussion_trend(spark, tables):
    """Slope of daily topic-post counts and whether it rises or falls."""
    return discussion.discussion_trend(_inputs(spark, tables).flat_posts)


def peak_discussion_days(spark, tables):
    """The ten days with the most topic posts."""
    return discussion.peak_discussion_days(_inputs(spark, tables).flat_posts)


def cohort_discussion_correlation(spark, tables):
    """Correlation of weekly cases aged 5-30 with weekly topic posts."""
    inputs = _inputs(spark, tables)
    return discussion.cohort_discussion_correlation(inputs.tables.age_cases(), inputs.flat_posts)


def case_discussion_daily(spark, tables):
    """Per region and day, new cases beside located topic posts."""
    inputs = _inputs(spark, tables)
    return discussion.case_discussion_daily(inputs.cases_r, inputs.post_regions)


def discussion_lag_by_region(spark, tables):
    """Per region, correlation of daily new cases with topic posts up to 28
    days later."""
    return discussion.discussion_lag(case_discussion_daily(spark, tables))


def approx_distinct_tags_by_region(spark, tables):
    """Per region, an estimate of distinct hashtags within a few percent."""
    occurrences = hashtags.tag_occurrences(_inputs(spark, tables).post_regions, ["region"])
    return approx.approx_distinct(occurrences, ["region"], "hashtag", "distinct_tags")


def approx_top_hashtags(spark, tables):
    """Hashtags above 0.1% of all occurrences, with counts."""
    occurrences = hashtags.tag_occurrences(_inputs(spark, tables).flat_posts)
    return approx.heavy_hitters(occurrences, "hashtag")


# Borders

def border_rate_gaps(spark, tables):
    """The five bordering pairs with the largest gap in latest cases per million."""
    inputs = _inputs(spark, tables)
    return borders.border_rate_gaps(inputs.cases_r, inputs.tables.borders())


def landlocked_rate_gaps(spark, tables):
    """The five landlocked countries with the largest gap to a neighbour."""
    inputs = _inputs(spark, tables)
    return borders.landlocked_rate_gaps(inputs.cases_r, inputs.tables.borders(),
                                        inputs.tables.landlocked())


def border_steps_from_first_case(spark, tables):
    """Fewest borders between each country and the countries hit first."""
    inputs = _inputs(spark, tables)
    return borders.border_steps(spark, inputs.cases_r, inputs.tables.borders())


# Situation

def weekly_situation_report(spark, tables):
    """Per region and week: new cases, their change, rate and countries, and
    the most used hashtag."""
    inputs = _inputs(spark, tables)
    population = rollups.case_report(inputs.case_measures(), "region_population")
    return situation.weekly_situation(
        inputs.cases_r, discussion.weekly_tag_trend(inputs.post_regions), population)


def case_waves(spark, tables):
    """Every unbroken run of weeks in which a country's new cases rose."""
    return situation.case_waves(_inputs(spark, tables).cases_r)


def gdp_as_of_report(spark, tables):
    """Yearly case rates by income group, by the newest GDP figure known."""
    inputs = _inputs(spark, tables)
    return situation.gdp_as_of(inputs.cases_r, inputs.economy_r)


def case_forecast(spark, tables):
    """Each country's daily new cases for the two weeks from the charts' cutoff
    date, forecast from the reports before it, beside what was reported."""
    return situation.case_forecast(_inputs(spark, tables).cases_r)


def regions_handling_best(spark, tables):
    """Regions ranked by infection rate and GDP change, January to October 2020."""
    inputs = _inputs(spark, tables)
    return situation.regions_handling_best(inputs.cases_r, inputs.economy_r)


def reports_together(spark, tables, region=None, terms=DEFAULT_TOPIC_TERMS):
    """The scorecard, peak and hashtag reports as (report, region, hashtag,
    value), from inputs that are typed once.  ``region`` limits
    ``hashtags_by_region``, ``terms`` are the topics of ``cooccurring_hashtags``."""
    # Posts without tags add nothing to the hashtag reports.
    inputs = _inputs(spark, tables).saved(posts=F.size("tags") > 0)

    def report(df: DataFrame, name: str, value: str) -> DataFrame:
        def own(column: str):
            return F.col(column) if column in df.columns else F.lit(None).cast("string").alias(column)

        label = F.col("report") if "report" in df.columns else F.lit(name).alias("report")
        return df.select(label, own("region"), own("hashtag"), F.col(value).cast("double").alias("value"))

    top = hashtag_reports.hashtags_by_region(inputs.post_regions, region)
    beside = hashtag_reports.cooccurring_hashtags(inputs.flat_posts, terms)
    return (report(regional_scorecard(spark, inputs), "regional_scorecard", "value")
            .unionByName(report(gdp_peak_correlation(spark, inputs), "gdp_peak_correlation", "correlation"))
            .unionByName(report(days_to_first_peak(spark, inputs), "days_to_first_peak", "avg_days"))
            .unionByName(report(top, "hashtags_by_region", "count"))
            .unionByName(report(beside, "cooccurring_hashtags", "count")))


# Streams

FILES_PER_BATCH = 1000


def live_region_totals(spark, tables, max_files_per_trigger=FILES_PER_BATCH):
    """Consume the case reports as a stream to the end; returns the region
    totals it leaves behind.  A batch takes up to ``max_files_per_trigger``
    files, so a failure repeats no more than those."""
    from regionlens.streaming.live_totals import read_region_totals, start_live_region_totals
    inputs = _inputs(spark, tables)
    work = new_work_dir(spark, "live-region-totals")
    source, file_glob = inputs.tables.stream_source("daily_cases")
    query = start_live_region_totals(spark, source, inputs.dimension,
                                     f"{work}/totals", f"{work}/checkpoint", file_glob=file_glob,
                                     max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_region_totals(spark, f"{work}/totals")


def live_hashtag_counts(spark, tables, max_files_per_trigger=FILES_PER_BATCH):
    """Consume the posts as a stream to the end, up to ``max_files_per_trigger``
    files in a batch; returns the counts table."""
    from regionlens.streaming.live_hashtags import read_hashtag_counts, start_live_hashtag_counts
    inputs = _inputs(spark, tables)
    work = new_work_dir(spark, "live-hashtag-counts")
    source, file_glob = inputs.tables.stream_source("posts")
    query = start_live_hashtag_counts(spark, source, inputs.dimension,
                                      f"{work}/counts", f"{work}/checkpoint", file_glob=file_glob,
                                      max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_hashtag_counts(spark, f"{work}/counts")


def live_post_archive(spark, tables, max_files_per_trigger=FILES_PER_BATCH, out_dir=None):
    """Consume the posts as a stream to the end; returns the archive, which
    holds every post once and is partitioned by day under ``out_dir``."""
    from regionlens.streaming.post_archive import read_post_archive, start_live_post_archive
    work = new_work_dir(spark, "live-post-archive")
    out = out_dir or f"{work}/posts"
    source, file_glob = _inputs(spark, tables).tables.stream_source("posts")
    start_live_post_archive(spark, source, out, f"{work}/checkpoint", file_glob=file_glob,
                            max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_post_archive(spark, out)


def live_country_trends(spark, tables, max_files_per_trigger=FILES_PER_BATCH):
    """Consume the case reports as a stream to the end; returns each country's
    last seven days against the seven before."""
    from regionlens.streaming.live_trends import read_country_trends, start_live_country_trends
    inputs = _inputs(spark, tables)
    work = new_work_dir(spark, "live-country-trends")
    source, file_glob = inputs.tables.stream_source("daily_cases")
    start_live_country_trends(spark, source, inputs.dimension, f"{work}/days", f"{work}/checkpoint",
                              file_glob=file_glob, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_country_trends(spark, f"{work}/days")

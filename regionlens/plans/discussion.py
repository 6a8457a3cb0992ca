"""Topic discussion over time and by region, and its relation to cases.

A post delivered twice carries the same id, so every count of posts is a count
of distinct ids, done as a two-level aggregation: (key, id) first, which
collapses copies in the map-side partial aggregate, then per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.numeric import pearson
from regionlens.functions.tags import DEFAULT_TOPIC_TERMS, has_topic
from regionlens.functions.time import day_index, utc_date, week_start
from regionlens.operators.stats import slope
from regionlens.operators.topk import top_n


def _post_flags(posts: DataFrame, keys: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """One row per (keys..., id) with whether the post carries a topic tag."""
    return (posts.select(*keys, "id", has_topic(F.col("tags"), terms).alias("topic"))
            .groupBy(*keys, "id").agg(F.max("topic").alias("topic")))


def _with_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("day", utc_date(F.col("created_at")))


def topic_posts_by(posts: DataFrame, keys: Sequence[str],
                   terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Per key: distinct posts, distinct topic posts and their share
    -> (keys..., posts, topic_posts, share_pct)."""
    flags = _post_flags(posts, keys, terms)
    return (flags.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("topic"), 1)).alias("topic_posts"))
            .withColumn("share_pct",
                        F.try_divide(F.col("topic_posts") * F.lit(100.0), F.col("posts"))))


def daily_topic_posts(flat_posts: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Per UTC day -> (day, posts, topic_posts, share_pct)."""
    return topic_posts_by(_with_day(flat_posts), ["day"], terms)


def topic_share_by_region(post_regions_df: DataFrame,
                          terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Per region -> (region, posts, topic_posts, share_pct)."""
    return topic_posts_by(post_regions_df, ["region"], terms)


def daily_topic_counts(flat_posts: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Distinct topic posts per UTC day, days with at least one -> (day, topic_posts)."""
    topic = _with_day(flat_posts).where(has_topic(F.col("tags"), terms))
    return topic.select("day", "id").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("topic_posts"))


def weekly_tag_trend(post_regions_df: DataFrame) -> DataFrame:
    """Tag occurrences per (region, ISO week starting Monday, hashtag)."""
    return (post_regions_df
            .select("region", week_start(utc_date(F.col("created_at"))).alias("week"),
                    F.explode("tags").alias("hashtag"))
            .groupBy("region", "week", "hashtag").count())


def discussion_trend(flat_posts: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Least-squares slope of daily topic-post counts over the day index
    -> one row (slope, trend, days); trend is rising, falling or flat."""
    daily = daily_topic_counts(flat_posts, terms).select(
        day_index(F.col("day")).cast("double").alias("x"),
        F.col("topic_posts").cast("double").alias("y"))
    trend = (F.when(F.col("slope") > 0, "rising").when(F.col("slope") < 0, "falling")
             .otherwise("flat"))
    return slope(daily, "x", "y").select("slope", trend.alias("trend"), F.col("n").alias("days"))


def peak_discussion_days(flat_posts: DataFrame, n: int = 10,
                         terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """The ``n`` days with the most topic posts, earlier days first on ties."""
    return top_n(daily_topic_counts(flat_posts, terms),
                 (F.col("topic_posts").desc(), F.col("day").asc()), n)


def cohort_discussion_correlation(age_cases: DataFrame, flat_posts: DataFrame,
                                  low: int = 5, high: int = 30,
                                  terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Pearson r between weekly new cases of ages ``low``..``high`` and weekly
    distinct topic posts, over weeks having both -> one row (correlation, weeks).
    It measures association only."""
    cohort = (age_cases.where(F.col("age").between(low, high))
              .groupBy(F.col("date").alias("week"))
              .agg(F.sum("new_cases").alias("cohort"))
              .where(F.col("cohort").isNotNull()))
    topic = (flat_posts.where(has_topic(F.col("tags"), terms))
             .select(week_start(utc_date(F.col("created_at"))).alias("week"), "id")
             .distinct().groupBy("week").agg(F.count(F.lit(1)).alias("topic")))
    joined = cohort.join(topic, "week")
    # A global aggregate: exactly one row, also when no week qualifies.
    return joined.agg(pearson(F.col("topic").cast("double"), F.col("cohort")).alias("correlation"),
                      F.count(F.lit(1)).alias("weeks"))


def case_discussion_daily(cases_r: DataFrame, post_regions_df: DataFrame,
                          terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Per (region, date) on either side: summed new cases (NULL without case
    rows) and distinct located topic posts (0 without posts)."""
    cases = cases_r.groupBy("region", "date").agg(F.sum("new_cases").alias("new_cases"))
    posts = (_post_flags(_with_day(post_regions_df), ["region", "day"], terms)
             .groupBy("region", F.col("day").alias("date"))
             .agg(F.count(F.when(F.col("topic"), 1)).alias("topic_posts")))
    return (cases.join(posts, ["region", "date"], "full")
            .select("region", "date", "new_cases",
                    F.coalesce(F.col("topic_posts"), F.lit(0)).alias("topic_posts")))


def discussion_lag(case_discussion: DataFrame, max_lag: int = 28) -> DataFrame:
    """Per region and lag of 0 to ``max_lag`` calendar days, Pearson r of new
    cases on a day and topic posts that many days later -> (region, lag, days,
    correlation); ``days`` counts the pairs.  Days without new cases take no
    part.  It measures association only.

    Every day meets its ``max_lag`` + 1 later days in a single join."""
    days = case_discussion.where(F.col("new_cases").isNotNull())
    asked = days.select("region", "date", "new_cases", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    later = days.select("region", F.col("date").alias("_later"), F.col("topic_posts").cast("double").alias("_posts"))
    pairs = (asked.withColumn("_later", F.date_add("date", F.col("lag")))
             .join(later, ["region", "_later"], "left"))
    return (pairs.groupBy("region", "lag")
            .agg(F.count("_posts").alias("days"), pearson(F.col("_posts"), F.col("new_cases")).alias("correlation")))

"""Hashtag reports and their CSV exports.

Each export computes its counts once: the bounded top-N result is
checkpointed to the shared checkpoint folder (which also cuts its lineage),
then written and returned from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.tags import DEFAULT_TOPIC_TERMS
from regionlens.operators.hashtags import cooccurring_tags, tag_counts
from regionlens.operators.topk import top_n, top_n_per_group
from regionlens.settings import ensure_checkpoint_dir
from regionlens.sources.sinks import write_csv_by_region, write_single_csv



def ranking() -> tuple:
    """Count descending, then region and hashtag ascending by code point."""
    return (F.col("count").desc(), F.col("region").asc(), F.col("hashtag").asc())

ALL_SCOPE = "all"


def hashtags_by_region(post_regions_df: DataFrame, region: str | None = None,
                       n: int = 100) -> DataFrame:
    """The ``n`` largest (region, hashtag) occurrence counts, for all regions
    (``region=None``) or one region -> (region, hashtag, count)."""
    counts = tag_counts(post_regions_df, ["region"])
    if region is not None:
        counts = counts.where(F.col("region") == F.lit(region))
    return top_n(counts, ranking(), n)


def hashtags_each_region(post_regions_df: DataFrame, regions: DataFrame,
                         n: int = 100) -> DataFrame:
    """The overall top ``n`` (scope 'all') plus the top ``n`` of each region
    listed in ``regions`` (scope = region name) -> (scope, region, hashtag, count).

    Both rankings read one shared count.  The per-group limit keeps at most
    ``n`` rows per region before its shuffle, and the listed regions are
    applied after the union, so the count is not split into two plans."""
    counts = tag_counts(post_regions_df, ["region"])
    overall = top_n(counts, ranking(), n).select(F.lit(ALL_SCOPE).alias("scope"), "*")
    within_region = (F.col("count").desc(), F.col("hashtag").asc())
    each = (top_n_per_group(counts, ["region"], within_region, n)
            .select(F.col("region").alias("scope"), "region", "hashtag", "count"))
    listed = regions.select(F.col("region").alias("scope"), F.lit(True).alias("_listed")).distinct()
    return (overall.unionByName(each).join(listed, "scope", "left")
            .where((F.col("scope") == ALL_SCOPE) | F.col("_listed").isNotNull())
            .select("scope", "region", "hashtag", "count"))


def cooccurring_hashtags(flat_posts: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS,
                         n: int = 100) -> DataFrame:
    """Top ``n`` non-topic tags of posts with a topic tag -> (hashtag, count)."""
    return top_n(cooccurring_tags(flat_posts, terms),
                 (F.col("count").desc(), F.col("hashtag").asc()), n)


def export_top(top: DataFrame, path: str) -> DataFrame:
    """Materialize a bounded, ordered top-N result once and write it as one
    header-less CSV under ``path`` (which must not exist); returns the
    materialized rows."""
    ensure_checkpoint_dir(top.sparkSession)
    saved = top.checkpoint(eager=True)
    write_single_csv(saved, path)
    return saved


def export_each_region(ranked: DataFrame, path: str) -> DataFrame:
    """Write the 'all' scope of ``hashtags_each_region`` to ``path/all`` and
    each region's rows under ``path/regions/<label>``; one
    materialization feeds every output."""
    ensure_checkpoint_dir(ranked.sparkSession)
    saved = ranked.checkpoint(eager=True)
    order = (F.col("count").desc(), F.col("hashtag").asc())
    overall = (saved.where(F.col("scope") == ALL_SCOPE)
               .orderBy(*ranking()).select("region", "hashtag", "count"))
    write_single_csv(overall, f"{path}/all")
    regional = saved.where(F.col("scope") != ALL_SCOPE).select("region", "hashtag", "count")
    write_csv_by_region(regional, f"{path}/regions", "region", order)
    return saved

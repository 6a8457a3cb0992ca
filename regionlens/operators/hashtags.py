"""Posts and hashtags: flattening, region lookup, topic filters and counts.

Tag arrays are handled with higher-order array functions (transform, filter,
exists), which run in the JVM inside generated code.  Counting explodes tags
and aggregates with map-side partial counts, so a hot tag or a country that
holds a large share of the posts collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.tags import DEFAULT_TOPIC_TERMS, has_topic, is_topic, lowered_tags, topic_tag_count
from regionlens.functions.time import utc_date
from regionlens.operators.prepare import NOT_FOUND, lookup_region


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Nested posts -> (id, created_at, country, tags, located).

    country is place.country as written; located is whether place is set;
    tags are the hashtag texts lower-cased, in order, repeats kept."""
    return posts.select(
        "id", "created_at",
        F.col("place.country").alias("country"),
        lowered_tags(F.col("entities.hashtags")).alias("tags"),
        F.col("place").isNotNull().alias("located"))


def post_regions(flat: DataFrame, dimension: DataFrame, not_found: str = NOT_FOUND) -> DataFrame:
    """Located posts with the region(s) of their country, or ``not_found``
    -> (id, created_at, country, region, tags)."""
    located = flat.where(F.col("located")).select("id", "created_at", "country", "tags")
    return (lookup_region(located, dimension, not_found=not_found)
            .select("id", "created_at", "country", "region", "tags"))


def tag_occurrences(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per tag occurrence -> (keys..., hashtag)."""
    return posts.select(*keys, F.explode("tags").alias("hashtag"))


def tag_counts(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrence counts per (keys..., hashtag) -> (keys..., hashtag, count)."""
    return tag_occurrences(posts, keys).groupBy(*keys, "hashtag").count()


def multi_tag_posts(flat: DataFrame, minimum: int = 2) -> DataFrame:
    """Posts with at least ``minimum`` tags, repeats counted -> (id, n_tags)."""
    return (flat.select("id", F.size("tags").alias("n_tags"))
            .where(F.col("n_tags") >= minimum))


def posts_with_topic(flat: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> DataFrame:
    """Posts carrying a topic tag -> (id, created_at, topic_tags)."""
    return (flat.where(has_topic(F.col("tags"), terms))
            .select("id", "created_at", topic_tag_count(F.col("tags"), terms).alias("topic_tags")))


def cooccurring_tags(flat: DataFrame, terms: Sequence[str] = DEFAULT_TOPIC_TERMS,
                     minimum: int = 2) -> DataFrame:
    """Counts of the non-topic tags of posts that have at least ``minimum``
    tags and at least one topic tag -> (hashtag, count)."""
    tags = F.col("tags")
    kept = flat.where((F.size(tags) >= minimum) & has_topic(tags, terms))
    others = kept.select(F.explode(F.filter(tags, lambda t: ~is_topic(t, terms))).alias("hashtag"))
    return others.groupBy("hashtag").count()


# Tasks over which the pairs of one tag are dealt.
SALTS = 16


def related_tags(flat: DataFrame) -> DataFrame:
    """For every two tags that a post carries together, the number of posts
    with both and their share of the posts with either -> (hashtag_a,
    hashtag_b, posts, overlap), ``hashtag_a`` before ``hashtag_b``.  A post
    counts once, however often it was delivered.

    Pairs are built within posts and counted before the shuffle.  A tag that
    most posts carry has as many rows afterwards as it has partners; those are
    dealt out when its own count is joined to them."""
    posts = flat.where(F.size("tags") > 0).select("id", F.array_sort(F.array_distinct("tags")).alias("tags"))
    posts = posts.dropDuplicates(["id"])
    later = F.slice("tags", F.col("_i") + 2, F.size("tags"))
    pairs = (posts.select("tags", F.posexplode("tags").alias("_i", "hashtag_a"))
             .select("hashtag_a", F.explode(later).alias("hashtag_b"))
             .groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts")))
    counts = (posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag")
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))

    def with_count(pairs: DataFrame, tag: str, other: str, name: str) -> DataFrame:
        own = counts.select(F.col("hashtag").alias(tag), "_salt", F.col("n").alias(name))
        salt = F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int")
        return pairs.withColumn("_salt", salt).join(own, [tag, "_salt"]).drop("_salt")

    pairs = with_count(pairs, "hashtag_a", "hashtag_b", "_a")
    pairs = with_count(pairs, "hashtag_b", "hashtag_a", "_b")
    either = F.col("_a") + F.col("_b") - F.col("posts")
    return pairs.select("hashtag_a", "hashtag_b", "posts", (F.col("posts") / either).alias("overlap"))


def tag_spread(post_regions_df: DataFrame, not_found: str = NOT_FOUND) -> DataFrame:
    """When each tag reached each region -> (hashtag, region, first_seen,
    position, days_after_start, posts).  ``position`` is 1 where the tag was
    first seen; regions reached at the same moment share one.  Posts whose
    country has no region are left out."""
    located = post_regions_df.where(F.col("region") != not_found)
    seen = (located.select("region", "id", "created_at", F.explode(F.array_distinct("tags")).alias("hashtag"))
            .groupBy("hashtag", "region", "id").agg(F.min("created_at").alias("created_at"))
            .groupBy("hashtag", "region").agg(F.min("created_at").alias("first_seen"), F.count(F.lit(1)).alias("posts")))
    # A row for each region of the tag.
    regions = Window.partitionBy("hashtag")
    start = F.min("first_seen").over(regions)
    return seen.select("hashtag", "region", "first_seen",
                       F.rank().over(regions.orderBy("first_seen")).alias("position"),
                       F.datediff(utc_date(F.col("first_seen")), utc_date(start)).alias("days_after_start"), "posts")

"""Live hashtag counts per region from a stream of posts.

The streaming aggregate runs in update mode: each batch emits the running
count of every (region, hashtag) it touched.  foreachBatch writes those rows
to ``<out>/epoch=<id>``, replacing that folder, so a replayed batch rewrites
the same rows; readers keep, per key, the row of the latest epoch.  No row is
dropped for lateness: there is no watermark, and the state holds one counter
per (region, hashtag).  The log grows with the number of batches; writing
``read_hashtag_counts`` out as a new table compacts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regionlens.operators.hashtags import flatten_posts, post_regions, tag_counts
from regionlens.schemas import POSTS

COUNTS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("count", T.LongType()),
])


def start_live_hashtag_counts(spark: SparkSession, source: str, dimension: DataFrame,
                              out_dir: str, checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                             file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over the Parquet post files in the folder ``source``
    (only names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    located = post_regions(flatten_posts(reader.parquet(source)), dimension)
    counts = tag_counts(located, ["region"])

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    writer = (counts.writeStream
              .outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hashtag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: per (region, hashtag), the count of the latest epoch."""
    log = spark.read.schema(T.StructType([*COUNTS, T.StructField("epoch", T.LongType())])).parquet(out_dir)
    return (log.groupBy("region", "hashtag")
            .agg(F.max_by("count", "epoch").alias("count")))

"""An archive of the post stream that holds every post once.

Posts are delivered more than once, also long after the first time.  Copies of a
post carry the same time, so they fall on the same day, and a batch is compared
with the archived days of its own posts only.  The archive itself is thus the
memory of what has been seen: the stream keeps no state that grows with time.

Files lie under ``day=<day>/epoch=<batch>``.  A batch that is run again after a
failure leaves its own epoch out of the comparison and replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regionlens.functions.time import utc_date
from regionlens.operators.hashtags import flatten_posts
from regionlens.schemas import POSTS

ARCHIVE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("located", T.BooleanType()),
    T.StructField("day", T.DateType()),
    T.StructField("epoch", T.LongType()),
])
POSTS_PER_FILE = 2_000_000
COLUMNS = ("id", "day", "created_at", "country", "tags", "located")


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(out_dir)


def add_new_posts(posts: DataFrame, out_dir: str, epoch: int) -> None:
    """Write those of the prepared ``posts`` that no earlier epoch holds, once
    each.  Running an epoch again gives the same files."""
    spark = posts.sparkSession
    dated = posts.withColumn("day", utc_date(F.col("created_at")))
    # The calendar bounds the number of days.
    sizes = {r.day: r["count"] for r in dated.groupBy("day").count().collect()}
    new = dated.dropDuplicates(["day", "id"])
    if epoch:
        seen = _stored(spark, out_dir).where(F.col("day").isin(list(sizes)) & (F.col("epoch") < epoch))
        new = new.join(seen.select("day", "id"), ["day", "id"], "left_anti")
    # One file a day, more where a day has very many posts.
    part = F.lit(0)
    for day, size in sizes.items():
        if size > POSTS_PER_FILE:
            parts = F.pmod(F.xxhash64("id"), F.lit(-(-size // POSTS_PER_FILE))).cast("int")
            part = F.when(F.col("day") == F.lit(day), parts).otherwise(part)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (new.select(*COLUMNS, F.lit(epoch).cast("long").alias("epoch"))
        .repartition(tasks, "day", part)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "epoch").parquet(out_dir))


def start_live_post_archive(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            file_glob: str | None = None) -> StreamingQuery:
    """Start archiving the Parquet post files in the folder ``source`` (only
    names matching ``file_glob`` when given) under ``out_dir``."""
    reader = spark.readStream.schema(POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (flatten_posts(reader.parquet(source)).writeStream
              .foreachBatch(lambda batch, epoch: add_new_posts(batch, out_dir, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_post_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archived posts -> (id, day, created_at, country, tags, located)."""
    return _stored(spark, out_dir).select(*COLUMNS)

"""Live case totals per region from a stream of raw case reports.

State is one row per (region, country): the newest date with a total and the
largest total on that date.  A late report for an older date loses the
comparison and changes nothing.  Spark cannot chain a second aggregate after
the first in complete mode, so the region sums are computed in foreachBatch
from the (country-sized) state table.  Every batch writes them to a folder of its
own, ``<out>/epoch=<id>``, so a replayed batch replaces its own rows and readers
always find the totals of the batch before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regionlens.operators.prepare import attach_region, typed_cases
from regionlens.schemas import RAW_CASES

TOTALS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("total_cases", T.DoubleType()),
    T.StructField("epoch", T.LongType()),
])


def latest_totals(prepared: DataFrame) -> DataFrame:
    """Per (region, country): struct(date, total_cases) of the newest date,
    ties on the date broken by the larger total."""
    return (prepared.where(F.col("total_cases").isNotNull())
            .groupBy("region", "country")
            .agg(F.max(F.struct("date", "total_cases")).alias("latest")))


def region_totals(latest: DataFrame) -> DataFrame:
    """Sum of the countries' latest totals per region -> (region, total_cases)."""
    return latest.groupBy("region").agg(F.sum("latest.total_cases").alias("total_cases"))


def start_live_region_totals(spark: SparkSession, source: str, dimension: DataFrame,
                             out_dir: str, checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files in the folder ``source``
    (only names matching ``file_glob`` when given).  Region totals
    are written under ``out_dir`` after every batch; progress is kept in
    ``checkpoint``."""
    reader = spark.readStream.schema(RAW_CASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    prepared = attach_region(typed_cases(reader.parquet(source)), dimension)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # A row per region: one file, which appears whole.
        region_totals(batch).repartition(1).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    writer = (latest_totals(prepared).writeStream
              .outputMode("complete")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_region_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: per region, that of the latest epoch."""
    log = spark.read.schema(TOTALS).parquet(out_dir)
    return log.groupBy("region").agg(F.max_by("total_cases", "epoch").alias("total_cases"))

"""Live trend of every country: its last seven days against the seven before.

Only the 14 days up to a country's newest report can matter, now or later, so
that is all the stream remembers.  Every batch is first reduced to a value for
each country and day, merged with the days of the batch before, and written to a
folder of its own, ``<out>/epoch=<id>``.  A batch run again starts from the same
days and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regionlens.operators.prepare import attach_region, typed_cases
from regionlens.operators.series import daily_values
from regionlens.schemas import RAW_CASES

WEEK = 7
DAYS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("epoch", T.LongType()),
])


def _with_latest(values: DataFrame) -> DataFrame:
    latest = values.groupBy("region", "country").agg(F.max("date").alias("latest"))
    return values.join(latest, ["region", "country"])


def recent_values(values: DataFrame) -> DataFrame:
    """The values of each country's last 14 days, the largest of each day."""
    return (_with_latest(daily_values(values))
            .where(F.datediff("latest", "date") < 2 * WEEK).drop("latest"))


def country_trends(values: DataFrame) -> DataFrame:
    """Means of the last seven calendar days and the seven before -> (region,
    country, latest, last_week, week_before, rising)."""
    age = F.datediff("latest", "date")
    means = (_with_latest(values).groupBy("region", "country", "latest")
             .agg(F.avg(F.when(age < WEEK, F.col("new_cases"))).alias("last_week"),
                  F.avg(F.when(age.between(WEEK, 2 * WEEK - 1), F.col("new_cases"))).alias("week_before")))
    return means.withColumn("rising", F.col("last_week") > F.col("week_before"))


def _days(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    return spark.read.schema(DAYS).parquet(out_dir).where(F.col("epoch") == epoch).drop("epoch")


def start_live_country_trends(spark: SparkSession, source: str, dimension: DataFrame, out_dir: str,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                              file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over the Parquet case files in the folder ``source``
    (only names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(RAW_CASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        values = daily_values(attach_region(typed_cases(batch), dimension))
        if epoch:
            values = values.unionByName(_days(batch.sparkSession, out_dir, epoch - 1))
        recent_values(values).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    writer = (reader.parquet(source).writeStream
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_country_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current trends: those of the latest epoch."""
    newest = spark.read.schema(DAYS).parquet(out_dir).agg(F.max("epoch")).first()[0]
    return country_trends(_days(spark, out_dir, newest if newest is not None else -1))

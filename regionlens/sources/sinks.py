"""Sinks: top-N CSV exports and typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.functions.text import region_label
from regionlens.settings import new_work_dir
from regionlens.sources.readers import delimited_options


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_feed(df: DataFrame, path: str, fmt: str) -> None:
    """Write a table as a feed in the format ``fmt`` (csv, tsv or json) that the
    readers read back unchanged, except that delimited text has no nulls apart
    from empty values.  Fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    else:
        options = {k: v for k, v in delimited_options(fmt).items() if k != "multiLine"}
        writer.csv(path, quoteAll=True, nullValue="", emptyValue="", **options)


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: later steps
    survive lost executors without computing it again."""
    path = new_work_dir(spark, purpose)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, bounded result as one header-less CSV file in the new
    folder ``path``; fails if the folder exists."""
    df.coalesce(1).write.mode("errorifexists").csv(path, header=False)


def write_top_csv(df: DataFrame, path: str, order: Sequence[Column], n: int = 100) -> None:
    """Write the first ``n`` rows under ``order`` as one header-less CSV file.

    Fails if ``path`` exists.  The limit leaves at most ``n`` rows in a single
    sorted partition, so one file keeps the order."""
    write_single_csv(df.orderBy(*order).limit(n), path)


def write_csv_by_region(df: DataFrame, path: str, region: str = "region",
                        order: Sequence[Column] = ()) -> None:
    """Write a small, bounded result as header-less CSV under ``path/<label>/``,
    one folder per region present, where the label is the region name without
    whitespace.  The rows keep their region, so regions whose names differ
    only in whitespace share a folder and stay apart in it.

    One job writes all regions, however many there are; its folders
    ``_label=<label>`` then lose the first part of their names.  Renaming takes
    a session with a driver of its own, not one of Spark Connect."""
    (df.withColumn("_label", region_label(F.col(region)))
       .repartition("_label").sortWithinPartitions("_label", region, *order)
       .write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
       .partitionBy("_label").csv(path, header=False))
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for entry in files.listStatus(folder):
        name = entry.getPath().getName()
        if name.startswith("_label="):
            files.rename(entry.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removeprefix("_label=")))

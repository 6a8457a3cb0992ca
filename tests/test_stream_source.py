"""Streams read a table stored as one file or as a folder of part files."""

import tempfile

from regionlens.sources.readers import TableSet


def streamed(spark, folder, name):
    source, file_glob = TableSet(spark, folder).stream_source("daily_cases")
    assert file_glob is None
    query = (spark.readStream.schema("n long").parquet(source).writeStream.format("memory").queryName(name)
             .option("checkpointLocation", tempfile.mkdtemp(prefix="stream-")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(name).count()


def test_both_layouts_give_every_row(spark):
    import glob
    import shutil

    parts, single = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="single-")
    spark.range(90).toDF("n").repartition(3).write.parquet(f"{parts}/daily_cases.parquet")
    spark.range(40).toDF("n").coalesce(1).write.parquet(f"{single}/written")
    shutil.copy(glob.glob(f"{single}/written/part-*")[0], f"{single}/daily_cases.parquet")
    assert streamed(spark, parts, "parts") == 90 and streamed(spark, single, "single") == 40

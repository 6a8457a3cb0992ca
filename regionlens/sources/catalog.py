"""Catalog objects: SQL views over prepared tables and a staged, bucketed table."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Expose prepared DataFrames to SQL as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run SQL with named, bound parameters (``:name`` markers).

    Values never enter the query text, so names such as ``Cote d'Ivoire`` need
    no quoting and cannot change the statement."""
    return spark.sql(query, args=params or None)


_AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


@contextlib.contextmanager
def staged_table(df: DataFrame, name: str, partition_by: str, bucket_by: str,
                 buckets: int = 40, by_bucket: bool = True) -> Iterator[DataFrame]:
    """Save ``df`` as a catalog table partitioned by ``partition_by`` and
    bucketed on ``bucket_by``, yield it as read back, and drop it on exit,
    also after a failure.  An existing table of that name is replaced.

    Rows are first rebalanced on the partition and bucket columns so each
    task writes few files, about one per (partition, bucket) pair in use;
    AQE splits a partition that a hot key makes too large and merges small
    ones, so one country holding much of the data does not land in one task.
    Equality filters on ``bucket_by`` then read one bucket file per partition,
    and joins or aggregations keyed on it skip the shuffle.  For them, Spark's
    automatic choice to read bucketed tables as plain files is switched off
    while the context is open (and restored on exit).  A bucketed read has one
    task per bucket: pass ``by_bucket=False`` to read the whole table back in
    as many tasks as its size calls for."""
    spark = df.sparkSession
    columns = df.columns
    (df.hint("rebalance", partition_by, bucket_by)
       .write.mode("overwrite")
       .partitionBy(partition_by)
       .bucketBy(buckets, bucket_by)
       .saveAsTable(name))
    previous = spark.conf.get(_AUTO_BUCKETED_SCAN, None)
    spark.conf.set(_AUTO_BUCKETED_SCAN, str(not by_bucket).lower())
    try:
        yield spark.table(name).select(*columns)
    finally:
        if previous is None:
            spark.conf.unset(_AUTO_BUCKETED_SCAN)
        else:
            spark.conf.set(_AUTO_BUCKETED_SCAN, previous)
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def staged_series(table: DataFrame, key: str, value: str, columns: tuple[str, ...] = ("date",),
                  order: tuple[str, ...] = ("date",), **match) -> DataFrame:
    """Distinct (columns..., value) rows of one key from a staged table, e.g.
    one country's daily series.  An equality filter on the bucket column
    lets the scan read a single bucket file per partition."""
    rows = table.where(F.col(key) == F.lit(match[key]))
    return rows.select(*columns, value).distinct().orderBy(*order, value)

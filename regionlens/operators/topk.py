"""Top-N overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order``: a per-partition top-N merged once
    (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.  Spark plans the
    row_number filter as a per-group limit before the shuffle, so each task
    forwards at most ``n`` rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")

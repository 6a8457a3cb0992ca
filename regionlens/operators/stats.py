"""Grouped statistics: correlation and least-squares slope as aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.numeric import pearson


def grouped_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str,
                        name: str = "correlation", count: str | None = None) -> DataFrame:
    """Pearson r of (x, y) per group; NULL with fewer than two pairs or a zero
    variance.  ``count`` names an optional column with the number of pairs."""
    aggs = [pearson(F.col(y), F.col(x)).alias(name)]
    if count:
        aggs.append(F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def slope(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares slope of y on x over all rows -> one row (slope, n)."""
    return df.agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                  F.regr_count(F.col(y), F.col(x)).alias("n"))

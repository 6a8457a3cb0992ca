"""Region rankings over every case row (no de-duplication)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AGGREGATES = {"avg": F.avg, "max": F.max, "sum": F.sum}


def rank_by_metric(cases_r: DataFrame, metric: str, op: str = "avg") -> DataFrame:
    """Per region, ``op`` of ``metric`` over all rows -> (region, metric).

    op: 'avg' (also the fallback for an unknown op), 'max', 'sum', or
    'latest', which lists every row dated on the data's latest date without
    grouping.  Order the result with ``order_ranking``."""
    if op == "latest":
        return latest_rows(cases_r, metric)
    agg = _AGGREGATES.get(op, F.avg)
    return cases_r.groupBy("region").agg(agg(metric).alias(metric))


def latest_rows(cases_r: DataFrame, metric: str) -> DataFrame:
    """(region, metric) of every row dated on the largest date of the input.

    The latest date is a one-row aggregate, broadcast to an equi-join on date,
    so the fact rows are never gathered into one task."""
    latest = cases_r.agg(F.max("date").alias("date"))
    return cases_r.join(F.broadcast(latest), "date").select("region", metric)


def order_ranking(df: DataFrame, metric: str, descending: bool = True) -> DataFrame:
    """Highest first (NULLs last) or lowest first (NULLs first), ties by region."""
    key = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_first()
    return df.orderBy(key, "region")

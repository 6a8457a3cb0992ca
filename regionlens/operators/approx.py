"""Approximate statistics with stated error bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group.  Each group keeps a fixed-size
    register array whatever its cardinality; with ``rsd=0.01`` a 5% relative
    error is five standard errors away."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def _misra_gries(item: str, capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of ``item``.

    Batches are counted with pandas and merged into the summary; whenever it
    holds more than ``capacity`` items, the (capacity+1)-th largest count is
    subtracted from all and non-positive items are dropped.  Each reduction
    removes at least (capacity+1) times what it subtracts, so no count is
    under-estimated by more than n / (capacity+1) for a partition of n items,
    and memory stays at ``capacity`` counters plus one batch."""
    import pandas as pd

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[item].dropna()
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):  # an empty partition (e.g. a split with no row group) adds nothing
            yield pd.DataFrame({item: pd.Series(counts.index, dtype="object"),
                                "est_count": counts.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(df: DataFrame, item: str, support: float = 0.001,
                  tolerance: float = 0.0005) -> DataFrame:
    """Items whose count may reach ``support`` of all occurrences, with
    estimated counts -> (item, est_count), in bounded memory.

    Every task keeps a Misra-Gries summary of 2 / tolerance counters; Spark
    then sums the summaries per item (at most that many rows per task reach
    the shuffle, whatever the vocabulary).  Estimates under-count by at most
    tolerance / 2 of all occurrences, so with the cut at support - tolerance / 2:
    every item at or above ``support`` is kept, none under
    ``support - tolerance``, and every estimate is within ``tolerance``."""
    capacity = int(math.ceil(2.0 / tolerance))
    summaries = df.select(item).mapInPandas(
        _misra_gries(item, capacity), f"{item} string, est_count long")
    merged = summaries.groupBy(item).agg(F.sum("est_count").alias("est_count"))
    # The total comes from a plain count over the same column: a scan the
    # JVM finishes quickly, where taking it from the summaries would run the
    # sketch a second time for the scalar subquery.
    total = df.select(F.count(item)).scalar()
    cut = support - tolerance / 2.0
    return merged.where(F.col("est_count") >= total * F.lit(cut))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles (rank error at most n / accuracy)
    and the exact number of non-null values -> (keys..., names..., n)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    present = df.where(F.col(value).isNotNull())
    out = present.groupBy(*keys).agg(q.alias("_q"), F.count(value).alias("n"))
    return out.select(*keys, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)], "n")

"""Peak finders over many series at once.

A series is the rows of one key group in a given order.  Each finder is one
window pass partitioned by the series key (one shuffle; a series is sorted
within one task) followed by an aggregate on the same key, which reuses that
partitioning.  Series are daily, so each is bounded by the number of days
however large the input grows; the de-duplication that builds them is a
partial aggregation that collapses repeats before the shuffle.

Both finders return one row per non-empty series:
(keys..., found, peak_x, peak_value, first_x, first_value).  With a
``member`` column, ``first_major_peak`` returns a row for every key, so a
caller can list all keys from the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carried(keys: Sequence[str], order: Sequence[str], x: str, value: str,
             carry: Sequence[str] = ()) -> list[str]:
    """Key, order, x, value and carried columns, each once."""
    return list(dict.fromkeys([*keys, *order, x, value, *carry]))


def _summarize(df: DataFrame, keys: Sequence[str], x: str, value: str,
               candidate: Column, extra: Sequence[Column] = (),
               in_series: Column | None = None) -> DataFrame:
    point = F.struct(F.col("_i").alias("i"), F.col(x).alias("x"), F.col(value).alias("y"))
    first = point if in_series is None else F.when(in_series, point)
    summary = df.groupBy(*keys).agg(
        F.min(F.when(candidate, point)).alias("_peak"),
        F.min(first).alias("_first"),
        *extra)
    extra_names = [c for c in summary.columns if c not in (*keys, "_peak", "_first")]
    return summary.select(
        *keys,
        F.col("_peak").isNotNull().alias("found"),
        F.col("_peak.x").alias("peak_x"), F.col("_peak.y").alias("peak_value"),
        F.col("_first.x").alias("first_x"), F.col("_first.y").alias("first_value"),
        *extra_names)


def first_major_peak(points: DataFrame, keys: Sequence[str], order: Sequence[str],
                     value: str, x: str, neighbors: int = 7,
                     percent_difference: float = 10.0, min_percent: float = 5.0,
                     carry: Sequence[str] = (), extra: Sequence[Column] = (),
                     member: str | None = None) -> DataFrame:
    """First major peak of each series.

    With y in series order and k = ``neighbors``: floor = min_percent% of
    max(y); the search starts at the first index whose y exceeds the floor.
    The peak is the smallest such-or-later index i that has k following rows
    and y[i] - mean(y[i+1..i+k]) > percent_difference% of y[i].  Later
    points under the floor stay candidates.  NULL values must be removed
    before; ``order`` must make the order total.  ``extra`` aggregates over
    the ``carry`` columns are computed per series in the same pass.

    With ``member`` (a boolean column) only member rows form the series; the
    other rows are placeholders that make their key appear in the output
    (found false, NULL first point when the key has no member), so a caller
    can list every key from the same pass."""
    if neighbors < 1:
        raise ValueError("neighbors must be at least 1")
    order_names = list(order)
    if member is not None:
        # Members sort first, so their row numbers and neighbour frames are
        # those of the series alone; placeholders carry a NULL value.
        points = points.withColumn("_member", F.coalesce(F.col(member), F.lit(False))).withColumn(
            "_y", F.when(F.col("_member"), F.col(value)))
        order = [F.col("_member").desc(), *[F.col(c) for c in order]]
        carry = [*carry, "_member", value]
        value_col = "_y"
    else:
        value_col = value
    ordered = Window.partitionBy(*keys).orderBy(*order)
    whole = Window.partitionBy(*keys)
    ahead = ordered.rowsBetween(1, neighbors)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y = F.col(value_col)
    step = points.select(
        *_carried(keys, order_names, x, value_col, carry),
        F.row_number().over(ordered).alias("_i"),
        (y > F.max(y).over(whole) * F.lit(min_percent / 100.0)).alias("_above"),
        F.avg(y).over(ahead).alias("_ahead_mean"),
        F.count(y).over(ahead).alias("_ahead_n"))
    step = step.withColumn("_started", F.max(F.col("_above").cast("int")).over(so_far) == 1)
    candidate = (F.col("_started") & (F.col("_ahead_n") == neighbors)
                 & ((y - F.col("_ahead_mean")) > F.lit(percent_difference / 100.0) * y))
    return _summarize(step, keys, x, value, candidate, extra,
                      None if member is None else F.col("_member"))


def first_local_peak(points: DataFrame, keys: Sequence[str], order: Sequence[str],
                     value: str, x: str, neighbors: int = 7,
                     min_difference: float = 50.0) -> DataFrame:
    """First strict local maximum standing ``min_difference`` above the mean
    of its k = ``neighbors`` neighbours.

    The first point needs y[0] > y[1] and is compared with the next k; the
    last point needs y[n-1] > y[n-2] and is compared with the previous k;
    interior points must exceed both adjacent points and are compared with
    the next k.  A point without k such neighbours is no candidate."""
    if neighbors < 1:
        raise ValueError("neighbors must be at least 1")
    ordered = Window.partitionBy(*keys).orderBy(*order)
    whole = Window.partitionBy(*keys)
    y = F.col(value)
    step = points.select(
        *_carried(keys, order, x, value),
        F.row_number().over(ordered).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.lag(y, 1).over(ordered).alias("_prev"),
        F.lead(y, 1).over(ordered).alias("_next"),
        F.avg(y).over(ordered.rowsBetween(1, neighbors)).alias("_ahead_mean"),
        F.count(y).over(ordered.rowsBetween(1, neighbors)).alias("_ahead_n"),
        F.avg(y).over(ordered.rowsBetween(-neighbors, -1)).alias("_behind_mean"),
        F.count(y).over(ordered.rowsBetween(-neighbors, -1)).alias("_behind_n"))
    i, n = F.col("_i"), F.col("_n")
    ahead_ok = (F.col("_ahead_n") == neighbors) & ((y - F.col("_ahead_mean")) >= F.lit(min_difference))
    behind_ok = (F.col("_behind_n") == neighbors) & ((y - F.col("_behind_mean")) >= F.lit(min_difference))
    first = (i == 1) & (n > 1) & (y > F.col("_next")) & ahead_ok
    last = (i == n) & (n > 1) & (y > F.col("_prev")) & behind_ok
    interior = (i > 1) & (i < n) & (y > F.col("_prev")) & (y > F.col("_next")) & ahead_ok
    return _summarize(step, keys, x, value, first | last | interior)

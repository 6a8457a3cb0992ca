"""Arithmetic that keeps working with ANSI mode on: divisions by zero and
degenerate statistics give NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def percent_change(base: Column, later: Column, denominator: Column) -> Column:
    """(later - base) / denominator * 100, NULL on a zero denominator."""
    return F.try_divide(later - base, denominator) * F.lit(100.0)


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation as an aggregate over pairs where both are non-null.

    Uses centred sums, so a constant column or a single pair gives NULL rather
    than NaN or a division error."""
    return F.try_divide(
        F.regr_sxy(y, x),
        F.nullif(F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)), F.lit(0.0)))


def nonzero(value: Column) -> Column:
    """The value, or NULL where it is 0 (NULL stays NULL)."""
    return F.when(value != 0, value)

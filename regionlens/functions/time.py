"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EPOCH = dt.date(2020, 1, 1)
_MICROS_PER_DAY = 86_400_000_000


def day_index(date: Column, epoch: dt.date = DEFAULT_EPOCH) -> Column:
    """Days from ``epoch`` (day 0) to ``date``, with no yearly reset."""
    return F.datediff(date, F.lit(epoch))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(date: Column) -> Column:
    """The Monday that starts the ISO week containing ``date``."""
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 2.
    return F.date_sub(date, ((F.dayofweek(date) + F.lit(5)) % F.lit(7)).cast("int"))

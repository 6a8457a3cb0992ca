"""Parsing of raw text columns into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: $ would let a final line feed pass.
# Optional sign, digits, optional fraction: '12', '-3', '45.500', '7.0'.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Exactly YYYY-MM-DD; the calendar check is the cast.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_TEXT = r"^[0-9]+\z"
# The literal text that marks a missing case metric counted as zero.
MISSING_AS_ZERO = "NULL"


def decimal_or_null(text: Column) -> Column:
    """Decimal text as a double; any other text, empty or NULL gives NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def metric_or_zero(text: Column) -> Column:
    """Case metric: the literal 'NULL' counts as 0, decimal text is parsed,
    everything else is missing."""
    return F.when(text == F.lit(MISSING_AS_ZERO), F.lit(0.0)).otherwise(decimal_or_null(text))


def iso_date(text: Column) -> Column:
    """A date written exactly as YYYY-MM-DD naming a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def whole_number(text: Column) -> Column:
    """Digits-only text as an int, else NULL."""
    return F.when(text.rlike(DIGITS_TEXT), text.try_cast("int"))


def region_label(region: Column) -> Column:
    """A region name with all whitespace removed, for folder names."""
    return F.regexp_replace(region, r"\s+", "")

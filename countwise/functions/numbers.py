"""Numeric expressions: truncated means, tenths, validity and report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings on the documented scale; anything else (0, 6, NULL) is not a valid vote.
MIN_VALID_RATING = 1
MAX_VALID_RATING = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_mean(value: str) -> Column:
    """Aggregate over column ``value``: integer sum of non-null values divided by
    their count, truncated toward zero (``25/2 = 12``, ``-7/2 = -3``); NULL when
    there is no value. Sums are 64-bit, so no wrap-around; the division is SQL
    ``div``, which truncates.
    """
    v = f"CAST(`{value}` AS BIGINT)"
    return F.expr(f"CASE WHEN count({v}) > 0 THEN sum({v}) div count({v}) END")


def tenths_to_units(value: str | Column) -> Column:
    """Tenths (of a degree) to units as a double, applied after aggregation."""
    return _col(value).cast("double") / F.lit(10.0)


def is_valid_rating(rating: str | Column) -> Column:
    """True for a non-null rating from 1 to 5, false otherwise (never NULL)."""
    r = _col(rating)
    # Written as plain comparisons so Parquet scans can use them as pushed filters.
    return r.isNotNull() & (r >= MIN_VALID_RATING) & (r <= MAX_VALID_RATING)


def valid_rating(rating: str | Column) -> Column:
    """The rating when valid, else NULL: feeds ``avg``/``min``/``max`` directly."""
    r = _col(rating)
    return F.when(is_valid_rating(r), r)


def two_decimals(value: str | Column) -> Column:
    """A double with exactly two decimals, minus sign when negative, no
    thousands separators."""
    return F.format_string("%.2f", _col(value))


def money_text(value: str | Column) -> Column:
    """A decimal amount with exactly two decimals (plain notation, minus sign
    when negative, no separators), rounded half-up if it had more."""
    return _col(value).cast("decimal(38,2)").cast("string")


def ten_year_band(value: str | Column) -> Column:
    """``floor(v / 10) * 10`` as an int: -1 gives -10, 0 gives 0, NULL stays NULL."""
    v = _col(value).cast("long")
    return (F.floor(v / F.lit(10)) * F.lit(10)).cast("int")

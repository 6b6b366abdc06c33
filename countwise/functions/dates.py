"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_yyyymmdd(c: str | Column) -> Column:
    """A DATE for exactly eight digits forming a real calendar day, else NULL.

    ``18000229`` (1800 is not a leap year), ``18010431`` and ``1800-03-01`` all
    give NULL; parsing never fails the job.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def utc_date_of_epoch(seconds: str | Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_month_of_epoch(seconds: str | Column) -> Column:
    """``yyyy-MM`` of the UTC month holding Unix seconds."""
    return F.date_format(utc_date_of_epoch(seconds), "yyyy-MM")


def upper_month_name(d: str | Column) -> Column:
    """English month name in upper case, e.g. ``NOVEMBER``."""
    return F.upper(F.date_format(_col(d), "MMMM"))

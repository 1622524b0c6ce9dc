"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86400 * 1000000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """floor((end - start) in seconds), negative when end precedes start."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000000)).cast("bigint")

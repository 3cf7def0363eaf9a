"""Elapsed-time, calendar-key and month-difference expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Signed seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp or date as an int; 0 when NULL."""
    key = F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    return F.coalesce(key, F.lit(0)).cast("int")


def minute_time_key(ts: Column) -> Column:
    """``HHmm00`` of a timestamp (seconds dropped) as an int; 0 when NULL."""
    key = F.hour(ts) * 10000 + F.minute(ts) * 100
    return F.coalesce(key, F.lit(0)).cast("int")


def whole_months_between(start: Column, end: Column) -> Column:
    """Completed calendar months from ``start`` to ``end``.

    12 x year difference + month difference, minus one when the end's day of
    month is smaller than the start's. NULL when either is NULL.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    adjust = F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)
    return (months - adjust).cast("int")


def ntz_literal(ts) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")

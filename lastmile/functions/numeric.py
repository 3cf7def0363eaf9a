"""Rounding and exact-average expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(col: Column) -> Column:
    """Round a double to two places, halves to even, in double arithmetic.

    Scales by 100, rounds to the nearest integer (ties to even) and scales
    back, which is how column rounding behaves in array libraries.
    """
    return F.rint(col.cast("double") * F.lit(100.0)) / F.lit(100.0)


def round_half_up_int(col: Column) -> Column:
    """Round to a whole number, halves away from zero, as an int."""
    return F.round(col, 0).cast("int")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative integer-valued decimals."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def _half_up_div(num: Column, den: Column) -> Column:
    """Exact ``num / den`` rounded half away from zero, for integer-valued decimals."""
    pos = _floor_div(num * 2 + den, den * 2)
    neg = -_floor_div(-num * 2 + den, den * 2)
    return F.when(num >= 0, pos).otherwise(neg)


def exact_mean(col: Column, places: int = 2, precision: int = 10) -> Column:
    """Aggregate: exact mean of an integer or decimal column, rounded half up.

    The values (at most ``places`` decimals) are summed as whole units of
    10^-places in 38-digit decimals, so the mean is rounded exactly once.
    NULL values are skipped; the mean of no values is NULL.
    """
    scale = 10 ** places
    units = (col.cast(f"decimal(38,{places})") * F.lit(scale)).cast("decimal(38,0)")
    total = F.sum(units)
    n = F.count(col).cast("decimal(38,0)")
    rounded = _half_up_div(total, F.when(n > 0, n))
    return (rounded.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})")


def mean_of_sum(total: Column, n: Column, places: int = 2, precision: int = 10) -> Column:
    """Exact mean of whole numbers from their sum and count, rounded half away from zero; NULL for none."""
    units = _half_up_div(total.cast("decimal(38,0)") * 10 ** places, F.when(n > 0, n.cast("decimal(38,0)")))
    return (units.cast("decimal(38,0)") / F.lit(10 ** places)).cast(f"decimal({precision},{places})")


def exact_sum(col: Column, precision: int = 20, places: int = 2) -> Column:
    """Aggregate: exact decimal sum cast to ``decimal(precision, places)``."""
    return F.sum(col.cast(f"decimal(38,{places})")).cast(f"decimal({precision},{places})")


def ratio_percent_2dp(part: Column, whole: Column) -> Column:
    """Exact ``100 x part / whole`` of two counts, rounded half up to decimal(5,2)."""
    num = part.cast("decimal(38,0)") * F.lit(10000)
    q = _half_up_div(num, whole.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)")

"""Exact ratios and rounding.

Business figures are rounded from exact values. Sums of 2-decimal amounts
are exact in DECIMAL, so means and percentages are formed as decimal
quotients with enough scale that rounding them once to 2 or 4 places gives
the same answer as rounding the true rational. Binary doubles are only
rounded after being mapped back to the short decimal they stand for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counts fit 13 digits (10^13 rows per group); amounts 12 integer digits.
_COUNT = T.DecimalType(13, 0)


def dec(col: Column, precision: int, scale: int) -> Column:
    return col.cast(T.DecimalType(precision, scale))


def mean_exact(col: Column, scale: int = 2, int_digits: int = 12) -> Column:
    """Exact mean of a column whose values carry at most ``scale`` decimals.

    Nulls are ignored like ``avg``; an all-null group gives null.
    """
    c = dec(col, int_digits + scale, scale)
    n = F.count(c)
    return F.when(n > 0, F.sum(c) / n.cast(_COUNT))


def sum_exact(col: Column, scale: int = 2, int_digits: int = 12) -> Column:
    return F.sum(dec(col, int_digits + scale, scale))


def pct_of(part: Column, whole: Column) -> Column:
    """100 × part / whole for integer counts, exact; null when whole is 0."""
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    return F.when(whole != 0, dec(part, 18, 0) * hundred / whole.cast(_COUNT))


def ratio(num: Column, den: Column) -> Column:
    """num / den for decimal inputs; null when den is 0 or null."""
    return F.when(den != 0, num / den)


def half_up(col: Column, dp: int) -> Column:
    """Round an exact decimal half away from zero; returns double."""
    return F.round(col, dp).cast("double")


def half_even(col: Column, dp: int) -> Column:
    """Round an exact decimal half to even; returns double."""
    return F.bround(col, dp).cast("double")


def from_float(col: Column, scale: int = 10) -> Column:
    """Map a double that stands for a short decimal (an interpolated
    percentile, a median of 2-decimal values) back to that decimal."""
    return col.cast(T.DecimalType(38, scale))


def float_half_up(col: Column, dp: int) -> Column:
    """Half-away-from-zero rounding of a double holding a short decimal."""
    return half_up(from_float(col), dp)


def float_half_even(col: Column, dp: int) -> Column:
    """Half-to-even rounding of a double holding a short decimal."""
    return half_even(from_float(col), dp)


def millions(col: Column) -> Column:
    """Exact amount in millions (decimal input)."""
    return col / F.lit(1_000_000).cast(T.DecimalType(7, 0))

"""Aggregate vocabulary shared by the KPI queries.

Means and percentages are exact decimals rounded once (half away from zero
unless a query asks for half to even); percentiles interpolate linearly
between order statistics; efficiency is a mean of per-order ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.numeric import (float_half_up, half_up, mean_exact,
                                         millions, pct_of, sum_exact)

SLOW_MINUTES = 30          # an order slower than this many minutes is slow
HIGH_RATING = 4            # a customer rating at or above this is "high"


def rows() -> Column:
    return F.count(F.lit(1))


def count_where(pred: Column) -> Column:
    return F.count_if(pred)


def avg_r(col: str | Column, dp: int = 2, scale: int = 2) -> Column:
    """Exact mean rounded to ``dp`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return half_up(mean_exact(c, scale), dp)


def pct_r(part: Column, whole: Column, dp: int = 2) -> Column:
    return half_up(pct_of(part, whole), dp)


def rate_pct(flag: str, dp: int = 2) -> Column:
    """100 × mean of a 0/1 column."""
    return pct_r(F.sum(flag), F.count(flag), dp)


def revenue_m(col: str = "order_value", dp: int = 2) -> Column:
    return half_up(millions(sum_exact(F.col(col))), dp)


def percentile_r(col: str, p: float, dp: int = 2) -> Column:
    return float_half_up(F.percentile(F.col(col).cast("double"), p), dp)


def efficiency(dp: int = 4) -> Column:
    """Mean km per minute over orders with a non-zero delivery time."""
    ratio = F.col("distance_km").cast("double") / \
        F.nullif(F.col("delivery_time_min"), F.lit(0)).cast("double")
    return F.round(F.avg(ratio), dp)


def slow() -> Column:
    return F.col("delivery_time_min") > SLOW_MINUTES


def when_flag(flag: str, value: int, col: str = "order_value") -> Column:
    """``col`` where ``flag`` equals ``value``, else null (for FILTER means)."""
    return F.when(F.col(flag) == value, F.col(col))

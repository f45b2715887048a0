"""Significance of a Pearson correlation.

The two-sided p-value of r over n pairs uses Student's t with n-2 degrees of
freedom: t^2 = r^2 (n-2) / (1-r^2) and p = I_x(df/2, 1/2) with
x = df / (df + t^2), the regularised incomplete beta function. It is
evaluated by its continued fraction (modified Lentz) in numpy over the
per-group aggregate rows, which are few, inside an Arrow-batched UDF.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _betacf(a: float, b: float, x: float, iters: int = 400,
            eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def pearson_p_value(r: float | None, n: int | None) -> float | None:
    """Two-sided p-value of correlation ``r`` over ``n`` pairs."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)):
        return None
    df = n - 2
    if df <= 0:
        return None
    r2 = min(r * r, 1.0)
    if r2 >= 1.0:
        return 0.0
    t2 = r2 * df / (1.0 - r2)
    return incomplete_beta(df / 2.0, 0.5, df / (df + t2))


@pandas_udf(DoubleType())
def _p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [pearson_p_value(None if pd.isna(ri) else float(ri),
                           None if pd.isna(ni) else int(ni))
           for ri, ni in zip(r, n)]
    return pd.Series(np.array([np.nan if v is None else v for v in out],
                              dtype="float64"))


# Ship this small module with the UDF by value, so Python workers need not
# have the package installed to evaluate it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def p_value(r: Column, n: Column) -> Column:
    """Column of two-sided p-values; apply to aggregated rows only."""
    return _p_value_udf(r, n)

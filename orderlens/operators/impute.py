"""Fill nulls with a global statistic computed by the same plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column (nulls ignored; the mean
    of the two middle values when the count is even).

    The exact median keeps a value -> count map per column, so its memory is
    bounded by the number of distinct values, not rows; measures rounded to
    a few decimals stay small.
    """
    return df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols])


def scalar_of(one_row: DataFrame, col: str) -> Column:
    """A column of a one-row frame as a scalar subquery.

    Spark runs the subquery once and inlines the value: no join and no
    driver round trip.
    """
    return one_row.select(col).scalar()


def scalar_struct(one_row: DataFrame) -> Column:
    """All columns of a one-row frame as one struct-valued scalar subquery,
    so several statistics cost a single job."""
    return one_row.select(F.struct(*one_row.columns).alias("s")).scalar()


def fill_with_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in ``cols`` by each column's median over ``df``;
    the filled columns become double."""
    stats = scalar_struct(column_medians(df, cols))
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), stats[c]) for c in cols})

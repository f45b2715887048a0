"""Shares of a total, ranks and top-n over *aggregated* rows.

These windows run after a groupBy has reduced the data to one row per
group, so a partition holds at most one row per group key; the raw rows are
never windowed by a low-cardinality key such as company.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import half_up, pct_of


def _window(partition_by: Sequence[str]):
    return Window.partitionBy(*partition_by) if partition_by \
        else Window.partitionBy()


def share_pct(count_col: str, partition_by: Sequence[str] = (),
              dp: int = 2) -> Column:
    """100 × count / total count of the partition, rounded half up."""
    total = F.sum(count_col).over(_window(partition_by))
    return half_up(pct_of(F.col(count_col), total), dp)


def share_exact(value: Column, partition_by: Sequence[str] = ()) -> Column:
    """value / total of the partition as an exact decimal (or null)."""
    total = F.sum(value).over(_window(partition_by))
    return F.when(total != 0, value / total)


def rank_desc(order: Column, partition_by: Sequence[str] = ()) -> Column:
    """SQL RANK by ``order`` descending (ties share the lowest rank)."""
    return F.rank().over(_window(partition_by).orderBy(order.desc()))


def rank_asc(order: Column, partition_by: Sequence[str] = ()) -> Column:
    return F.rank().over(_window(partition_by).orderBy(order.asc_nulls_last()))


def top_n(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
          n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition by ``order``, numbered 1..n.

    Spark plans this as a window group limit, so each task keeps only its
    best ``n`` rows per partition before the final ranking.
    """
    w = _window(partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)) \
        .where(F.col(rank_col) <= n)

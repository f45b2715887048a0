"""Scores over the rows of a group: min-max scaling and z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _w(partition_by: Sequence[str]):
    return Window.partitionBy(*partition_by) if partition_by \
        else Window.partitionBy()


def min_max(col: Column, partition_by: Sequence[str] = ()) -> Column:
    """(x - min) / (max - min) within the partition; 0 when max equals min."""
    w = _w(partition_by)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    return F.when(hi > lo, (col - lo) / (hi - lo)).otherwise(F.lit(0.0))


def zscore(col: Column, partition_by: Sequence[str] = (),
           sample: bool = True) -> Column:
    """(x - mean) / std within the partition; null when std is 0 or
    undefined. ``sample`` selects the n-1 divisor."""
    w = _w(partition_by)
    std = (F.stddev_samp(col) if sample else F.stddev_pop(col)).over(w)
    return F.when(std > 0, (col - F.avg(col).over(w)) / std)

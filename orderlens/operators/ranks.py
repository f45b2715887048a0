"""Exact ranks of all values of a column, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def rows_below(df: DataFrame, column: str, ranges: int = RANGES) -> DataFrame:
    """Each distinct value of ``column`` with ``below``, the number of rows under it.

    Equal values are counted together first, so a very common one is a single row. The
    distinct values are then dealt out by ranges of about equal size; each range is
    ranked by itself and adds the rows of the ranges before it. Nulls are left out.
    ``df`` is read more than once, so pass a stored table.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    borders = counts.agg(F.approx_percentile(  # one row
        column, [i / ranges for i in range(1, ranges)]).alias("borders"))
    dealt = counts.join(F.broadcast(borders)).withColumn("range", F.size(
        F.filter("borders", lambda border: border < F.col(column)))).drop("borders")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each range.
    before = dealt.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier.orderBy("range")), F.lit(0)).alias("before"))
    within = F.sum("n").over(earlier.partitionBy("range").orderBy(column))
    return dealt.withColumn("within", F.coalesce(within, F.lit(0))) \
        .join(F.broadcast(before), "range") \
        .select(column, (F.col("before") + F.col("within")).alias("below"))

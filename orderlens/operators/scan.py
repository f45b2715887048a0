"""Running maximum over a global order, without a single-partition window.

``max(value) over (order by seq rows unbounded preceding)`` with no
partition moves every row into one task. Here the rows are cut into
``buckets`` ranges of ``seq``: the maximum of each range is a tiny table
(one row per range) whose own running maximum is cheap, and the running
maximum inside a range is a window partitioned by that range. The two are
combined per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, seq: str, value: str, out: str,
               buckets: int) -> DataFrame:
    """Add ``out`` = largest ``value`` among rows with a strictly smaller
    ``seq`` (null when there is none)."""
    lo, hi = df.agg(F.min(seq), F.max(seq)).first()
    if lo is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    width = (hi - lo) // buckets + 1
    with_bucket = df.withColumn("__b", F.floor((F.col(seq) - F.lit(lo))
                                               / F.lit(width)).cast("long"))
    per_bucket = with_bucket.groupBy("__b").agg(F.max(value).alias("__bm"))
    # At most ``buckets`` rows, so the ordered window over them is small.
    earlier = per_bucket.withColumn(
        "__before", F.max("__bm").over(
            Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__b", "__before")
    inside = Window.partitionBy("__b").orderBy(seq).rangeBetween(
        Window.unboundedPreceding, -1)
    return (with_bucket.join(F.broadcast(earlier), "__b", "left")
            .withColumn(out, F.greatest(F.col("__before"),
                                        F.max(value).over(inside)))
            .drop("__b", "__before"))

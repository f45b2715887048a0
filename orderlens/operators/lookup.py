"""Dictionary lookups as joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_from_lookup(df: DataFrame, value: Column, out: str,
                        lookup: DataFrame, key_col: str,
                        mapped_col: str) -> DataFrame:
    """Set ``out`` to ``lookup.mapped_col`` where ``value`` equals
    ``lookup.key_col`` exactly, else to ``value`` itself (null stays null).

    ``lookup`` must be unique on ``key_col``. It is a plain left join: the
    planner broadcasts the lookup when its size is below
    ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks real sizes),
    and falls back to a shuffle join when a lookup is large, so no size is
    assumed here.
    """
    lk = lookup.select(F.col(key_col).alias("__lk_key"),
                       F.col(mapped_col).alias("__lk_val"))
    joined = df.withColumn("__lk_in", value).join(
        lk, F.col("__lk_in") == F.col("__lk_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__lk_val"),
                                             F.col("__lk_in"))) \
        .drop("__lk_in", "__lk_key", "__lk_val")

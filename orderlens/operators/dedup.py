"""Keep one row per key, chosen by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | Sequence[str],
               order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that sorts first on ``order_by``
    (ascending, nulls first). Rows tied on ``order_by`` must be copies.

    Written as ``row_number() = 1``. Spark turns it into a window group
    limit that already keeps only the first row per key inside each input
    task before the shuffle, so a key repeated a million times is cut down
    map-side and never sorted whole in one task; columns a caller does not
    use are pruned from the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first()
                                            for c in order_by])
    return df.withColumn("__rn", F.row_number().over(w)) \
        .where(F.col("__rn") == 1).drop("__rn")

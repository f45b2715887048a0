"""Idempotent micro-batch sinks.

Each micro-batch writes its output into its own ``batch_id=N`` partition
with overwrite, so a batch that Spark replays after a failure replaces
exactly what its first attempt wrote. Tables keyed by an id are read back
by taking, per key, the row of the latest batch (merge on read); additive
tables are read back by summing their per-batch deltas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``table/batch_id=N`` (overwrite)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All batches written so far, with their ``batch_id`` column."""
    return spark.read.option("basePath", table).parquet(table)


def latest_per_key(spark: SparkSession, table: str, key: str,
                   columns: Sequence[str]) -> DataFrame:
    """Per ``key`` the row written by the latest batch (upsert semantics).

    A ``max_by`` aggregate combines map-side, so a key updated in many
    batches is reduced inside each task before the shuffle.
    """
    rows = read_batches(spark, table)
    best = rows.groupBy(key).agg(F.max_by(
        F.struct(*[c for c in columns if c != key]), "batch_id").alias("r"))
    return best.select(key, "r.*").select(*columns)

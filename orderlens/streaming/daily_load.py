"""Per load day and company: rows arriving, distinct orders and late rows,
kept current as the order feed streams in.

A row is late when its ``loaded_at`` is earlier than the latest ``loaded_at`` of
any row with a smaller ``ingest_seq``. Files may arrive in any order and several
at once, so a later file can make an earlier row late. Each micro-batch therefore
only appends its rows to a log, and lateness is decided over the whole log, by a
distributed running maximum, when the totals are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.scan import max_before
from orderlens.plans.orders import conform_company
from orderlens.sources.tables import ORDER_FEED, stream_files
from orderlens.streaming.sinks import write_batch

DAILY_COLUMNS = ("load_date", "company", "rows", "distinct_orders",
                 "late_rows")

def daily_paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"log": f"{base}/row_log", "checkpoint": f"{base}/_checkpoint"}


def daily_totals(log: DataFrame, buckets: int) -> DataFrame:
    """Totals of logged rows (order_id, ingest_seq, loaded_at, company)."""
    ranked = max_before(log, "ingest_seq", "loaded_at", "__max_before", buckets)
    late = F.coalesce(F.col("loaded_at") < F.col("__max_before"), F.lit(False))
    return ranked.groupBy(F.to_date("loaded_at").alias("load_date"), "company").agg(
        F.count("*").alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(late).alias("late_rows"))


def run_daily_load_stream(spark: SparkSession, source: str,
                          brand_alias: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Log every feed file now in ``source`` and stop (``availableNow``);
    a later run continues from the checkpoint."""
    paths = daily_paths(out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = conform_company(batch.select(
            "order_id", "ingest_seq", "loaded_at", "company"), brand_alias)
        write_batch(rows, paths["log"], batch_id)

    query = (stream_files(spark, ORDER_FEED, source, max_files_per_trigger)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_load(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(daily_paths(out_dir)["log"])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return daily_totals(log, buckets).select(*DAILY_COLUMNS)

"""Land the customer feedback feed incrementally, each order once.

Copies of an order are equal, so streaming ``dropDuplicates`` on
``order_id`` keeps the first copy seen and remembers the id in checkpointed
state; replays and restarts land nothing twice. Each micro-batch writes
its new orders, with brand and flags conformed, to its own batch partition.
Order frequency is a per-customer count over everything landed so far, so
it is computed when the table is read: a customer's count changes with
every batch that brings one of their orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import yes_flag
from orderlens.plans.customers import with_order_frequency
from orderlens.plans.orders import conform_company
from orderlens.sources.tables import FEEDBACK_FEED, stream_files
from orderlens.streaming.sinks import read_batches, write_batch

LANDED_COLUMNS = ("order_id", "customer_id", "company", "service_rating",
                  "had_delay", "had_refund")
FEEDBACK_STREAM_COLUMNS = (*LANDED_COLUMNS, "order_frequency", "is_at_risk")


def landed_rows(rows: DataFrame, brand_alias: DataFrame) -> DataFrame:
    return conform_company(rows, brand_alias, col="platform").select(
        "order_id", "customer_id", "company",
        F.col("service_rating").cast("double").alias("service_rating"),
        yes_flag(F.col("delivery_delay")).alias("had_delay"),
        yes_flag(F.col("refund_requested")).alias("had_refund"))


def feedback_paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"landed": f"{base}/landed", "checkpoint": f"{base}/_checkpoint"}


def run_feedback_stream(spark: SparkSession, source: str,
                        brand_alias: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Land every feedback file now in ``source`` and stop."""
    paths = feedback_paths(out_dir)
    alias = brand_alias.cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(landed_rows(batch, alias), paths["landed"], batch_id)

    feed = stream_files(spark, FEEDBACK_FEED, source, max_files_per_trigger)
    query = (feed.dropDuplicates(["order_id"]).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed_feedback(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed customer orders with frequency and at-risk flag as of now."""
    landed = read_batches(spark, feedback_paths(out_dir)["landed"]) \
        .select(*LANDED_COLUMNS)
    at_risk = ((F.col("order_frequency") <= 2)
               & ((F.col("had_refund") == 1) | (F.col("had_delay") == 1)))
    return with_order_frequency(landed).withColumn(
        "is_at_risk", F.when(at_risk, 1).otherwise(0)) \
        .select(*FEEDBACK_STREAM_COLUMNS)

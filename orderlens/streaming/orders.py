"""The order feed as a stream: keep each order once, clean it, and keep
per-company totals current.

Rows can arrive late and an order can be re-sent; the row that counts is
the order's earliest load (smallest ``ingest_seq``), whenever it arrives.

Each micro-batch takes its earliest row of each order and compares it with
the row that the order table holds. Only rows that are earlier, or of new
orders, go on. They

* are upserted, cleaned, into the order table (latest batch wins per order
  on read), each with what the KPIs counted for the order before, and
* add signed per-company deltas (orders, revenue, slow orders) to the KPI
  table, one small row per company per batch; a row that is replaced counts
  with the sign -1.

The checkpoint records which files were read. A batch that runs again after
a failure sees only the batches before it and replaces its own output, so a
restart neither loses nor repeats an order, and the result does not depend on
how the feed is cut into micro-batches. Each batch reads five columns of the
order table, so large batches cost less than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.bands import (delivery_speed_band, distance_band,
                                       order_value_band)
from orderlens.functions.numeric import half_up
from orderlens.functions.text import yes_flag
from orderlens.plans.orders import DISCOUNT_TRUE, conform_city, conform_company
from orderlens.sources.tables import ORDER_FEED, stream_files
from orderlens.streaming.sinks import latest_per_key, read_batches, write_batch

# Minutes above which a delivery counts as slow.
SLOW_MINUTES = 30

STREAM_ORDER_COLUMNS = (
    "order_id", "loaded_at", "company", "city", "customer_age", "order_value",
    "delivery_time_min", "distance_km", "items_count", "product_category",
    "payment_method", "customer_rating", "is_discounted",
    "delivery_partner_rating", "order_value_bucket", "delivery_speed_bucket",
    "distance_bucket", "revenue_per_km")

# What the KPIs count of an order.
KPI_COLUMNS = ("company", "order_value", "delivery_time_min")


def with_key(rows: DataFrame) -> DataFrame:
    """Add the key of orders, in which a null order_id equals another: two plain columns,
    so that one shuffle serves the choice of rows and the join."""
    return rows.withColumns({"id_or_0": F.coalesce("order_id", F.lit(0)),
                             "no_id": F.col("order_id").isNull()})


KEY = ["id_or_0", "no_id"]


def earliest_rows(feed: DataFrame) -> DataFrame:
    """The row of each order with the smallest ingest_seq; nulls come last."""
    first = Window.partitionBy(*KEY).orderBy(F.col("ingest_seq").asc_nulls_last())
    return with_key(feed).withColumn("nth", F.row_number().over(first)) \
        .where("nth = 1").drop("nth")


def changed_orders(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Those of the cleaned ``rows`` that count from now on, with ``old``: what the
    KPIs counted for the order before, null for a new order.

    ``stored`` has the batches written before, None if there are none.
    """
    if stored is None:
        return rows.drop(*KEY).withColumn("old", F.lit(None).cast(
            rows.select(F.struct(*KPI_COLUMNS).alias("old")).schema["old"].dataType))
    last = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    held = with_key(stored.select("order_id", "ingest_seq", "batch_id", *KPI_COLUMNS)) \
        .withColumn("nth", F.row_number().over(last)).where("nth = 1").select(
            *KEY, F.struct("ingest_seq", F.struct(*KPI_COLUMNS).alias("old")).alias("held"))
    seq, before = F.col("ingest_seq"), F.col("held.ingest_seq")
    return rows.join(held, KEY, "left").where(
        F.col("held").isNull() | (seq < before) | (before.isNull() & seq.isNotNull())) \
        .select(*[c for c in rows.columns if c not in KEY], F.col("held.old").alias("old"))


def clean_order_rows(rows: DataFrame, brand_alias: DataFrame) -> DataFrame:
    """Clean single order rows without global statistics: brand and city
    conformed, discount flag parsed, bands and revenue per km from the
    row's own values (null in, null out)."""
    rpk = F.when(F.col("order_value").isNull(), F.lit(None)) \
        .when(F.col("distance_km") == 0, F.lit(0)) \
        .otherwise(half_up(F.col("order_value") / F.col("distance_km"), 2))
    return conform_company(rows, brand_alias).withColumns({
        "loaded_at": F.col("loaded_at").cast("timestamp"),
        "city": conform_city(F.col("city")),
        "is_discounted": yes_flag(F.col("discount_applied"), DISCOUNT_TRUE),
        "order_value_bucket": order_value_band(F.col("order_value")),
        "delivery_speed_bucket": delivery_speed_band(
            F.col("delivery_time_min")),
        "distance_bucket": distance_band(F.col("distance_km")),
        "revenue_per_km": rpk.cast(T.DecimalType(10, 2)),
    }).select(*STREAM_ORDER_COLUMNS, "ingest_seq", *KEY)


def company_deltas(changes: DataFrame) -> DataFrame:
    """Signed per-company changes of orders, revenue and slow orders."""
    sign = F.col("sign")
    new = changes.select(F.lit(1).alias("sign"), *KPI_COLUMNS)
    gone = changes.where("old is not null").select(F.lit(-1).alias("sign"), "old.*")
    return new.union(gone).groupBy("company").agg(
        F.sum(sign).cast("long").alias("orders"),
        F.sum(F.when(F.col("order_value").isNotNull(),
                     sign * F.col("order_value"))).alias("revenue"),
        F.sum(F.when(F.col("delivery_time_min") > SLOW_MINUTES, sign)
              .otherwise(0)).cast("long").alias("slow_orders"))


def order_stream_paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"orders": f"{base}/orders", "kpis": f"{base}/company_kpis",
            "checkpoint": f"{base}/_checkpoint"}


def run_order_stream(spark: SparkSession, source: str, brand_alias: DataFrame,
                     out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every feed file now in ``source`` (``availableNow``) and stop.

    Running it again later picks up only files that arrived since; the
    checkpoint under ``out_dir`` records progress.
    """
    paths = order_stream_paths(out_dir)
    alias = brand_alias.cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(batch.sparkSession, paths["orders"]).where(
            F.col("batch_id") < batch_id) if batch_id else None
        changes = changed_orders(clean_order_rows(earliest_rows(batch), alias), stored)
        write_batch(changes, paths["orders"], batch_id)
        written = batch.sparkSession.read.schema(changes.schema).parquet(
            f"{paths['orders']}/batch_id={batch_id}")
        write_batch(company_deltas(written), paths["kpis"], batch_id)

    feed = stream_files(spark, ORDER_FEED, source, max_files_per_trigger)
    query = (feed.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_stream_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned order table as the stream has built it so far."""
    return latest_per_key(spark, order_stream_paths(out_dir)["orders"],
                          "order_id", STREAM_ORDER_COLUMNS)


def read_company_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-company KPIs: the sum of all batches' deltas."""
    deltas = read_batches(spark, order_stream_paths(out_dir)["kpis"])
    totals = deltas.groupBy("company").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("slow_orders").alias("slow_orders"))
    return totals.where(F.col("orders") > 0).select(
        "company", "orders", "revenue", "slow_orders",
        half_up(F.lit(100) * F.col("slow_orders") / F.col("orders"), 2)
        .cast("double").alias("slow_order_pct"))

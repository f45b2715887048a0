"""Apply the order feed to a target order table in daily batches by merge.

Each calendar day (UTC) of ``loaded_at`` is one batch. Merging a batch inserts
orders the target lacks and replaces a stored order when the batch brings a row
with a smaller ``ingest_seq``; anything else is ignored. So the order of the
batches does not matter and re-applying one changes nothing, and a run merges all
pending days in one pass.

A log keeps the number of rows and a checksum of each day that was merged. A day is
pending while the feed has no entry with the same rows, so rows that arrive after
their day was applied are merged by the next run, whether the feed repeats the
earlier ones or not.

The target is stored as numbered versions: a run reads the last version, writes
the next one and then records its days. A version that a failed run left behind
is overwritten. With a table format that supports ``MERGE INTO`` (Delta Lake,
Iceberg) the same rule becomes one MERGE statement that rewrites only the files
holding the keys concerned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import yes_flag
from orderlens.operators.dedup import keep_first
from orderlens.plans.orders import DISCOUNT_TRUE, conform_city, conform_company
from orderlens.sources.sinks import path_exists

TARGET_COLUMNS = (
    "order_id", "ingest_seq", "company", "city", "customer_age",
    "order_value", "delivery_time_min", "distance_km", "items_count",
    "product_category", "payment_method", "customer_rating", "is_discounted",
    "delivery_partner_rating")


LOG = "day date, rows long, checksum decimal(38,0), version int"


def checksum(rows: DataFrame) -> Column:
    """Sum of the rows' hashes, the same in whatever order they come."""
    return F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")) \
        .cast("decimal(38,0)").alias("checksum")


def target_rows(feed_rows: DataFrame, brand_alias: DataFrame) -> DataFrame:
    """Feed rows in target layout: brand, city and discount flag conformed,
    other columns unchanged (nulls kept)."""
    return conform_company(feed_rows, brand_alias).withColumns({
        "city": conform_city(F.col("city")),
        "is_discounted": yes_flag(F.col("discount_applied"), DISCOUNT_TRUE),
    }).select(*TARGET_COLUMNS)


def merge_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target after merging ``batch``: per order the row with the smallest
    ingest_seq among the stored one and the batch's."""
    return keep_first(target.unionByName(batch), "order_id", ["ingest_seq"])


def apply_daily_batches(spark: SparkSession, feed: DataFrame,
                        brand_alias: DataFrame, target_dir: str) -> DataFrame:
    """Apply every day of ``feed`` that the target under ``target_dir`` lacks or
    holds in part; returns the final target with ``batches_applied``."""
    base = target_dir.rstrip("/")
    log_path = f"{base}/_applied"
    log = (spark.read.parquet(log_path) if path_exists(spark, log_path) else
           spark.createDataFrame([], LOG))
    version = log.agg(F.max("version")).first()[0] or 0
    dated = feed.withColumn("day", F.to_date("loaded_at"))
    pending = (dated.groupBy("day").agg(F.count("*").alias("rows"), checksum(feed))
               .join(log, ["day", "rows", "checksum"], "left_anti")
               .select("day", "rows", "checksum").collect())  # one row for each day
    target = (spark.read.parquet(f"{base}/v={version}") if version
              else target_rows(feed.limit(0), brand_alias))
    if pending:
        version += 1
        batch = dated.where(F.col("day").isin([x["day"] for x in pending]))
        merge_batch(target, target_rows(batch.drop("day"), brand_alias)) \
            .write.mode("overwrite").parquet(f"{base}/v={version}")
        spark.createDataFrame([(*x, version) for x in pending], log.schema) \
            .coalesce(1).write.mode("append").parquet(log_path)
        target = spark.read.parquet(f"{base}/v={version}")
    days = {r[0] for r in log.select("day").distinct().collect()}
    return target.withColumn("batches_applied", F.lit(
        len(days | {x["day"] for x in pending})).cast("long"))

"""Cleaning of the customer feedback feed into customer orders.

Copies of an order are exact, so one row per order is a ``distinct`` after
the corrupt date column is dropped (a hash aggregate that combines
map-side). Order frequency is a per-customer count joined back: the
aggregate is tiny per customer and AQE either broadcasts it or splits a
customer that holds a large share of rows across tasks (skew join), which a
``count() over (partition by customer_id)`` window could not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.bands import order_value_band
from orderlens.functions.text import yes_flag
from orderlens.operators.impute import fill_with_median
from orderlens.plans.orders import conform_company
from orderlens.sources.tables import read_table

# Measures whose nulls are filled with the column median.
IMPUTED_COLUMNS = ("service_rating", "order_value", "delivery_time_min")

CUSTOMER_ORDER_COLUMNS = (
    "order_id", "customer_id", "company", "delivery_time_min",
    "product_category", "order_value", "customer_feedback", "service_rating",
    "had_delay", "had_refund", "order_frequency", "refund_rate",
    "is_satisfied", "is_at_risk", "order_value_bucket")


def dedup_feedback(feed: DataFrame) -> DataFrame:
    """Drop the corrupt date and keep one row per order (copies are equal)."""
    return feed.drop("order_datetime").distinct()


def with_order_frequency(df: DataFrame) -> DataFrame:
    """order_frequency = rows of the same customer; null for null ids.

    Rows without a customer look for a key that no customer has, each its own, so they
    spread over all tasks of the join."""
    key = F.coalesce("customer_id", F.concat(F.lit("\0"), "order_id"))
    freq = df.where(F.col("customer_id").isNotNull()) \
        .groupBy(F.col("customer_id").alias("__customer")) \
        .agg(F.count(F.lit(1)).alias("order_frequency"))
    return df.join(freq, key == F.col("__customer"), "left").drop("__customer")


def clean_customer_orders(feed: DataFrame, brand_alias: DataFrame) -> DataFrame:
    """The cleaned customer-order table (one row per order_id)."""
    kept = fill_with_median(dedup_feedback(feed), IMPUTED_COLUMNS)
    flagged = conform_company(kept, brand_alias, col="platform") \
        .withColumns({
            "had_delay": yes_flag(F.col("delivery_delay")),
            "had_refund": yes_flag(F.col("refund_requested")),
        })
    freq = with_order_frequency(flagged)
    at_risk = ((F.col("order_frequency") <= 2)
               & ((F.col("had_refund") == 1) | (F.col("had_delay") == 1)))
    return freq.withColumns({
        "refund_rate": F.col("had_refund").cast("double"),
        "is_satisfied": F.when(F.col("service_rating") >= 4, 1).otherwise(0),
        "is_at_risk": F.when(at_risk, 1).otherwise(0),
        "order_value_bucket": order_value_band(F.col("order_value")),
    }).select(*CUSTOMER_ORDER_COLUMNS)


def clean_customer_orders_report(feed: DataFrame) -> DataFrame:
    """duplicates_removed = rows minus distinct order ids."""
    return feed.agg((F.count(F.lit(1)) - F.count_distinct("order_id"))
                    .alias("value")) \
        .select(F.lit("duplicates_removed").alias("metric"),
                F.lit("").alias("column_name"), "value")


def customer_orders_from(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned customer orders computed from the raw tables under ``base``."""
    return clean_customer_orders(read_table(spark, base, "feedback_feed"),
                                 read_table(spark, base, "brand_alias"))

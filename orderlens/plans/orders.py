"""Cleaning of the raw order feed into the order table every order KPI reads.

Steps, in order (the order matters: medians are taken after
de-duplication, the 75th percentile after imputation and rounding):

1. keep the earliest-loaded row of each order (smallest ``ingest_seq``);
2. conform the brand (trim blanks and tabs, exact alias lookup) and the city
   (trim, title case, null -> 'Unknown');
3. fill nulls in seven measures with the column median over kept rows;
4. type: whole numbers truncate, money/time/distance round to 2 decimals
   half away from zero, ratings to decimal(3,2); parse the discount flag;
5. derive value/speed/distance bands, revenue per km and the high-value flag.

Global statistics (medians, P75) are scalar subqueries of the same plan:
one aggregate pass each, no join and nothing pulled to the driver. Unused
outputs are pruned by Catalyst, so a KPI that reads two columns does not pay
for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.bands import (delivery_speed_band, distance_band,
                                       order_value_band)
from orderlens.functions.numeric import dec, from_float
from orderlens.functions.text import title_case, trim_blanks, yes_flag
from orderlens.operators.dedup import keep_first
from orderlens.operators.impute import fill_with_median, scalar_of
from orderlens.operators.lookup import replace_from_lookup
from orderlens.sources.tables import read_table

# Measures whose nulls are filled with the column median.
IMPUTED_COLUMNS = ("order_value", "delivery_time_min", "distance_km",
                   "customer_age", "items_count", "customer_rating",
                   "delivery_partner_rating")

# Text values of discount_applied that mean "discounted".
DISCOUNT_TRUE = ("1", "yes", "true")

ORDER_COLUMNS = (
    "order_id", "company", "city", "customer_age", "order_value",
    "delivery_time_min", "distance_km", "items_count", "product_category",
    "payment_method", "customer_rating", "is_discounted",
    "delivery_partner_rating", "order_value_bucket", "delivery_speed_bucket",
    "distance_bucket", "revenue_per_km", "is_high_value")

BUCKET_COLUMNS = ("order_id", "order_value_bucket", "delivery_speed_bucket",
                  "distance_bucket", "revenue_per_km", "is_high_value")


def conform_company(df: DataFrame, brand_alias: DataFrame,
                    col: str = "company", out: str = "company") -> DataFrame:
    """Trim blanks/tabs, then map exact alias spellings to the brand name;
    unknown names stay trimmed and null stays null."""
    return replace_from_lookup(df, trim_blanks(F.col(col)), out, brand_alias,
                               "raw_name", "company")


def conform_city(col: F.Column) -> F.Column:
    """Trim, title-case; null becomes 'Unknown' (empty stays empty)."""
    return F.coalesce(title_case(trim_blanks(col)), F.lit("Unknown"))


def round_money(col: F.Column, precision: int) -> F.Column:
    """Half-away-from-zero rounding to 2 decimals of a double that holds at
    most 6 decimals, as decimal(precision, 2)."""
    return F.round(dec(col, 24, 6), 2).cast(T.DecimalType(precision, 2))


def dedup_orders(feed: DataFrame) -> DataFrame:
    """One row per order_id: its earliest load (smallest ingest_seq)."""
    return keep_first(feed, "order_id", ["ingest_seq"])


def with_buckets(df: DataFrame) -> DataFrame:
    """Add bands, revenue per km and the high-value flag to typed orders."""
    p75 = scalar_of(
        df.agg(F.percentile(F.col("order_value").cast("double"), 0.75)
               .alias("p75")), "p75")
    rpk = F.when(F.col("distance_km") == 0, F.lit(0)).otherwise(
        F.round(F.col("order_value") / F.col("distance_km"), 2))
    return df.withColumns({
        "order_value_bucket": order_value_band(F.col("order_value")),
        "delivery_speed_bucket": delivery_speed_band(F.col("delivery_time_min")),
        "distance_bucket": distance_band(F.col("distance_km")),
        "revenue_per_km": rpk.cast(T.DecimalType(10, 2)),
        "is_high_value": F.when(F.col("order_value") > from_float(p75), 1)
                          .otherwise(0),
    })


def clean_orders(feed: DataFrame, brand_alias: DataFrame) -> DataFrame:
    """The cleaned order table (one row per order_id)."""
    kept = fill_with_median(dedup_orders(feed), IMPUTED_COLUMNS)
    filled = conform_company(kept, brand_alias) \
        .withColumn("city", conform_city(F.col("city")))
    typed = filled.select(
        "order_id", "company", "city",
        F.col("customer_age").cast("int").alias("customer_age"),
        round_money(F.col("order_value"), 10).alias("order_value"),
        round_money(F.col("delivery_time_min"), 6).alias("delivery_time_min"),
        round_money(F.col("distance_km"), 6).alias("distance_km"),
        F.col("items_count").cast("int").alias("items_count"),
        "product_category", "payment_method",
        dec(F.col("customer_rating"), 3, 2).alias("customer_rating"),
        yes_flag(F.col("discount_applied"), DISCOUNT_TRUE).alias("is_discounted"),
        dec(F.col("delivery_partner_rating"), 3, 2)
        .alias("delivery_partner_rating"))
    return with_buckets(typed).select(*ORDER_COLUMNS)


def order_buckets(orders: DataFrame) -> DataFrame:
    """Derived band columns of cleaned orders, keyed by order_id."""
    return orders.select(*BUCKET_COLUMNS)


def clean_orders_report(feed: DataFrame) -> DataFrame:
    """Cleaning outcome as (metric, column_name, value) rows: duplicates
    removed and, per imputed column, nulls filled after de-duplication."""
    kept = dedup_orders(feed)
    dup = feed.agg((F.count(F.lit(1)) - F.count_distinct("order_id"))
                   .alias("value")) \
        .select(F.lit("duplicates_removed").alias("metric"),
                F.lit("").alias("column_name"), "value")
    nulls = kept.agg(*[F.count_if(F.col(c).isNull()).alias(c)
                       for c in IMPUTED_COLUMNS])
    filled = nulls.unpivot([], list(IMPUTED_COLUMNS), "column_name", "value") \
        .select(F.lit("filled").alias("metric"), "column_name", "value")
    return dup.unionByName(filled)


# ---- (spark, base) entry points --------------------------------------------

def orders_from(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned orders computed from the raw tables under ``base``."""
    return clean_orders(read_table(spark, base, "order_feed"),
                        read_table(spark, base, "brand_alias"))


def order_buckets_from(spark: SparkSession, base: str) -> DataFrame:
    return order_buckets(orders_from(spark, base))

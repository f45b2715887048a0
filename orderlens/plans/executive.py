"""Executive KPIs over cleaned orders: load check, market share, revenue,
delivery, city, payment, value tier and rating figures per company.

Every query groups the order table once (partial aggregation map-side, one
shuffle on the group key); shares and ranks are windows over the few
aggregated rows, never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import half_up, mean_exact, pct_of
from orderlens.operators.shares import rank_desc, share_exact, share_pct
from orderlens.plans.measures import (HIGH_RATING, avg_r, count_where,
                                      pct_r, percentile_r, rate_pct,
                                      revenue_m, rows, slow, when_flag)
from orderlens.plans.orders import orders_from

# Reference SQL (DuckDB, raw tables as views) for the company-level KPIs.
# It restates the cleaning steps these KPIs depend on: the earliest load of
# each order, the brand trimmed of blanks and tabs and mapped through the
# alias table, and delivery time filled with its median and rounded.
CLEAN_ORDER_CTE_SQL = """
WITH kept AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
), conformed AS (
    SELECT coalesce(b.company, trim(k.company, ' ' || chr(9))) AS company,
           k.payment_method,
           round(coalesce(k.delivery_time_min,
                          (SELECT median(delivery_time_min) FROM kept)), 2)
               AS delivery_time_min
    FROM kept k
    LEFT JOIN brand_alias b ON b.raw_name = trim(k.company, ' ' || chr(9))
)
"""

COMPANY_ROW_COUNTS_SQL = CLEAN_ORDER_CTE_SQL + """
SELECT company, count(*) AS total_orders FROM conformed GROUP BY company
"""

MARKET_SHARE_SQL = CLEAN_ORDER_CTE_SQL + """
SELECT company, count(*) AS total_orders,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS market_share_pct
FROM conformed GROUP BY company
"""

PAYMENT_MIX_SQL = CLEAN_ORDER_CTE_SQL + """
SELECT company, payment_method, count(*) AS orders,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY company), 2)
           AS pct_of_company
FROM conformed GROUP BY company, payment_method
"""

DELIVERY_KPIS_SQL = CLEAN_ORDER_CTE_SQL + """
SELECT company, count(*) AS total_orders,
       round(avg(delivery_time_min), 2) AS avg_delivery_min,
       round(quantile_cont(delivery_time_min, 0.5), 2) AS p50_delivery_min,
       round(quantile_cont(delivery_time_min, 0.9), 2) AS p90_delivery_min,
       count(*) FILTER (WHERE delivery_time_min > 30) AS slow_orders,
       round(100.0 * count(*) FILTER (WHERE delivery_time_min > 30)
             / count(*), 2) AS slow_order_pct
FROM conformed GROUP BY company
"""


def known_city() -> F.Column:
    return F.col("city") != "Unknown"


def company_row_counts(orders: DataFrame) -> DataFrame:
    """Cleaned orders per company (null company is its own group)."""
    return orders.groupBy("company").agg(rows().alias("total_orders"))


def market_share(orders: DataFrame) -> DataFrame:
    """Each company's share of all cleaned orders."""
    return company_row_counts(orders).withColumn(
        "market_share_pct", share_pct("total_orders"))


def revenue_aov(orders: DataFrame) -> DataFrame:
    """Revenue, mean and median order value and discount rate per company."""
    return orders.groupBy("company").agg(
        rows().alias("total_orders"),
        revenue_m().alias("revenue_millions"),
        avg_r("order_value").alias("avg_order_value"),
        percentile_r("order_value", 0.5).alias("median_order_value"),
        count_where(F.col("is_discounted") == 1).alias("discounted_orders"),
        rate_pct("is_discounted").alias("discount_rate_pct"))


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Mean, median, P90 delivery time and slow-order share per company."""
    return orders.groupBy("company").agg(
        rows().alias("total_orders"),
        avg_r("delivery_time_min").alias("avg_delivery_min"),
        percentile_r("delivery_time_min", 0.5).alias("p50_delivery_min"),
        percentile_r("delivery_time_min", 0.9).alias("p90_delivery_min"),
        count_where(slow()).alias("slow_orders"),
        pct_r(count_where(slow()), rows()).alias("slow_order_pct"))


def city_revenue(orders: DataFrame) -> DataFrame:
    """Per company and city (city not 'Unknown'): orders, revenue, value,
    delivery time, rating and the city's revenue rank in its company."""
    agg = orders.where(known_city()).groupBy("company", "city").agg(
        rows().alias("total_orders"),
        F.sum("order_value").alias("__revenue"),
        revenue_m().alias("revenue_millions"),
        avg_r("order_value").alias("avg_order_value"),
        avg_r("delivery_time_min").alias("avg_delivery_min"),
        avg_r("customer_rating").alias("avg_rating"))
    return agg.withColumn("city_rank",
                          rank_desc(F.col("__revenue"), ["company"])) \
        .drop("__revenue")


def payment_mix(orders: DataFrame) -> DataFrame:
    """Mix of payment methods within each company."""
    return orders.groupBy("company", "payment_method") \
        .agg(rows().alias("orders")) \
        .withColumn("pct_of_company", share_pct("orders", ["company"]))


def value_tier_mix(orders: DataFrame) -> DataFrame:
    """Orders and mean value per order-value band within each company."""
    return orders.where(F.col("order_value_bucket").isNotNull()) \
        .groupBy("company", "order_value_bucket").agg(
            rows().alias("orders"),
            avg_r("order_value").alias("avg_order_value_in_bucket")) \
        .withColumn("pct_of_company", share_pct("orders", ["company"]))


def rating_kpis(orders: DataFrame) -> DataFrame:
    """Rating means and the share of highly rated orders per company."""
    high = F.col("customer_rating") >= HIGH_RATING
    return orders.groupBy("company").agg(
        rows().alias("total_orders"),
        avg_r("customer_rating", 3).alias("avg_customer_rating"),
        avg_r("delivery_partner_rating", 3).alias("avg_partner_rating"),
        count_where(high).alias("high_rated_orders"),
        pct_r(count_where(high), rows()).alias("high_rating_pct"))


def executive_scorecard(orders: DataFrame) -> DataFrame:
    """One row per company with the headline KPIs side by side."""
    high = F.col("customer_rating") >= HIGH_RATING
    agg = orders.groupBy("company").agg(
        rows().alias("total_orders"),
        revenue_m().alias("revenue_m"),
        avg_r("order_value").alias("aov"),
        avg_r("delivery_time_min").alias("avg_delivery_min"),
        avg_r("customer_rating").alias("avg_rating"),
        rate_pct("is_discounted").alias("discount_pct"),
        pct_r(count_where(high), rows()).alias("satisfaction_pct"))
    return agg.withColumn("market_share_pct", share_pct("total_orders")) \
        .select("company", "total_orders", "revenue_m", "aov",
                "avg_delivery_min", "avg_rating", "discount_pct",
                "market_share_pct", "satisfaction_pct")


def discount_aov_uplift(orders: DataFrame) -> DataFrame:
    """Mean order value of discounted against full-price orders."""
    agg = orders.groupBy("company").agg(
        rate_pct("is_discounted").alias("discount_rate_pct"),
        mean_exact(when_flag("is_discounted", 1)).alias("__disc"),
        mean_exact(when_flag("is_discounted", 0)).alias("__full"))
    return agg.select(
        "company", "discount_rate_pct",
        half_up(F.col("__disc"), 2).alias("avg_discounted_aov"),
        half_up(F.col("__full"), 2).alias("avg_full_price_aov"),
        half_up(F.col("__disc") - F.col("__full"), 2).alias("aov_uplift"))


def hot_city_share(orders: DataFrame) -> DataFrame:
    """Share of all orders and revenue per city, to show concentration."""
    agg = orders.groupBy("city").agg(rows().alias("orders"),
                                     F.sum("order_value").alias("__rev"))
    return agg.select(
        "city", "orders", F.col("__rev").cast("double").alias("revenue"),
        half_up(pct_of(F.col("orders"),
                       F.sum("orders").over(Window.partitionBy())), 4)
        .alias("order_share_pct"),
        half_up(share_exact(F.col("__rev")) * 100, 4)
        .alias("revenue_share_pct"),
        rank_desc(F.col("orders")).alias("city_rank"))


# ---- (spark, base) entry points --------------------------------------------

def company_row_counts_from(spark: SparkSession, base: str) -> DataFrame:
    return company_row_counts(orders_from(spark, base))


def market_share_from(spark: SparkSession, base: str) -> DataFrame:
    return market_share(orders_from(spark, base))


def revenue_aov_from(spark: SparkSession, base: str) -> DataFrame:
    return revenue_aov(orders_from(spark, base))


def delivery_kpis_from(spark: SparkSession, base: str) -> DataFrame:
    return delivery_kpis(orders_from(spark, base))


def city_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    return city_revenue(orders_from(spark, base))


def payment_mix_from(spark: SparkSession, base: str) -> DataFrame:
    return payment_mix(orders_from(spark, base))


def value_tier_mix_from(spark: SparkSession, base: str) -> DataFrame:
    return value_tier_mix(orders_from(spark, base))


def rating_kpis_from(spark: SparkSession, base: str) -> DataFrame:
    return rating_kpis(orders_from(spark, base))


def executive_scorecard_from(spark: SparkSession, base: str) -> DataFrame:
    return executive_scorecard(orders_from(spark, base))


def discount_aov_uplift_from(spark: SparkSession, base: str) -> DataFrame:
    return discount_aov_uplift(orders_from(spark, base))


def hot_city_share_from(spark: SparkSession, base: str) -> DataFrame:
    return hot_city_share(orders_from(spark, base))

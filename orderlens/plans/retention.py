"""Customer retention over cleaned customer orders: overview, rule
segments, refund and delay impact, rating distribution, at-risk triggers,
category refund rates, the delay × refund matrix, distinct customers, and
the value-tier view that joins order tiers to company retention rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.bands import ORDER_VALUE_LABELS, band_order
from orderlens.functions.numeric import half_up, mean_exact, pct_of
from orderlens.operators.shares import share_pct
from orderlens.plans.customers import customer_orders_from
from orderlens.plans.measures import avg_r, count_where, pct_r, rows
from orderlens.plans.orders import orders_from

# Rule segments, first rule that holds: (label, min order_frequency,
# rating test). A null frequency falls through to the default.
SEGMENT_RULES = (
    ("Champions", 5, lambda r: r >= 4),
    ("Loyals", 3, lambda r: r >= 3),
    ("At-Risk", 2, lambda r: r < 3),
)
SEGMENT_DEFAULT = "Occasional"

# Delay × refund experience cells.
EXPERIENCE_TYPES = {(0, 0): "1. Neither", (1, 0): "2. Delay Only",
                    (0, 1): "3. Refund Only", (1, 1): "4. Both"}


def _freq_mean(dp: int = 2) -> F.Column:
    """Mean of non-null order_frequency (null when none)."""
    return half_up(mean_exact(F.col("order_frequency"), 0), dp)


def retention_overview(co: DataFrame) -> DataFrame:
    """Records, rating, refunds, delays, repeat rate, frequency per company."""
    repeat = F.col("order_frequency") > 1
    return co.groupBy("company").agg(
        rows().alias("total_records"),
        avg_r("service_rating").alias("avg_rating"),
        F.sum("had_refund").cast("long").alias("total_refunds"),
        F.sum("had_delay").cast("long").alias("total_delays"),
        count_where(repeat).alias("repeat_customers"),
        pct_r(count_where(repeat), rows()).alias("repeat_rate_pct"),
        _freq_mean().alias("avg_order_frequency"))


def segment_of(freq: F.Column, rating: F.Column) -> F.Column:
    expr = None
    for label, min_freq, rating_ok in SEGMENT_RULES:
        cond = (freq >= min_freq) & rating_ok(rating)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SEGMENT_DEFAULT)


def customer_segments(co: DataFrame) -> DataFrame:
    """Rule-based segments by frequency and service rating per company."""
    return co.withColumn("segment", segment_of(F.col("order_frequency"),
                                               F.col("service_rating"))) \
        .groupBy("company", "segment").agg(
            rows().alias("customers"),
            _freq_mean().alias("avg_frequency"),
            avg_r("service_rating").alias("avg_rating")) \
        .withColumn("pct_of_company", share_pct("customers", ["company"]))


def refund_impact(co: DataFrame) -> DataFrame:
    """Customers with and without a refund request, per company."""
    return co.groupBy("company", "had_refund").agg(
        rows().alias("customers"),
        _freq_mean().alias("avg_order_frequency"),
        avg_r("service_rating").alias("avg_service_rating"),
        avg_r("order_value").alias("avg_order_value"))


def delay_impact(co: DataFrame) -> DataFrame:
    """Delayed against on-time customer orders, per company."""
    return co.groupBy("company", "had_delay").agg(
        rows().alias("customers"),
        _freq_mean().alias("avg_order_frequency"),
        avg_r("service_rating").alias("avg_service_rating"))


def rating_distribution(co: DataFrame) -> DataFrame:
    """Service-rating distribution within each company."""
    return co.groupBy("company", F.col("service_rating").alias("rating")).agg(
        rows().alias("customers"),
        _freq_mean().alias("avg_order_frequency")) \
        .withColumn("pct_of_company", share_pct("customers", ["company"]))


def at_risk_triggers(co: DataFrame) -> DataFrame:
    """At-risk rate per company and the refund / delay triggers behind it."""
    risk = F.col("is_at_risk") == 1
    return co.groupBy("company").agg(
        rows().alias("total_customers"),
        count_where(risk).alias("at_risk_customers"),
        pct_r(count_where(risk), rows()).alias("at_risk_rate_pct"),
        count_where(risk & (F.col("had_refund") == 1))
        .alias("at_risk_from_refund"),
        count_where(risk & (F.col("had_delay") == 1))
        .alias("at_risk_from_delay"))


def category_refund_rate(co: DataFrame) -> DataFrame:
    """Refund rate, rating, frequency and refunds per product category."""
    return co.groupBy("product_category").agg(
        rows().alias("records"),
        pct_r(F.sum("had_refund"), F.count("refund_rate"))
        .alias("avg_refund_rate_pct"),
        avg_r("service_rating").alias("avg_service_rating"),
        _freq_mean().alias("avg_order_frequency"),
        F.sum("had_refund").cast("long").alias("total_refunds"))


def experience_type(delay: F.Column, refund: F.Column) -> F.Column:
    expr = None
    for (d, r), label in EXPERIENCE_TYPES.items():
        cond = (delay == d) & (refund == r)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def experience_matrix(co: DataFrame) -> DataFrame:
    """Two-by-two of delay and refund experience over all companies."""
    return co.withColumn("experience_type",
                         experience_type(F.col("had_delay"),
                                         F.col("had_refund"))) \
        .groupBy("experience_type").agg(
            rows().alias("customers"),
            _freq_mean().alias("avg_order_frequency"),
            avg_r("service_rating").alias("avg_service_rating"),
            avg_r("order_value").alias("avg_order_value"))


def retention_distinct_customers(co: DataFrame) -> DataFrame:
    """Distinct customers (not rows) per company and refund status, with the
    company's distinct customers over both statuses."""
    by_status = co.groupBy("company", "had_refund").agg(
        rows().alias("rows"),
        F.count_distinct("customer_id").alias("customers"))
    by_company = co.groupBy("company").agg(
        F.count_distinct("customer_id").alias("customers_any"))
    return by_status.join(by_company, by_status["company"].eqNullSafe(
        by_company["company"]), "left") \
        .select(by_status["company"], "had_refund", "rows", "customers",
                "customers_any")


def approx_distinct_customers(co: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per company.

    Each task keeps a fixed-size sketch per company; at rsd 0.5% the
    standard error stays far inside a 2% budget.
    """
    return co.groupBy("company").agg(
        rows().alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"))


def value_tier_retention(orders: DataFrame, co: DataFrame) -> DataFrame:
    """Order-value tiers of orders per company beside the company's repeat
    and at-risk rates from customer orders (0 when it has none)."""
    tiers = orders.groupBy("company", "order_value_bucket").agg(
        rows().alias("orders"),
        avg_r("order_value").alias("avg_order_value"),
        avg_r("customer_rating").alias("avg_rating"))
    rates = co.where(F.col("company").isNotNull()).groupBy("company").agg(
        pct_r(count_where(F.col("order_frequency") > 1), rows())
        .alias("repeat_rate_pct"),
        pct_r(count_where(F.col("is_at_risk") == 1), rows())
        .alias("at_risk_rate_pct"))
    joined = tiers.join(rates, "company", "left")
    return joined.select(
        "company", "order_value_bucket",
        band_order(F.col("order_value_bucket"), ORDER_VALUE_LABELS)
        .alias("tier_order"),
        "orders", "avg_order_value", "avg_rating",
        F.coalesce("repeat_rate_pct", F.lit(0.0)).alias("repeat_rate_pct"),
        F.coalesce("at_risk_rate_pct", F.lit(0.0)).alias("at_risk_rate_pct"))


# ---- (spark, base) entry points --------------------------------------------

def retention_overview_from(spark: SparkSession, base: str) -> DataFrame:
    return retention_overview(customer_orders_from(spark, base))


def customer_segments_from(spark: SparkSession, base: str) -> DataFrame:
    return customer_segments(customer_orders_from(spark, base))


def refund_impact_from(spark: SparkSession, base: str) -> DataFrame:
    return refund_impact(customer_orders_from(spark, base))


def delay_impact_from(spark: SparkSession, base: str) -> DataFrame:
    return delay_impact(customer_orders_from(spark, base))


def rating_distribution_from(spark: SparkSession, base: str) -> DataFrame:
    return rating_distribution(customer_orders_from(spark, base))


def at_risk_triggers_from(spark: SparkSession, base: str) -> DataFrame:
    return at_risk_triggers(customer_orders_from(spark, base))


def category_refund_rate_from(spark: SparkSession, base: str) -> DataFrame:
    return category_refund_rate(customer_orders_from(spark, base))


def experience_matrix_from(spark: SparkSession, base: str) -> DataFrame:
    return experience_matrix(customer_orders_from(spark, base))


def retention_distinct_customers_from(spark: SparkSession,
                                      base: str) -> DataFrame:
    return retention_distinct_customers(customer_orders_from(spark, base))


def approx_distinct_customers_from(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_customers(customer_orders_from(spark, base))


def value_tier_retention_from(spark: SparkSession, base: str) -> DataFrame:
    return value_tier_retention(orders_from(spark, base),
                                customer_orders_from(spark, base))


def customer_class_mix(co: DataFrame, occasional: int = 3,
                       regular: int = 6) -> DataFrame:
    """Occasional, regular and loyal customers per platform.

    ``occasional`` and ``regular`` are the most orders, on all platforms
    together, that a customer of these classes has placed.
    """
    frequency = F.col("order_frequency")
    segment = F.when(frequency <= occasional, "Occasional Buyer").when(
        frequency <= regular, "Regular Buyer").otherwise("Loyal Buyer")
    counts = co.where(F.col("customer_id").isNotNull()).select(
        F.col("company").alias("platform"), segment.alias("customer_segment"),
        "customer_id").distinct().groupBy("platform", "customer_segment").agg(
        rows().alias("customers"))
    whole = F.sum("customers").over(Window.partitionBy("platform"))
    return counts.withColumn("pct_of_platform", pct_r(F.col("customers"), whole))


def customer_class_mix_from(spark: SparkSession, base: str) -> DataFrame:
    return customer_class_mix(customer_orders_from(spark, base))


#: Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def feedback_refund_words(co: DataFrame) -> DataFrame:
    """Orders whose feedback has a word, and how much likelier their refund is than for
    all orders with feedback of the company (``lift``).

    An order counts once per word. Counts are added up in each task first, so words
    that nearly every order has don't load a single one.
    """
    told = co.where("customer_feedback is not null")
    words = F.transform(F.regexp_extract_all("customer_feedback", F.lit(WORD), 0), F.lower)
    rate = 100 * F.sum("had_refund") / F.count("*")
    usual = told.groupBy(F.col("company").alias("of")).agg(rate.alias("usual"))
    return told.select("company", "had_refund",
                       F.explode(F.array_distinct(words)).alias("word")) \
        .groupBy("company", "word").agg(
            F.count("*").alias("orders"), F.sum("had_refund").alias("refunds"),
            rate.alias("refund_rate_pct")) \
        .join(usual, F.col("company").eqNullSafe(F.col("of"))).select(
            "company", "word", "orders", "refunds", "refund_rate_pct",
            (F.col("refund_rate_pct") / F.nullif("usual", F.lit(0.0))).alias("lift"))


def feedback_refund_words_from(spark: SparkSession, base: str) -> DataFrame:
    return feedback_refund_words(customer_orders_from(spark, base))

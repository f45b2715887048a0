"""What customers do after an order: who they are, whether they come back, to whom
and after which experience.

A list of placed orders says who ordered and when. ``linked_orders`` attaches it to
the cleaned orders; guest orders, orders without an entry and entries without an
order are left out (``link_report`` counts them).

A single customer may hold a large share of all orders (an office, a reseller). No
window here runs over all orders of a customer: orders are first summed up by
customer and day, or ordered within a day, so what one task sorts is bounded by the
calendar.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.ranks import rows_below
from orderlens.plans.margin import (DELIVERY_COST_PER_KM, DISCOUNT_VALUE_PCT,
                                    OPS_COST_PCT)
from orderlens.plans.measures import slow
from orderlens.plans.orders import orders_from
from orderlens.session import work_dir
from orderlens.sources.sinks import write_table
from orderlens.sources.tables import read_table

RETURN_WINDOW_DAYS = 30
PAYBACK_WINDOW_DAYS = 60
LOW_RATING = 3
#: Scores that customers get, from 1 to this.
SCORES = 5


def linked_orders(orders: DataFrame, order_customers: DataFrame) -> DataFrame:
    """Cleaned orders with ``customer_id`` and ``ordered_on``, without guest orders."""
    return dated_orders(orders, order_customers).where("customer_id is not null")


def dated_orders(orders: DataFrame, order_customers: DataFrame) -> DataFrame:
    """Cleaned orders with the day they were placed; ``customer_id`` is null for
    guests. Copies of an entry are equal, so any of them will do."""
    entries = order_customers.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("ordered_on").alias("ordered_on"))
    return orders.join(entries, "order_id")


def link_report(orders: DataFrame, order_customers: DataFrame) -> DataFrame:
    """Orders without a customer, and customer rows without an order."""
    entries = order_customers.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.lit(1).alias("placed"))
    both = orders.select("order_id", F.lit(1).alias("delivered")) \
        .join(entries, "order_id", "full")
    return both.agg(
        F.count_if(F.col("delivered").isNotNull() & F.col("customer_id").isNull())
        .alias("orders_without_customer"),
        F.count_if(F.col("delivered").isNull() & F.col("customer_id").isNotNull())
        .alias("customers_without_order"))


def order_margin() -> Column:
    """Order value less operating cost, discount and delivery, exact."""
    kept = F.lit(1 - Decimal(str(OPS_COST_PCT))) \
        - F.lit(Decimal(str(DISCOUNT_VALUE_PCT))) * F.col("is_discounted")
    return F.col("order_value") * kept \
        - F.lit(Decimal(str(DELIVERY_COST_PER_KM))) * F.col("distance_km")


def customer_value(linked: DataFrame) -> DataFrame:
    """One row per customer: first and last order, orders, revenue, margin and main
    company (most orders, then most revenue, then the smaller name)."""
    by_company = linked.groupBy("customer_id", "company").agg(
        F.min("ordered_on").alias("first_on"), F.max("ordered_on").alias("last_on"),
        F.count("*").alias("n"), F.sum("order_value").alias("value"),
        F.sum(order_margin()).alias("margin"))
    rank = F.struct((-F.col("n")).alias("n"), (-F.col("value")).alias("value"), "company")
    return by_company.groupBy("customer_id").agg(
        F.min("first_on").alias("first_order_on"), F.max("last_on").alias("last_order_on"),
        F.sum("n").alias("orders"), F.count("company").alias("companies"),
        F.min(F.when(F.col("company").isNotNull(), rank))["company"].alias("main_company"),
        F.sum("value").cast("double").alias("revenue"),
        F.sum("margin").cast("double").alias("gross_margin"))


def cohort_retention(linked: DataFrame) -> DataFrame:
    """Customers by the month of their first order with a company, and how many of
    them order again in each later month."""
    monthly = linked.groupBy(
        "company", "customer_id", F.trunc("ordered_on", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("order_value").alias("value"))
    cohort = F.min("month").over(Window.partitionBy("company", "customer_id"))
    months = lambda day: 12 * F.year(day) + F.month(day)
    active = monthly.withColumn("cohort_month", cohort).groupBy(
        "company", "cohort_month",
        (months("month") - months("cohort_month")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("n").alias("orders"),
        F.sum("value").cast("double").alias("revenue"))
    # All customers of a cohort are active in its first month.
    everyone = F.max("active_customers").over(Window.partitionBy("company", "cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "company", "cohort_month", "months_since", "cohort_customers", "active_customers",
        (100 * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        "orders", "revenue")


def successive_orders(linked: DataFrame) -> DataFrame:
    """Each order's company beside that of the same customer's next order.

    Orders follow each other by day, then id. Within a day the next order is found
    among the day's orders; the last one is followed by the first of the next day, for
    which only the first and last orders of each day are needed.
    """
    day = Window.partitionBy("customer_id", "ordered_on").orderBy("order_id")
    order = F.struct("company", "order_value", "ordered_on")
    placed = linked.select(
        "customer_id", "ordered_on", "order_id", order.alias("order"),
        F.lead(order).over(day).alias("next"), F.lag("order_id").over(day).alias("before"))
    edges = placed.where("next is null or before is null").withColumn(
        "following", F.lead("order").over(
            Window.partitionBy("customer_id").orderBy("ordered_on", "order_id")))
    pairs = placed.where("next is not null").select("customer_id", "order", "next").union(
        edges.where("next is null and following is not null")
        .select("customer_id", "order", "following"))
    return pairs.select(
        "customer_id", F.col("order.company").alias("from_company"),
        F.col("next.company").alias("to_company"), F.col("next.order_value").alias("value"),
        F.datediff("next.ordered_on", "order.ordered_on").alias("days"))


def company_switching(linked: DataFrame) -> DataFrame:
    """Where each company's customers place their next order."""
    by_customer = successive_orders(linked.where("company is not null")).groupBy(
        "from_company", "to_company", "customer_id").agg(
        F.count("*").alias("n"), F.sum("days").alias("days"), F.sum("value").alias("value"))
    moves = by_customer.groupBy("from_company", "to_company").agg(
        F.sum("n").alias("moves"), F.count("*").alias("customers"),
        F.sum("days").alias("days"), F.sum("value").cast("double").alias("revenue_moved"))
    every = F.sum("moves").over(Window.partitionBy("from_company"))
    return moves.select(
        "from_company", "to_company", "moves", "customers",
        (100 * F.col("moves") / every).alias("share_of_from_pct"),
        (F.col("days") / F.col("moves")).alias("avg_days_between"), "revenue_moved")


def experience_type() -> Column:
    """Whether an order was slow or badly rated; an unknown value is neither."""
    late = F.coalesce(slow(), F.lit(False))
    low = F.coalesce(F.col("customer_rating") < LOW_RATING, F.lit(False))
    return F.when(late & low, "4. Both").when(low, "3. Low-Rated Only") \
        .when(late, "2. Slow Only").otherwise("1. Neither")


def return_after_experience(linked: DataFrame,
                            days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Share of orders after which the customer orders again within ``days``.

    Orders of the last ``days`` are left out, as their customers may still return.
    """
    alike = linked.groupBy(
        "customer_id", "company", "ordered_on", "product_category",
        experience_type().alias("experience_type")).agg(F.count("*").alias("n"))
    later = lambda *key: F.count("*").over(
        Window.partitionBy(*key).orderBy(F.unix_date("ordered_on"))
        .rangeBetween(1, days)) > 0
    returns = alike.withColumns({"back": later("customer_id"),
                                 "same": later("customer_id", "company")})
    sums = lambda *flags: [F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
                           for flag in flags]
    key = ["company", "product_category", "experience_type"]
    daily = returns.groupBy(*key, "ordered_on").agg(
        F.sum("n").alias("n"), *sums("back", "same"))
    # One row per day and group by now, so this window is small.
    latest = F.max("ordered_on").over(Window.partitionBy(F.lit(0)))
    return daily.withColumn("latest", latest) \
        .where(F.date_add("ordered_on", days) <= F.col("latest")).groupBy(*key).agg(
            F.sum("n").alias("orders"),
            (100 * F.sum("back") / F.sum("n")).alias("returned_any_pct"),
            (100 * F.sum("same") / F.sum("n")).alias("returned_same_pct"))


def discount_payback(linked: DataFrame, days: int = PAYBACK_WINDOW_DAYS) -> DataFrame:
    """Margin of customers' first orders with a company and of their orders in the
    ``days`` after it, for discounted and full-price first orders."""
    daily = linked.groupBy("company", "customer_id", "ordered_on").agg(
        F.count("*").alias("n"), F.sum(order_margin()).alias("margin"),
        F.min(F.struct("order_id", "is_discounted", order_margin().alias("margin")))
        .alias("first"))
    pair = Window.partitionBy("company", "customer_id")
    since = F.datediff("ordered_on", F.min("ordered_on").over(pair))
    customers = daily.withColumn("since", since).where(F.col("since") <= days) \
        .groupBy("company", "customer_id").agg(
            F.min("ordered_on").alias("first_on"),
            F.min_by("first", "ordered_on").alias("first"),
            (F.sum("n") - 1).alias("later"), F.sum("margin").alias("margin"))
    # The latest order of all, also of customers outside the window.
    latest = linked.agg(F.max("ordered_on").alias("day")).select("day").scalar()
    mean = lambda total: total.cast("double") / F.count("*")
    first = F.sum("first.margin")
    return customers.where(F.date_add("first_on", days) <= latest).groupBy(
        "company", F.col("first.is_discounted").alias("first_discounted")).agg(
        F.count("*").alias("customers"),
        (100 * F.count_if(F.col("later") > 0) / F.count("*")).alias("returned_pct"),
        mean(first).alias("first_margin"), mean(F.sum("later")).alias("later_orders"),
        mean(F.sum("margin") - first).alias("later_margin"),
        mean(F.sum("margin")).alias("total_margin"))


def company_daily_trend(dated: DataFrame) -> DataFrame:
    """Orders and revenue per company and calendar day, with seven-day totals, slow share
    and change against the week before. Days without orders are there too."""
    daily = dated.groupBy("company", F.col("ordered_on").alias("order_date")).agg(
        F.count("*").alias("orders"), F.sum("order_value").cast("double").alias("revenue"),
        F.count_if(slow()).alias("slow"))
    # From here on there is a row for each company and day at most.
    everywhere = Window.partitionBy(F.lit(0))
    span = daily.select("company", F.min("order_date").over(everywhere).alias("first"),
                        F.max("order_date").over(everywhere).alias("last")).distinct()
    calendar = span.select("company", "first", F.explode(
        F.sequence("first", "last")).alias("order_date"))
    zero = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    filled = daily.unionByName(calendar, allowMissingColumns=True) \
        .groupBy("company", "order_date").agg(
            zero("orders"), zero("revenue"), zero("slow"), F.min("first").alias("first"))
    days = Window.partitionBy("company").orderBy("order_date")
    week = days.rowsBetween(-6, 0)
    whole = F.datediff("order_date", "first") >= 6
    weekly = filled.withColumns({
        "orders_7d": F.when(whole, F.sum("orders").over(week)),
        "slow_7d": F.sum("slow").over(week)})
    before = F.nullif(F.lag("orders_7d", 7).over(days), F.lit(0))
    return weekly.select(
        "company", "order_date", "orders", "revenue", "orders_7d",
        (100 * F.col("slow_7d") / F.nullif("orders_7d", F.lit(0))).alias("slow_pct_7d"),
        (100 * (F.col("orders_7d") / before - 1)).alias("change_pct"))


def rfm_scores(customers: DataFrame, scores: int = SCORES) -> DataFrame:
    """Score customers on how recently, how often and for how much they order.

    ``customers`` is a stored table as ``customer_value`` makes it. A score is the part
    of all customers, in fifths, that does worse. Equal values have equal scores.
    """
    total = customers.agg(F.count("*").alias("n")).select("n").scalar()
    latest = customers.agg(F.max("last_order_on").alias("day")).select("day").scalar()
    scored = customers
    for name, value in (("r_score", "last_order_on"), ("f_score", "orders"),
                        ("m_score", "revenue")):
        score = 1 + F.floor(scores * F.col("below") / total)
        scored = scored.join(rows_below(customers, value).select(
            value, score.cast("int").alias(name)), value)
    return scored.select("customer_id", F.datediff(latest, "last_order_on")
                         .alias("recency_days"), "orders", "revenue",
                         "r_score", "f_score", "m_score")


def write_rfm_scores(linked: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``customers`` and ``scores`` in ``folder``; returns the scores."""
    spark = linked.sparkSession
    customers = spark.read.parquet(write_table(
        customer_value(linked), f"{folder}/customers", mode="error"))
    return spark.read.parquet(write_table(
        rfm_scores(customers), f"{folder}/scores", mode="error"))


def write_customer_table(spark: SparkSession, base: str, path: str) -> str:
    """Write the customer table made from the raw tables under ``base``."""
    return write_table(customer_value_from(spark, base), path)


# ---- (spark, base) entry points --------------------------------------------

def linked_from(spark: SparkSession, base: str) -> DataFrame:
    return linked_orders(orders_from(spark, base),
                         read_table(spark, base, "order_customers"))


def customer_value_from(spark: SparkSession, base: str) -> DataFrame:
    return customer_value(linked_from(spark, base))


def cohort_retention_from(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(linked_from(spark, base))


def company_switching_from(spark: SparkSession, base: str) -> DataFrame:
    return company_switching(linked_from(spark, base))


def return_after_experience_from(spark: SparkSession, base: str) -> DataFrame:
    return return_after_experience(linked_from(spark, base))


def discount_payback_from(spark: SparkSession, base: str) -> DataFrame:
    return discount_payback(linked_from(spark, base))


def company_daily_trend_from(spark: SparkSession, base: str) -> DataFrame:
    return company_daily_trend(dated_orders(orders_from(spark, base),
                                            read_table(spark, base, "order_customers")))


def rfm_scores_from(spark: SparkSession, base: str) -> DataFrame:
    return write_rfm_scores(linked_from(spark, base), f"{work_dir(spark)}/rfm-{uuid.uuid4().hex}")

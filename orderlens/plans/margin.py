"""Unit economics: revenue baselines, per-order margins, company margin
summaries and waterfall, what-if scenarios, break-even order value and a
discount-rate × delivery-cost sensitivity grid.

Scenarios and the grid never multiply the order rows: each scenario is a
per-order expression summed in the same single aggregate pass, and the
grid follows exactly from per-company means, so 49 cells cost one pass.
Random discount draws are a hash of the order id: stable under
re-partitioning, retries and lost executors, unlike a positional seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import (dec, half_even, half_up, mean_exact,
                                         millions, pct_of, sum_exact)
from orderlens.operators.shares import share_pct
from orderlens.plans.measures import (avg_r, rate_pct, revenue_m, rows,
                                      when_flag)
from orderlens.plans.orders import orders_from

# Cost model: delivery cost per km (rupees), operations share of order value,
# discount depth when a discount is applied.
DELIVERY_COST_PER_KM = 32
OPS_COST_PCT = "0.18"
DISCOUNT_VALUE_PCT = "0.15"

# Sensitivity grid: discount rates (%) and delivery costs per km.
GRID_DISCOUNT_RATES = tuple(range(10, 71, 10))
GRID_COSTS_PER_KM = tuple(range(20, 51, 5))

def has_company() -> Column:
    return F.col("company").isNotNull()


@dataclass(frozen=True)
class Scenario:
    """A what-if: order value multiplier, discount-rate cut (absolute, rate
    floored at 0; None keeps every order's own flag) and delivery cost/km."""
    name: str
    aov_mult: str = "1"
    discount_cut: float | None = None
    cost_per_km: int = DELIVERY_COST_PER_KM


# The five scenarios compared against the baseline.
SCENARIOS = (
    Scenario("S0 - Baseline"),
    Scenario("S1 - Cut Discounts 10%", discount_cut=0.10),
    Scenario("S2 - Grow AOV 15%", aov_mult="1.15"),
    Scenario("S3 - Cut Delivery ₹5/km", cost_per_km=27),
    Scenario("S4 - Combined (AOV + Delivery)", aov_mult="1.15", cost_per_km=27),
)


def _d(x: str | int) -> Column:
    """Exact decimal literal."""
    return F.lit(x).cast(T.DecimalType(10, 4))


def margin_columns(value: Column, distance: Column, discounted: Column,
                   cost_per_km: Column | int = DELIVERY_COST_PER_KM
                   ) -> dict[str, Column]:
    """Per-order costs, margin and margin % rounded to 2 decimals (half to
    even) from exact decimals; margin uses the rounded costs."""
    cost = cost_per_km if isinstance(cost_per_km, Column) else _d(cost_per_km)
    delivery = F.bround(distance * cost, 2)
    ops = F.bround(value * _d(OPS_COST_PCT), 2)
    disc = F.when(discounted == 1, F.bround(value * _d(DISCOUNT_VALUE_PCT), 2)) \
        .otherwise(F.lit(0).cast(T.DecimalType(10, 2)))
    gross = F.bround(value - delivery - ops - disc, 2)
    pct = F.when(value != 0, F.bround(gross * 100 / value, 2))
    return {"delivery_cost": delivery, "ops_cost": ops, "discount_cost": disc,
            "gross_margin": gross, "margin_pct": pct}


def _margin_frame(orders: DataFrame) -> DataFrame:
    cols = margin_columns(F.col("order_value"), F.col("distance_km"),
                          F.col("is_discounted"))
    return orders.select("order_id", "company", "order_value",
                         *[c.alias(n) for n, c in cols.items()])


def order_margins(orders: DataFrame) -> DataFrame:
    """Per-order delivery, operations and discount cost, margin, margin %."""
    m = _margin_frame(orders)
    return m.select("order_id", "company",
                    *[F.col(c).cast("double").alias(c) for c in (
                        "order_value", "delivery_cost", "ops_cost",
                        "discount_cost", "gross_margin", "margin_pct")])


def margin_summary(orders: DataFrame) -> DataFrame:
    """Company totals in millions (3 dp) and mean per-order margin %."""
    m = _margin_frame(orders).where(has_company())

    def tot(c: str) -> Column:
        return half_even(millions(F.sum(c)), 3)
    return m.groupBy("company").agg(
        tot("order_value").alias("total_revenue_m"),
        tot("delivery_cost").alias("total_delivery_m"),
        tot("ops_cost").alias("total_ops_m"),
        tot("discount_cost").alias("total_discount_m"),
        tot("gross_margin").alias("total_margin_m"),
        half_even(mean_exact(F.col("margin_pct")), 2).alias("avg_margin_pct"),
        half_even(mean_exact(F.col("order_value")), 2).alias("avg_order_value"),
        half_even(mean_exact(F.col("delivery_cost")), 2)
        .alias("avg_delivery_cost"))


# Waterfall items: (item, summary column, sign, type).
WATERFALL_ITEMS = (
    ("Revenue", "total_revenue_m", 1, "revenue"),
    ("Delivery Cost", "total_delivery_m", -1, "cost"),
    ("Ops Cost", "total_ops_m", -1, "cost"),
    ("Discount Cost", "total_discount_m", -1, "cost"),
    ("Gross Margin", "total_margin_m", 1, "margin"),
)


def margin_waterfall(orders: DataFrame) -> DataFrame:
    """Five signed rows per company from revenue through costs to margin."""
    s = margin_summary(orders)
    items = F.array(*[F.struct(F.lit(i).alias("item"),
                               (F.col(c) * sign).alias("value"),
                               F.lit(t).alias("type"))
                      for i, c, sign, t in WATERFALL_ITEMS])
    return s.select("company", F.inline(items)) \
        .select("company", "item", F.round("value", 3).alias("value"), "type")


def _scenario_aggs(sc: Scenario, idx: int) -> list[Column]:
    value = F.bround(F.col("order_value") * _d(sc.aov_mult), 2)

    def margin(flag: Column) -> tuple[Column, Column]:
        m = margin_columns(value, F.col("distance_km"), flag, sc.cost_per_km)
        return F.sum(m["gross_margin"]), mean_exact(m["margin_pct"])

    if sc.discount_cut is None:
        total, pct = margin(F.col("is_discounted"))
    else:
        # Each order is discounted with this chance: the expected margin lies
        # between that without discounts and that with a discount on all orders.
        chance = F.greatest(F.lit(0.0), F.avg("is_discounted") - sc.discount_cut) \
            .cast(T.DecimalType(12, 10))
        total, pct = ((none + chance * (every - none)).cast(T.DecimalType(38, 8))
                      for none, every in zip(margin(F.lit(0)), margin(F.lit(1))))
    return [sum_exact(value).alias(f"rev_{idx}"), total.alias(f"mar_{idx}"),
            pct.alias(f"pct_{idx}"), mean_exact(value).alias(f"aov_{idx}")]


def margin_scenarios(orders: DataFrame,
                     scenarios: tuple[Scenario, ...] = SCENARIOS) -> DataFrame:
    """Company margin under each scenario and its change against the first
    (baseline) scenario. After a discount cut every order is discounted with
    probability max(0, company rate - cut), and the expected margin is given."""
    aggs = [a for i, sc in enumerate(scenarios) for a in _scenario_aggs(sc, i)]
    wide = orders.where(has_company()).groupBy("company").agg(*aggs)
    cells = F.array(*[F.struct(
        F.lit(sc.name).alias("scenario"),
        F.col(f"rev_{i}").alias("rev"), F.col(f"mar_{i}").alias("mar"),
        F.col(f"pct_{i}").alias("pct"), F.col(f"aov_{i}").alias("aov"),
        half_even(F.col("pct_0"), 2).alias("base_pct"))
        for i, sc in enumerate(scenarios)])
    long = wide.select("company", F.inline(cells))
    return long.select(
        "scenario", "company",
        half_even(millions(F.col("rev")), 3).alias("total_revenue_m"),
        half_even(millions(F.col("mar")), 3).alias("total_margin_m"),
        half_even(F.col("pct"), 2).alias("avg_margin_pct"),
        half_even(F.col("aov"), 2).alias("avg_order_value"),
        F.round(half_even(F.col("pct"), 2) - F.col("base_pct"), 2)
        .alias("margin_vs_baseline"))


def breakeven_aov(orders: DataFrame) -> DataFrame:
    """Order value at which the mean order breaks even, and the current
    value's buffer above it. Half to even."""
    agg = orders.where(has_company()).groupBy("company").agg(
        F.avg(F.col("order_value").cast("double")).alias("aov"),
        F.avg(F.col("distance_km").cast("double")).alias("km"),
        F.avg(F.col("is_discounted").cast("double")).alias("rate"))
    denom = 1 - float(OPS_COST_PCT) - float(DISCOUNT_VALUE_PCT) * F.col("rate")
    be = F.when(denom > 0, F.col("km") * DELIVERY_COST_PER_KM / denom)
    buffer = F.when(be.isNull(), F.lit(None)).when(be == 0, F.lit(0.0)) \
        .otherwise((F.col("aov") - be) * 100 / be)
    return agg.select(
        "company",
        F.bround("aov", 2).alias("current_aov"),
        F.bround(be, 2).alias("breakeven_aov"),
        F.bround(buffer, 2).alias("margin_buffer_pct"),
        F.bround("km", 2).alias("avg_distance_km"),
        F.bround(F.col("rate") * 100, 2).alias("disc_rate_pct"))


BASKET_EDGES = (2, 5, 10)


def basket_band(items: Column, edges: tuple[int, int, int] = BASKET_EDGES) -> Column:
    """Basket size by the upper edges of the first three bands; null below one item."""
    small, medium, large = edges
    return F.when(items < 1, F.lit(None)) \
        .when(items <= small, f"Small (1-{small} items)") \
        .when(items <= medium, f"Medium ({small + 1}-{medium} items)") \
        .when(items <= large, f"Large ({medium + 1}-{large} items)") \
        .when(items > large, f"Bulk ({large}+ items)")


def _with_breakeven(grouped: DataFrame, cost_per_km: float, ops: float,
                    discount: float) -> DataFrame:
    """Add break-even value, gap and flag to rows with ``orders`` and the sums
    ``value``, ``km`` and ``discounted``."""
    mean = lambda total: F.col(total).cast("double") / F.col("orders")
    left = 1 - ops - discount * mean("discounted")
    gap = F.col("current_aov") - F.col("breakeven_aov")
    return grouped.withColumns({
        "current_aov": mean("value"), "avg_distance_km": mean("km"),
        "discount_rate_pct": 100 * mean("discounted"),
        "breakeven_aov": F.when(left > 0, cost_per_km * mean("km") / left)}) \
        .withColumn("aov_gap", gap).withColumn("is_profitable", F.when(
            F.col("aov_gap") > 0, "Yes").when(F.col("aov_gap").isNotNull(), "No"))


def _breakeven_sums() -> list[Column]:
    return [rows().alias("orders"), F.sum("order_value").alias("value"),
            F.sum("distance_km").alias("km"), F.sum("is_discounted").alias("discounted")]


def basket_breakeven(orders: DataFrame, edges: tuple[int, int, int] = BASKET_EDGES,
                     cost_per_km: float = DELIVERY_COST_PER_KM) -> DataFrame:
    """Order value against break-even value per company and basket band, with a row
    ``All`` per company, all from one pass."""
    banded = orders.withColumn("band", basket_band(F.col("items_count"), edges))
    grouped = banded.groupingSets([["company", "band"], ["company"]], "company", "band") \
        .agg(F.grouping("band").alias("is_all"), *_breakeven_sums())
    every = F.sum(F.when(F.col("is_all") == 1, F.col("orders"))).over(
        Window.partitionBy("company"))
    return _with_breakeven(grouped, cost_per_km, float(OPS_COST_PCT),
                           float(DISCOUNT_VALUE_PCT)).select(
        "company", F.when(F.col("is_all") == 1, "All").otherwise(F.col("band"))
        .alias("basket_size_bucket"), "orders",
        (100 * F.col("orders") / every).alias("pct_of_company"),
        "current_aov", "breakeven_aov", "aov_gap", "is_profitable")


def breakeven_gap(orders: DataFrame, cost_per_km: float = DELIVERY_COST_PER_KM,
                  ops: float = float(OPS_COST_PCT),
                  discount: float = float(DISCOUNT_VALUE_PCT)) -> DataFrame:
    """How far each company's order value lies above the one that pays for itself."""
    grouped = orders.groupBy("company").agg(*_breakeven_sums())
    return _with_breakeven(grouped, cost_per_km, ops, discount).select(
        "company", "current_aov", "breakeven_aov", "aov_gap", "avg_distance_km",
        "discount_rate_pct", "is_profitable")


def margin_sensitivity_grid(orders: DataFrame,
                            rates: tuple[int, ...] = GRID_DISCOUNT_RATES,
                            costs: tuple[int, ...] = GRID_COSTS_PER_KM
                            ) -> DataFrame:
    """Mean per-order margin % per company over discount rates × delivery
    costs, expected when each order is discounted with probability rate/100.

    Mean margin % = 100·(1 - ops - depth·rate) - 100·cost·mean(km / value), so
    one aggregate of mean(km / value) gives every cell.
    """
    base = orders.where(has_company() & (F.col("order_value") != 0))
    agg = base.groupBy("company").agg(
        F.avg(F.col("distance_km").cast("double")
              / F.col("order_value").cast("double")).alias("__km_per_value"))
    ops, depth = float(OPS_COST_PCT), float(DISCOUNT_VALUE_PCT)
    cells = F.array(*[F.struct(
        F.lit(r).alias("discount_rate_pct"), F.lit(c).alias("delivery_cost_per_km"),
        (100 * (1 - ops - depth * r / 100.0)
         - 100 * c * F.col("__km_per_value")).alias("margin_pct"))
        for r in rates for c in costs])
    return agg.select("company", F.inline(cells)) \
        .select("company", "discount_rate_pct", "delivery_cost_per_km",
                F.round("margin_pct", 2).alias("margin_pct"))


def margin_scenarios_expected(orders: DataFrame) -> DataFrame:
    """Closed-form expected margin per order under each scenario and over
    the rate × cost grid: aov·m·(1 - ops - depth·r) - km·c."""
    agg = orders.where(has_company()).groupBy("company").agg(
        mean_exact(F.col("order_value")).alias("aov"),
        mean_exact(F.col("distance_km")).alias("km"),
        (F.sum("is_discounted").cast(T.DecimalType(20, 0))
         / rows().cast(T.DecimalType(13, 0))).alias("rate"))
    # One parameter row per scenario and grid cell: order value multiplier,
    # a fixed discount rate (grid) or a cut to the company's own rate, and
    # the delivery cost per km. Inlined per company, so the formula below
    # is written once and stays small enough for generated code.
    rate_t = T.DecimalType(3, 2)

    def param(name, mult, fixed_rate, cut, cost):
        return F.struct(
            F.lit(name).alias("scenario"), _d(mult).alias("m"),
            F.lit(fixed_rate).cast(rate_t).alias("fixed_rate"),
            F.lit(cut).cast(rate_t).alias("cut"),
            F.lit(cost).cast("int").alias("cost_per_km"))

    params = [param(sc.name, sc.aov_mult, None,
                    None if sc.discount_cut is None else str(sc.discount_cut),
                    sc.cost_per_km) for sc in SCENARIOS]
    params += [param("grid", 1, str(rr / 100), None, c)
               for rr in GRID_DISCOUNT_RATES for c in GRID_COSTS_PER_KM]
    cells = agg.select("company", "aov", "km", "rate",
                       F.inline(F.array(*params)))
    r = (F.when(F.col("fixed_rate").isNotNull(), F.col("fixed_rate"))
         .when(F.col("cut").isNotNull(),
               F.greatest(F.lit(0).cast(rate_t), F.col("rate") - F.col("cut")))
         .otherwise(F.col("rate")))
    value = F.col("aov") * F.col("m")
    per_order = value * (1 - _d(OPS_COST_PCT) - _d(DISCOUNT_VALUE_PCT) * r) \
        - F.col("km") * F.col("cost_per_km").cast(T.DecimalType(10, 4))
    return cells.select(
        "company", "scenario",
        half_up(r * 100, 2).alias("discount_rate_pct"),
        "cost_per_km",
        half_up(per_order, 2).alias("margin_per_order"),
        half_up(F.when(value != 0, per_order * 100 / value), 2)
        .alias("margin_pct"))


def revenue_baseline(orders: DataFrame) -> DataFrame:
    """Per company revenue, value, distance and discounting baseline."""
    return orders.groupBy("company").agg(
        rows().alias("total_orders"),
        revenue_m().alias("total_revenue_m"),
        avg_r("order_value").alias("avg_order_value"),
        avg_r("distance_km").alias("avg_distance_km"),
        rate_pct("is_discounted").alias("discount_rate_pct"),
        avg_r(when_flag("is_discounted", 1)).alias("disc_aov"),
        avg_r(when_flag("is_discounted", 0)).alias("full_aov"),
        half_up(sum_exact(F.col("distance_km")), 2).alias("total_distance_km"))


def value_tier_profile(orders: DataFrame) -> DataFrame:
    """Order-value tiers per company: share, value, distance, discounting."""
    return orders.where(F.col("order_value_bucket").isNotNull()) \
        .groupBy("company", "order_value_bucket").agg(
            rows().alias("orders"),
            avg_r("order_value").alias("avg_order_value"),
            avg_r("distance_km").alias("avg_distance_km"),
            rate_pct("is_discounted").alias("discount_rate_pct")) \
        .withColumn("pct_of_company", share_pct("orders", ["company"])) \
        .select("company", "order_value_bucket", "orders", "pct_of_company",
                "avg_order_value", "avg_distance_km", "discount_rate_pct")


def discount_profile(orders: DataFrame) -> DataFrame:
    """Discounted against full-price orders per company."""
    return orders.groupBy("company", "is_discounted").agg(
        rows().alias("orders"),
        avg_r("order_value").alias("avg_order_value"),
        avg_r("distance_km").alias("avg_distance_km"),
        revenue_m().alias("revenue_millions")) \
        .withColumn("pct_of_company", share_pct("orders", ["company"])) \
        .select("company", "is_discounted", "orders", "pct_of_company",
                "avg_order_value", "avg_distance_km", "revenue_millions")


def company_category_revenue(orders: DataFrame) -> DataFrame:
    """Revenue, value, distance and discounting per company and category."""
    return orders.where(F.col("product_category").isNotNull()) \
        .groupBy("company", "product_category").agg(
            rows().alias("orders"),
            revenue_m(dp=3).alias("revenue_millions"),
            avg_r("order_value").alias("avg_order_value"),
            avg_r("distance_km").alias("avg_distance_km"),
            rate_pct("is_discounted").alias("discount_rate_pct"),
            avg_r(when_flag("is_discounted", 1)).alias("disc_aov"),
            avg_r(when_flag("is_discounted", 0)).alias("full_aov"))


# ---- (spark, base) entry points --------------------------------------------

def revenue_baseline_from(spark: SparkSession, base: str) -> DataFrame:
    return revenue_baseline(orders_from(spark, base))


def value_tier_profile_from(spark: SparkSession, base: str) -> DataFrame:
    return value_tier_profile(orders_from(spark, base))


def discount_profile_from(spark: SparkSession, base: str) -> DataFrame:
    return discount_profile(orders_from(spark, base))


def company_category_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    return company_category_revenue(orders_from(spark, base))


def order_margins_from(spark: SparkSession, base: str) -> DataFrame:
    return order_margins(orders_from(spark, base))


def margin_summary_from(spark: SparkSession, base: str) -> DataFrame:
    return margin_summary(orders_from(spark, base))


def margin_waterfall_from(spark: SparkSession, base: str) -> DataFrame:
    return margin_waterfall(orders_from(spark, base))


def margin_scenarios_from(spark: SparkSession, base: str) -> DataFrame:
    return margin_scenarios(orders_from(spark, base))


def breakeven_aov_from(spark: SparkSession, base: str) -> DataFrame:
    return breakeven_aov(orders_from(spark, base))


def margin_sensitivity_grid_from(spark: SparkSession, base: str) -> DataFrame:
    return margin_sensitivity_grid(orders_from(spark, base))


def margin_scenarios_expected_from(spark: SparkSession, base: str) -> DataFrame:
    return margin_scenarios_expected(orders_from(spark, base))


def basket_breakeven_from(spark: SparkSession, base: str) -> DataFrame:
    return basket_breakeven(orders_from(spark, base))


def breakeven_gap_from(spark: SparkSession, base: str) -> DataFrame:
    return breakeven_gap(orders_from(spark, base))

"""Reports on small built rows, with the expected values worked out by hand."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from orderlens.plans import  margin, retention


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.fixture()
def priced(spark):
    return spark.createDataFrame(
        [(i, "A", Decimal("100.00"), Decimal("1.00"), int(i < 3)) for i in range(5)],
        "order_id long, company string, order_value decimal(12,2), "
        "distance_km decimal(8,2), is_discounted int")


def test_discount_cut_gives_the_expected_margin(priced):
    got = {r["scenario"]: r for r in margin.margin_scenarios(priced).collect()}
    base, cut = got["S0 - Baseline"], got["S1 - Cut Discounts 10%"]
    # Three of five orders are discounted by 15% of their value; half would be.
    assert math.isclose(cut["margin_vs_baseline"], 1.5)
    assert math.isclose(cut["avg_margin_pct"], base["avg_margin_pct"] + 1.5)


def test_grid_falls_by_the_discount_depth(priced):
    got = {(r["discount_rate_pct"], r["delivery_cost_per_km"]): r["margin_pct"]
           for r in margin.margin_sensitivity_grid(priced).collect()}
    assert len(got) == 49
    assert got[10, 20] == 100 - 18 - 1.5 - 20
    assert got[70, 50] == 100 - 18 - 10.5 - 50


def test_customer_class_mix(spark):
    co = spark.createDataFrame(
        [("A", "x", 3), ("B", "x", 3), ("A", "y", 4), ("A", "z", 7), ("A", None, None)],
        "company string, customer_id string, order_frequency int")
    assert rows(retention.customer_class_mix(co), "platform", "customer_segment",
                "customers", "pct_of_platform") == [
        ("A", "Loyal Buyer", 1, 33.33), ("A", "Occasional Buyer", 1, 33.33),
        ("A", "Regular Buyer", 1, 33.33), ("B", "Occasional Buyer", 1, 100.0)]
    moved = retention.customer_class_mix(co, occasional=4, regular=7)
    assert ("A", "Occasional Buyer", 2) in rows(
        moved, "platform", "customer_segment", "customers")

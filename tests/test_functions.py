"""Column functions: bands, text conforming, medians, de-duplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.functions.bands import order_value_band, delivery_speed_band
from orderlens.functions.text import title_case, trim_blanks, yes_flag
from orderlens.operators.dedup import keep_first
from orderlens.operators.impute import fill_with_median


def test_bands_are_right_closed(spark):
    rows = [(-5.0,), (0.0,), (0.01,), (200.0,), (200.01,), (500.0,),
            (1000.0,), (1000.01,), (None,)]
    got = spark.createDataFrame(rows, "v double") \
        .select("v", order_value_band(F.col("v")).alias("b")).collect()
    band = {r["v"]: r["b"] for r in got}
    assert band[-5.0] is None and band[0.0] is None and band[None] is None
    assert band[0.01] == band[200.0] == "Budget (<₹200)"
    assert band[200.01] == band[500.0] == "Mid (₹200-500)"
    assert band[1000.0] == "Premium (₹500-1k)"
    assert band[1000.01] == "High-Value (>₹1k)"
    speed = spark.createDataFrame([(10.0,), (30.0,), (30.5,)], "v double") \
        .select(delivery_speed_band(F.col("v")).alias("b")).collect()
    assert [r["b"] for r in speed] == ["Express (<10 min)",
                                      "Standard (20-30 min)", "Slow (>30 min)"]


def test_title_case_and_trim(spark):
    rows = [("delhi/ncr",), ("  mal d'kota\t",), ("NEW   DELHI",), ("",),
            (None,), ("ÉCOLE-ville",)]
    got = spark.createDataFrame(rows, "s string") \
        .select(title_case(trim_blanks(F.col("s"))).alias("t")).collect()
    assert [r["t"] for r in got] == ["Delhi/Ncr", "Mal D'Kota", "New   Delhi",
                                     "", None, "École-Ville"]


def test_yes_flag(spark):
    rows = [(" Yes ",), ("no",), (None,), ("TRUE",), ("1",)]
    got = spark.createDataFrame(rows, "s string").select(
        yes_flag(F.col("s")).alias("a"),
        yes_flag(F.col("s"), ("1", "yes", "true")).alias("b")).collect()
    assert [r["a"] for r in got] == [1, 0, 0, 0, 0]
    assert [r["b"] for r in got] == [1, 0, 0, 1, 1]


def test_fill_with_median_even_count(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 4.0), (4, 10.0),
                                (5, 2.0), (6, None)], "id int, v double")
    got = {r["id"]: r["v"] for r in fill_with_median(df, ["v"]).collect()}
    # Median of 1, 2, 4, 10 is the mean of the two middle values.
    assert got[2] == got[6] == 3.0 and got[4] == 10.0


def test_keep_first_takes_smallest_order_with_repeated_keys(spark):
    rows = [(1, 5, "late"), (1, 2, "first"), (1, 2, "first"), (1, 9, "x"),
            (2, None, "null-first"), (2, 1, "one"), (3, 7, "only")]
    df = spark.createDataFrame(rows, "k int, seq int, v string")
    got = {r["k"]: r["v"] for r in keep_first(df, "k", ["seq"]).collect()}
    assert got == {1: "first", 2: "null-first", 3: "only"}

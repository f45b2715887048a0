"""Segment rows: which orders they leave out, and what their readers pay for."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans.segmentation import (FEATURES, feature_scaling, scaling_stats,
                                          segment_features)

COLUMNS = "order_id long, company string, raw_city string, product_category string, " \
    "payment_method string, " + ", ".join(f"{f} decimal(10,2)" for f in FEATURES)


def _orders(spark):
    full = [1, "a", "x", "p", "card", *[5] * 6]
    rows = [full] + [[*full[:i], None, *full[i + 1:]] for i in range(len(full))]
    return spark.createDataFrame([], COLUMNS).union(spark.createDataFrame(rows, COLUMNS.replace(
        "decimal(10,2)", "int"))).withColumn("city", F.coalesce(F.initcap("raw_city"), F.lit("?")))


def test_only_complete_rows(spark):
    got = segment_features(_orders(spark)).collect()
    # Neither a missing city, which has a name of its own, nor a missing payment counts.
    assert sorted((r.city, r.payment_method or "") for r in got) == [
        ("?", "card"), ("X", ""), ("X", "card")]


def test_columns_that_no_one_reads_cost_nothing(spark, capsys):
    segment_features(_orders(spark)).select("order_id", *FEATURES).explain()
    assert "initcap" not in capsys.readouterr().out


def test_known_statistics_scale_alike(spark):
    rows = segment_features(_orders(spark).withColumn(
        "order_value", F.col("order_value") + F.monotonically_increasing_id() % 7))
    stats = scaling_stats(rows)
    known = spark.createDataFrame(stats.collect(), stats.schema)
    assert feature_scaling(rows, known).collect() == feature_scaling(rows).collect()

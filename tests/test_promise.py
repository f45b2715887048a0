"""Promised delivery times: kept for nine in ten held-out orders, and not too long."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans.orders import orders_from
from orderlens.plans.promise import delivery_promise


@pytest.fixture(scope="module")
def orders(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("promise") / "orders")
    orders_from(spark, os.path.join(data_dir, "sf0.01")).write.parquet(path)
    return spark.read.parquet(path)


def test_nine_in_ten_are_kept_and_promises_are_short(spark, orders, scratch):
    got = delivery_promise(spark, orders, f"{scratch}/run")
    assert got.count() == orders.count()
    assert got.where("promised_min is null or promised_min <= 0").count() == 0
    quality = spark.read.parquet(f"{scratch}/run/quality").first()
    assert quality.orders > 4000 and 8 <= quality.late_pct <= 12
    plain = orders.where("order_id % 5 <> 0").groupBy("company", "distance_bucket").agg(
        F.percentile("delivery_time_min", F.lit(0.9)).alias("plain_min"))
    both = got.where("is_held_out = 1").join(orders.select(
        "order_id", F.col("company").alias("c"), F.col("distance_bucket").alias("d")), "order_id") \
        .join(plain, F.col("c").eqNullSafe(F.col("company"))
              & F.col("d").eqNullSafe(F.col("distance_bucket")))
    ours, theirs = both.agg(F.avg("promised_min"), F.avg("plain_min")).first()
    assert ours <= 1.01 * theirs


def test_held_out_times_have_no_influence(spark, orders, scratch):
    some = orders.where("order_id % 7 = 0")
    changed = some.withColumn("delivery_time_min", F.when(
        F.col("order_id") % 5 == 0, F.lit(999)).otherwise(F.col("delivery_time_min")))
    one, two = (delivery_promise(spark, table, f"{scratch}/{i}").select(
        "order_id", F.round("promised_min", 6)) for i, table in enumerate((some, changed)))
    assert one.exceptAll(two).isEmpty()


def test_no_orders_and_no_past_orders(spark, orders, scratch):
    assert delivery_promise(spark, orders.limit(0), f"{scratch}/none").count() == 0
    held_out = orders.where("order_id % 5 = 0").limit(3)
    got = delivery_promise(spark, held_out, f"{scratch}/few").collect()
    assert [r.promised_min for r in got] == [30.0] * 3

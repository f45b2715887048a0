"""Merge and daily load of a feed that arrives in parts and out of order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens.plans.merge import apply_daily_batches
from orderlens.sources.tables import read_table
from orderlens.streaming import daily_load


def target(df):
    return sorted(tuple(r) for r in df.select(
        "order_id", "ingest_seq", "batches_applied").collect())


def test_merge_takes_rows_that_arrive_after_their_day(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "order_feed")
    alias = read_table(spark, odd_dir, "brand_alias")
    half = feed.where(F.pmod("ingest_seq", F.lit(2)) == 0)
    apply_daily_batches(spark, half, alias, f"{scratch}/a")
    grown = target(apply_daily_batches(spark, feed, alias, f"{scratch}/a"))
    again = target(apply_daily_batches(spark, feed, alias, f"{scratch}/a"))
    whole = target(apply_daily_batches(spark, feed, alias, f"{scratch}/b"))
    assert grown == again == whole
    assert len(whole) == feed.select("order_id").distinct().count()


def test_merge_takes_feeds_with_only_new_rows(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "order_feed")
    alias = read_table(spark, odd_dir, "brand_alias")
    day = feed.groupBy(F.to_date("loaded_at").alias("day")).count() \
        .where("day is not null").orderBy(F.desc("count")).first().day
    ids = [r.order_id for r in feed.where(F.to_date("loaded_at") == day)
           .select("order_id").distinct().orderBy("order_id").limit(2).collect()]
    for order in ids:
        # One row each time, so the day's number of rows stays the same.
        one = feed.where((F.col("order_id") == order) & (F.to_date("loaded_at") == day)) \
            .limit(1)
        merged = apply_daily_batches(spark, one, alias, f"{scratch}/new")
    assert [r[0] for r in target(merged)] == ids
    assert {r[2] for r in target(merged)} == {1}


def test_late_rows_do_not_depend_on_the_files(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "order_feed")
    alias = read_table(spark, odd_dir, "brand_alias")

    def load(name, parts):
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(f"{scratch}/{name}/in/{i}")
            daily_load.run_daily_load_stream(
                spark, f"{scratch}/{name}/in/*", alias, f"{scratch}/{name}/out")
        out = daily_load.read_daily_load(spark, f"{scratch}/{name}/out")
        return sorted(map(str, out.collect()))

    split = [feed.where(F.coalesce(F.pmod("order_id", F.lit(3)), F.lit(0)) == i)
             for i in (2, 0, 1)]
    assert load("split", split) == load("whole", [feed])
    assert os.path.isdir(f"{scratch}/split/out")

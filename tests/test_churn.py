"""Return scores: what they may know, what is stored, and how well they rank."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens.plans import churn, loyalty

KNOWN = ["customer_id", "orders_before", "days_since_last", "returned", "is_held_out"]


@pytest.fixture(scope="module")
def linked(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return loyalty.linked_from(spark, base) \
        .select("order_id", "customer_id", "ordered_on", "company").cache()


def test_history_up_to_the_cutoff(spark):
    placed = [(1, "2025-01-01", "A"), (1, "2025-01-01", "B"), (1, "2025-02-20", "A"),
              (2, "2025-01-31", None), (5, "2025-02-01", "A"), (5, "2025-03-02", "A"),
              (10, "2025-01-31", "A"), (10, "2025-02-01", "A")]
    rows = spark.createDataFrame(placed, "customer_id long, ordered_on string, company string") \
        .withColumn("ordered_on", F.to_date("ordered_on"))
    got = churn.customer_history(rows).select(*KNOWN, "companies").collect()
    assert sorted(map(tuple, got)) == [
        (1, 2, 30, 1, 0, 2), (2, 1, 0, 0, 0, 0), (10, 1, 0, 1, 1, 1)]
    scores = churn.score(churn.customer_history(rows).where("customer_id = 10"), None)
    assert [r.return_score for r in scores.collect()] == [0.5]


def test_later_orders_of_held_out_customers_change_no_score(spark, linked, scratch):
    last = linked.agg(F.max("ordered_on")).first()[0]
    hidden = (F.col("customer_id") % 5 == 0) & (F.col("ordered_on") > F.date_sub(F.lit(last), 30))
    scores = {}
    for name, orders in (("all", linked), ("less", linked.where(
            ~hidden | (F.col("ordered_on") == last)))):
        made = churn.churn_scores(spark, orders, f"{scratch}/{name}").collect()
        scores[name] = {r.customer_id: round(r.return_score, 9) for r in made}
    assert scores["all"] == scores["less"]
    again = churn.score(churn.customer_history(linked),
                        PipelineModel.load(f"{scratch}/all/model"))
    assert scores["all"] == {r.customer_id: round(r.return_score, 9) for r in again.collect()}
    assert spark.read.parquet(f"{scratch}/all/quality").count() == 2


def test_scores_rank_no_worse_than_recency(spark, data_dir):
    scores = churn.churn_scores_from(spark, os.path.join(data_dir, "sf0.1"))
    assert scores.where("is_held_out = 1").count() >= 1000
    quality = churn.ranking_quality(scores)
    assert quality["return_score"] >= quality["recency"] - 0.005

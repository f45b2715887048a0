"""Each customer's chance to order again within 30 days, learned from past orders.

The last 30 days of the feed tell who came back. A customer is described by what was
known when they began: how long ago the last order was, how many there were, how far
apart and with how many companies. Order values are not used, because their gaps are
filled with a median that later orders have a part in.

A logistic regression is fitted on four fifths of the customers. The others are held
out, and their outcomes serve only to measure how well the scores rank them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.loyalty import linked_from
from orderlens.session import work_dir

log = logging.getLogger(__name__)

WINDOW_DAYS = 30
HELD_OUT_EVERY = 5
FEATURES = ("days_since_last", "days_since_first", "log_since", "log_orders", "overdue",
            "log_gap", "companies", "month_orders")


def customer_history(linked: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """One row per customer with an order up to the cutoff, ``days`` before the last day
    of ``linked``: their history up to then, and whether they ordered after it."""
    daily = linked.groupBy("customer_id", "ordered_on").agg(
        F.count("*").alias("n"), F.collect_set("company").alias("with"))
    last_day = linked.agg(F.max("ordered_on").alias("day")).select("day").scalar()
    age = F.datediff(F.date_sub(last_day, days), "ordered_on")
    past = F.col("age") >= 0
    history = daily.withColumn("age", age).groupBy("customer_id").agg(
        F.sum(F.when(past, F.col("n"))).alias("orders_before"),
        F.min(F.when(past, F.col("age"))).alias("days_since_last"),
        F.max("age").alias("days_since_first"), F.count_if(past).alias("order_days"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(past, F.col("with"))))))
        .alias("companies"),
        F.coalesce(F.sum(F.when(past & (F.col("age") < days), F.col("n"))), F.lit(0))
        .alias("month_orders"),
        F.max((~past).cast("int")).alias("returned")).where("orders_before is not null")
    # Mean days between visits; a single visit tells no more than its own age.
    gap = (F.col("days_since_first") - F.col("days_since_last") + 1) \
        / F.greatest(F.col("order_days") - 1, F.lit(1))
    return history.withColumns({
        "log_since": F.log1p("days_since_last"), "log_orders": F.log("orders_before"),
        "log_gap": F.log1p(gap), "overdue": F.log1p(F.col("days_since_last") / gap),
        "is_held_out": (F.pmod("customer_id", F.lit(HELD_OUT_EVERY)) == 0).cast("int")})


def fit(history: DataFrame) -> PipelineModel | None:
    """Model of ``returned`` by customers that are not held out; None without any."""
    known = history.where("is_held_out = 0")
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=1e-4)]).fit(known)


def score(history: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Customers with ``return_score``; without a model all have an even chance."""
    chance = F.lit(0.5)
    if model:
        history = model.transform(history)
        chance = vector_to_array("probability")[1]
    return history.select("customer_id", "orders_before", "days_since_last", "returned",
                          "is_held_out", chance.alias("return_score"))


def ranking_quality(scores: DataFrame) -> dict[str, float]:
    """Area under the ROC curve over held-out customers: of the score, and of ranking
    by the fewest days since the last order."""
    held_out = scores.where("is_held_out = 1").select(
        "returned", "return_score", (-F.col("days_since_last")).cast("double")
        .alias("recency"))
    return {name: BinaryClassificationEvaluator(
        rawPredictionCol=name, labelCol="returned", numBins=0).evaluate(held_out)
        for name in ("return_score", "recency")}


def churn_scores(spark: SparkSession, linked: DataFrame, folder: str) -> DataFrame:
    """Score all customers; the model goes to ``folder``/model and its quality on
    held-out customers to ``folder``/quality."""
    linked.select("customer_id", "ordered_on", "company").write.parquet(f"{folder}/orders")
    history = customer_history(spark.read.parquet(f"{folder}/orders"))
    model = fit(history)
    scores = score(history, model)
    if model:
        model.save(f"{folder}/model")
        quality = ranking_quality(scores)
        spark.createDataFrame(list(quality.items()), "ranked_by string, area double") \
            .coalesce(1).write.parquet(f"{folder}/quality")
        log.info("churn model %s: area under the curve %s", folder, quality)
    return scores


def churn_scores_from(spark: SparkSession, base: str) -> DataFrame:
    """Scores from the raw tables under ``base``, with a new model for each run."""
    folder = f"{work_dir(spark)}/churn-{uuid.uuid4().hex}"
    return churn_scores(spark, linked_from(spark, base), folder)

"""Minutes to promise for each order, learned from past deliveries.

A linear model estimates the delivery time from what is known when an order is placed.
The promise adds a margin that was enough for nine in ten past orders of the same
company and distance band. Every fifth order is held out, to measure how many
promises are kept.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.orders import orders_from
from orderlens.session import work_dir

#: Share of orders that should arrive in time.
KEPT = 0.9
#: Orders that a company and distance band needs for a margin of its own.
LEAST_ORDERS = 30
#: Promise where nothing has been learned yet, and the shortest one, in minutes.
UNKNOWN_MIN, SHORTEST_MIN = 30.0, 1.0

NUMBERS = ["customer_age", "order_value", "distance_km", "items_count", "is_discounted"]
NAMES = ["company", "city", "product_category", "payment_method", "band"]
#: Columns that names are hashed into; rare ones may share a column.
HASHED = 1024


def known_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders with what the model reads, and ``is_held_out``."""
    band = F.concat_ws("|", F.coalesce("company", F.lit("?")),
                       F.coalesce("distance_bucket", F.lit("?")))
    return orders.select(
        "order_id", F.col("delivery_time_min").cast("double").alias("delivery_time_min"),
        *[F.col(c).cast("double").alias(c) for c in NUMBERS], *NAMES[:-1],
        band.alias("band"), F.coalesce((F.col("order_id") % 5 == 0).cast("int"), F.lit(0))
        .alias("is_held_out"))


def fit(known: DataFrame) -> tuple[PipelineModel, DataFrame] | None:
    """Model of the delivery time, and margins per band (null: all orders), from the
    orders that are not held out; None without any."""
    past = known.where("is_held_out = 0 and delivery_time_min is not null")
    if past.isEmpty():
        return None
    model = Pipeline(stages=[
        FeatureHasher(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=HASHED),
        LinearRegression(labelCol="delivery_time_min", predictionCol="expected_min",
                         regParam=1e-3)]).fit(past)
    missed = model.transform(past).select(
        "band", (F.col("delivery_time_min") - F.col("expected_min")).alias("missed"))
    margin = F.percentile_approx("missed", KEPT, 10_000).alias("margin")
    margins = missed.groupBy("band").agg(margin, F.count("*").alias("n")) \
        .where(F.col("n") >= LEAST_ORDERS).select("band", "margin") \
        .union(missed.agg(F.lit(None).cast("string"), margin))
    return model, margins


def promise(known: DataFrame, model: PipelineModel, margins: DataFrame) -> DataFrame:
    """Orders with ``promised_min``. ``margins`` has a row for each band at most."""
    usual = margins.where("band is null").select("margin").scalar()
    minutes = F.col("expected_min") + F.coalesce("margin", usual)
    return model.transform(known).join(
        margins.where("band is not null"), "band", "left").withColumn(
        "promised_min", F.greatest(minutes, F.lit(SHORTEST_MIN)))


def promise_quality(promised: DataFrame) -> DataFrame:
    """Held-out orders, the share of them that is late, and their mean promise."""
    return promised.where("is_held_out = 1").agg(
        F.count("*").alias("orders"), (100 * F.avg("is_late")).alias("late_pct"),
        F.avg("promised_min").alias("avg_promised_min"))


def delivery_promise(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Promise for all orders. ``folder`` gets the model, its margins and its quality."""
    known_orders(orders).write.parquet(f"{folder}/orders")
    known = spark.read.parquet(f"{folder}/orders")
    fitted = fit(known)
    if fitted:
        model, margins = fitted
        model.save(f"{folder}/model")
        margins.write.parquet(f"{folder}/margins")
        known = promise(known, model, spark.read.parquet(f"{folder}/margins"))
    else:
        known = known.withColumn("promised_min", F.lit(UNKNOWN_MIN))
    late = F.coalesce(F.col("delivery_time_min") > F.col("promised_min"), F.lit(False))
    promised = known.select("order_id", "delivery_time_min", "is_held_out", "promised_min",
                            late.cast("int").alias("is_late"))
    promise_quality(promised).write.parquet(f"{folder}/quality")
    return promised


def delivery_promise_from(spark: SparkSession, base: str) -> DataFrame:
    """Promises from the raw tables under ``base``, with a new model for each run."""
    return delivery_promise(spark, orders_from(spark, base),
                            f"{work_dir(spark)}/promise-{uuid.uuid4().hex}")

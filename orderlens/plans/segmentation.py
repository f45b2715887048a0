"""Customer segmentation of orders: complete-case feature rows, z-scaling,
k-means (elbow, silhouette, final four clusters named by their centres),
segment centres, profiles and company mix, PCA projection and explained
variance, and the feature distribution.

Scaling statistics are one scalar subquery; clustering and PCA fit on all
segment rows and bring only k-row metadata to the driver; assignment and
projection are column expressions over the rows.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import (float_half_up, half_even, half_up,
                                         mean_exact, pct_of)
from orderlens.operators.clustering import (covariance_matrix, inertia_by_k,
                                            kmeans_assign,
                                            principal_components,
                                            silhouette_by_k)
from orderlens.operators.impute import scalar_struct
from orderlens.operators.shares import share_pct
from orderlens.plans.orders import orders_from
from orderlens.sources.sinks import stored

log = logging.getLogger(__name__)

# The six features segmentation works on.
FEATURES = ("order_value", "customer_rating", "is_discounted", "distance_km",
            "delivery_time_min", "customer_age")
SEGMENT_COLUMNS = ("order_id", "company", "city", "product_category",
                   "payment_method", *FEATURES)
Z = tuple(f"z_{f}" for f in FEATURES)

N_CLUSTERS = 4
ELBOW_KS = tuple(range(2, 9))
SILHOUETTE_KS = tuple(range(2, 7))

# Segment label rules on a centre in original units, first match wins.
LABEL_RULES = (
    ("Champions", lambda c: (c["order_value"] >= 600)
     & (c["customer_rating"] >= 3.8)),
    ("Loyals", lambda c: (c["order_value"] >= 400)
     & (c["customer_rating"] >= 3.5) & (c["is_discounted"] < 0.5)),
    ("At-Risk", lambda c: (c["is_discounted"] >= 0.5)
     & (c["customer_rating"] < 3.5)),
)
LABEL_DEFAULT = "Price-Sensitive"


def segment_features(orders: DataFrame) -> DataFrame:
    """Complete-case rows: no null key, grouping or feature column."""
    # One test per column: Spark drops those of columns that are never null, and with
    # them the work on columns that the caller doesn't read.
    return orders.select(*SEGMENT_COLUMNS).where(reduce(and_, [
        F.col(c).isNotNull()
        for c in ("order_id", "company", "city", "product_category", *FEATURES)]))


def scaling_stats(rows: DataFrame) -> DataFrame:
    """One row with the mean and population std of each feature."""
    return rows.agg(*[F.avg(F.col(f).cast("double")).alias(f"m_{f}")
                      for f in FEATURES],
                    *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")
                      for f in FEATURES])


def feature_scaling(rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population std over all segment rows; a constant
    feature gives 0. ``stats`` has the ``scaling_stats`` if they are known."""
    s = scalar_struct(scaling_stats(rows) if stats is None else stats)
    z = {f"z_{f}": F.when(s[f"s_{f}"] > 0, (F.col(f).cast("double")
                                             - s[f"m_{f}"]) / s[f"s_{f}"])
         .otherwise(F.lit(0.0)) for f in FEATURES}
    return rows.withColumns(z)


def label_of(centre: dict) -> str:
    """Segment label of a centre given in original feature units."""
    for label, rule in LABEL_RULES:
        if bool(rule(centre)):
            return label
    return LABEL_DEFAULT


def kmeans_segments_with_centres(orders: DataFrame, k: int = N_CLUSTERS,
                                 n_init: int = 10, seed: int = 42
                                 ) -> DataFrame:
    """Segment rows with their scaled features, cluster and segment label."""
    # Stored once: the fit, the labels and the result all read these rows.
    rows = stored(segment_features(orders).select("order_id", "company", *FEATURES),
                  "segment-rows")
    stats = scaling_stats(rows)
    scaled = feature_scaling(
        rows, orders.sparkSession.createDataFrame(stats.collect(), stats.schema))
    assigned, _ = kmeans_assign(scaled, Z, k, n_init=n_init, seed=seed)
    # Centres in original units are the per-cluster feature means.
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]).collect()
    labels = {r["cluster"]: label_of(r.asDict()) for r in means}
    if len(set(labels.values())) < len(labels):
        log.warning("two or more clusters share a segment label: %s", labels)
    mapping = F.create_map(*[x for c, lab in sorted(labels.items())
                             for x in (F.lit(c), F.lit(lab))])
    return assigned.withColumn("segment_label", mapping[F.col("cluster")])


def kmeans_segments(orders: DataFrame, **kw) -> DataFrame:
    """order_id, company, cluster (0..k-1) and segment label per row."""
    return kmeans_segments_with_centres(orders, **kw).select(
        "order_id", "company", F.col("cluster").cast("int").alias("cluster"),
        "segment_label")


def segment_centres(labelled: DataFrame) -> DataFrame:
    """Per cluster: label, size and centre in original units (2 dp)."""
    return labelled.groupBy("cluster", "segment_label").agg(
        F.count(F.lit(1)).alias("orders"),
        *[half_up(mean_exact(F.col(f)), 2).alias(f) for f in FEATURES]) \
        .withColumn("cluster", F.col("cluster").cast("int"))


def segment_profile(labelled: DataFrame) -> DataFrame:
    """Per segment label: feature means, order count and share."""
    agg = labelled.groupBy("segment_label").agg(
        *[half_even(mean_exact(F.col(f)), 2).alias(f) for f in FEATURES],
        F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return agg.withColumn("share_pct",
                          half_even(pct_of(F.col("order_count"), total), 1))


def segment_mix_by_company(labelled: DataFrame) -> DataFrame:
    """Share of each segment within each company's segment rows."""
    return labelled.groupBy("company", "segment_label") \
        .agg(F.count(F.lit(1)).alias("orders")) \
        .withColumn("pct_of_company", share_pct("orders", ["company"]))


def kmeans_elbow(orders: DataFrame, ks=ELBOW_KS, n_init: int = 10,
                 seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares on the scaled features per k."""
    scaled = feature_scaling(segment_features(orders))
    spark = orders.sparkSession
    rows = inertia_by_k(scaled, Z, ks, n_init=n_init, seed=seed)
    return spark.createDataFrame([(k, round(v, 2)) for k, v in rows],
                                 "k int, inertia double")


def silhouette_scan(orders: DataFrame, ks=SILHOUETTE_KS, n_init: int = 10,
                    seed: int = 42) -> DataFrame:
    """Silhouette per k over all segment rows; best_k marks the maximum."""
    scaled = feature_scaling(segment_features(orders))
    spark = orders.sparkSession
    rows = silhouette_by_k(scaled, Z, ks, n_init=n_init, seed=seed)
    best = max(rows, key=lambda kv: kv[1])[0]
    return spark.createDataFrame(
        [(k, round(v, 4), 1 if k == best else 0) for k, v in rows],
        "k int, silhouette double, is_best int")


def _pca(orders: DataFrame):
    scaled = feature_scaling(segment_features(orders))
    vals, vecs = principal_components(covariance_matrix(scaled, Z), 2)
    return scaled, vals, vecs


def _dot(vec) -> Column:
    expr = None
    for col, w in zip(Z, vec):
        term = F.col(col) * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def pca_projection(orders: DataFrame) -> DataFrame:
    """Every segment row on the first two principal components (4 dp)."""
    scaled, _, vecs = _pca(orders)
    return scaled.select("order_id",
                         F.round(_dot(vecs[:, 0]), 4).alias("pca_x"),
                         F.round(_dot(vecs[:, 1]), 4).alias("pca_y"))


def pca_explained_variance(orders: DataFrame) -> DataFrame:
    """Eigenvalue and explained share of the first two components."""
    _, vals, _ = _pca(orders)
    total = float(vals.sum())
    spark = orders.sparkSession
    return spark.createDataFrame(
        [(i + 1, float(vals[i]), float(vals[i] / total) if total else 0.0)
         for i in range(2)],
        "component int, eigenvalue double, explained_ratio double")


def segment_feature_distribution(orders: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per feature, from one
    aggregate pass over the segment rows."""
    rows = segment_features(orders)

    def stats(f: str) -> list[Column]:
        x = F.col(f).cast("double")
        return [F.count(x).alias(f"{f}__n"),
                half_up(mean_exact(F.col(f)), 2).alias(f"{f}__mean"),
                F.round(F.stddev_samp(x), 2).alias(f"{f}__sd"),
                F.round(F.min(x), 2).alias(f"{f}__min"),
                float_half_up(F.percentile(x, 0.25), 2).alias(f"{f}__p25"),
                float_half_up(F.percentile(x, 0.5), 2).alias(f"{f}__p50"),
                float_half_up(F.percentile(x, 0.75), 2).alias(f"{f}__p75"),
                F.round(F.max(x), 2).alias(f"{f}__max")]
    wide = rows.agg(*[c for f in FEATURES for c in stats(f)])
    names = ("n", "mean", "sd", "min", "p25", "p50", "p75", "max")
    out = ("n", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"),
                               *[F.col(f"{f}__{n}").alias(o)
                                 for n, o in zip(names, out)])
                      for f in FEATURES])
    return wide.select(F.inline(cells))


# ---- (spark, base) entry points --------------------------------------------

def segment_features_from(spark: SparkSession, base: str) -> DataFrame:
    return segment_features(orders_from(spark, base))


def feature_scaling_from(spark: SparkSession, base: str) -> DataFrame:
    return feature_scaling(segment_features(orders_from(spark, base))) \
        .select("order_id", *Z)


def kmeans_elbow_from(spark: SparkSession, base: str) -> DataFrame:
    return kmeans_elbow(orders_from(spark, base))


def silhouette_scan_from(spark: SparkSession, base: str) -> DataFrame:
    return silhouette_scan(orders_from(spark, base))


def kmeans_segments_from(spark: SparkSession, base: str) -> DataFrame:
    return kmeans_segments(orders_from(spark, base))


def segment_centres_from(spark: SparkSession, base: str) -> DataFrame:
    return segment_centres(kmeans_segments_with_centres(orders_from(spark, base)))


def segment_profile_from(spark: SparkSession, base: str) -> DataFrame:
    return segment_profile(kmeans_segments_with_centres(orders_from(spark, base)))


def segment_mix_by_company_from(spark: SparkSession, base: str) -> DataFrame:
    return segment_mix_by_company(
        kmeans_segments_with_centres(orders_from(spark, base)))


def pca_projection_from(spark: SparkSession, base: str) -> DataFrame:
    return pca_projection(orders_from(spark, base))


def pca_explained_variance_from(spark: SparkSession, base: str) -> DataFrame:
    return pca_explained_variance(orders_from(spark, base))


def segment_feature_distribution_from(spark: SparkSession,
                                      base: str) -> DataFrame:
    return segment_feature_distribution(orders_from(spark, base))

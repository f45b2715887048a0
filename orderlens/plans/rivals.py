"""Where stores compete: rival and own stores within delivery reach, and the nearest.

Stores are compared through a grid, so none is paired with stores far away. The work
grows with the number of stores that lie within reach of each other.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from orderlens.operators.nearest import nearest_place
from orderlens.plans.stores import LAT_RANGE, stores_from
from orderlens.session import work_dir
from orderlens.sources.sinks import write_table

REACH_KM = 3.0
#: Grid cells in degrees for the search of the nearest store. City stores are dense.
LEVELS = (0.02, 0.5, 8.0)

STORE = ["company", "store_id"]


def _others(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("company").alias("other_company"),
                         F.col("store_id").alias("other_id"),
                         F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"))


def stores_in_reach(stores: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``rivals_in_reach`` and ``own_in_reach`` of stores that have any store in reach."""
    # Cells are as wide as the reach at the latitude where degrees are narrowest.
    angle = reach_km / EARTH_RADIUS_KM
    narrowest = math.cos(math.radians(max(map(abs, LAT_RANGE))))
    height = math.degrees(angle) * 1.001
    width = math.degrees(2 * math.asin(min(1.0, math.sin(angle / 2) / narrowest))) * 1.001

    def cell(degrees: str, size: float) -> Column:
        return F.floor(F.col(degrees) / size)

    around = F.sequence(F.lit(-1), F.lit(1))
    here = stores.select(*STORE, "lat", "lng", cell("lat", height).alias("i"),
                         cell("lng", width).alias("j"))
    there = _others(stores) \
        .withColumn("i", F.explode(F.transform(around, lambda d: cell("other_lat", height) + d))) \
        .withColumn("j", F.explode(F.transform(around, lambda d: cell("other_lng", width) + d)))
    own = F.col("company") == F.col("other_company")
    return here.join(there, ["i", "j"]) \
        .where(~own | (F.col("store_id") != F.col("other_id"))) \
        .where(haversine_km(F.col("lat"), F.col("lng"), F.col("other_lat"),
                            F.col("other_lng")) <= reach_km) \
        .groupBy(*STORE).agg(F.count_if(~own).alias("rivals_in_reach"),
                             F.count_if(own).alias("own_in_reach"))


def store_rivals(stores: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Stores in reach of each store, its nearest rival and its nearest own store.

    Of rivals at equal distance the one with the smaller company name, then id, counts.
    ``stores`` is read several times, so pass a stored table.
    """
    def nearest(match: Column) -> DataFrame:
        return nearest_place(stores, _others(stores), STORE, place_id="other_company",
                             place_cols=["other_id"], place_lat="other_lat",
                             place_lng="other_lng", levels=LEVELS, match=match)

    own = F.col("company") == F.col("other_company")
    rival = nearest(~own).select(
        *STORE, F.col("other_company").alias("nearest_rival_company"),
        F.col("other_id").alias("nearest_rival_id"),
        F.col("distance_km").alias("nearest_rival_km"))
    sister = nearest(own & (F.col("store_id") != F.col("other_id"))).select(
        *STORE, F.col("distance_km").alias("nearest_own_km"))
    return stores.select(*STORE).join(stores_in_reach(stores, reach_km), STORE, "left") \
        .fillna(0, ["rivals_in_reach", "own_in_reach"]) \
        .join(rival, STORE, "left").join(sister, STORE, "left")


def store_rivals_from(spark: SparkSession, base: str) -> DataFrame:
    """Rivals in the store network that is built from the raw tables under ``base``."""
    path = f"{work_dir(spark)}/stores-{uuid.uuid4().hex}"
    return store_rivals(spark.read.parquet(write_table(stores_from(spark, base), path)))

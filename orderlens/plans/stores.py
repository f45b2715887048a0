"""The dark-store network from three feeds with different columns.

Feeds A and B carry only coordinates, so each of their stores takes city and
state from the nearest gazetteer place (grid nearest-place join). Feed C
names its city and state but carries test rows. City names are conformed
through the alias table (suburbs and spelling variants to the city), and
points outside the country box are removed last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import trim_blanks
from orderlens.operators.lookup import replace_from_lookup
from orderlens.operators.nearest import nearest_place
from orderlens.sources.tables import read_table

# Brand of each store feed.
FEED_A_COMPANY = "Zipcart"
FEED_B_COMPANY = "Dashly Mart"
FEED_C_COMPANY = "Quikbee"

# City value that marks test rows in feed C.
TEST_CITY = "Test City"

# Country bounding box, inclusive (degrees).
LAT_RANGE = (6.0, 37.0)
LNG_RANGE = (68.0, 98.0)

STORE_COLUMNS = ("store_id", "store_name", "company", "city", "state", "lat",
                 "lng")
GEOCODE_COLUMNS = ("company", "store_id", "place_id", "place", "admin1",
                   "distance_km")


def _feed_points(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    a = feed_a.select(F.lit(FEED_A_COMPANY).alias("company"),
                      F.col("id").alias("store_id"),
                      F.concat(F.lit(FEED_A_COMPANY + "-"),
                               F.col("id").cast("string")).alias("store_name"),
                      "lat", "lng")
    b = feed_b.select(F.lit(FEED_B_COMPANY).alias("company"),
                      F.col("id").alias("store_id"),
                      F.col("locality").alias("store_name"), "lat", "lng")
    return a.unionByName(b)


def geocode_stores(feed_a: DataFrame, feed_b: DataFrame,
                   gazetteer: DataFrame) -> DataFrame:
    """Nearest gazetteer place, its state and distance for stores of the two
    coordinate-only feeds (points outside the country box included)."""
    pts = _feed_points(feed_a, feed_b)
    near = nearest_place(pts, gazetteer, keys=["company", "store_id"])
    return near.select(*GEOCODE_COLUMNS)


def in_country_box(lat: F.Column, lng: F.Column) -> F.Column:
    return lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)


def _union_feeds(feed_a: DataFrame, feed_b: DataFrame, feed_c: DataFrame,
                 gazetteer: DataFrame) -> DataFrame:
    pts = _feed_points(feed_a, feed_b)
    near = nearest_place(pts, gazetteer, keys=["company", "store_id"])
    ab = pts.join(near.select("company", "store_id",
                              F.col("place").alias("raw_city"),
                              F.col("admin1").alias("state")),
                  ["company", "store_id"], "left")
    c = feed_c.where(~F.col("city").eqNullSafe(TEST_CITY)).select(
        F.lit(FEED_C_COMPANY).alias("company"), F.col("id").alias("store_id"),
        F.col("name").alias("store_name"), "lat", "lng",
        F.col("city").alias("raw_city"), "state")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True),
                  [ab, c])


def build_store_network(feed_a: DataFrame, feed_b: DataFrame,
                        feed_c: DataFrame, gazetteer: DataFrame,
                        city_alias: DataFrame) -> DataFrame:
    """One row per kept store: store_id, store_name, company, city, state,
    lat, lng. Store ids repeat across companies."""
    stores = _union_feeds(feed_a, feed_b, feed_c, gazetteer)
    conformed = replace_from_lookup(stores, trim_blanks(F.col("raw_city")),
                                    "city", city_alias, "alias", "city")
    conformed = conformed.withColumn(
        "city", F.when(F.col("raw_city").isNull(), F.lit("Unknown"))
        .otherwise(F.col("city")))
    return conformed.where(in_country_box(F.col("lat"), F.col("lng"))) \
        .select(*STORE_COLUMNS)


def store_network_report(feed_a: DataFrame, feed_b: DataFrame,
                         feed_c: DataFrame) -> DataFrame:
    """Rows removed per feed: (table_name, metric, value)."""
    def out_of_box(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(~in_country_box(F.col("lat"), F.col("lng")))
                      .alias("value")) \
            .select(F.lit(name).alias("table_name"),
                    F.lit("out_of_box_removed").alias("metric"), "value")
    kept_c = feed_c.where(~F.col("city").eqNullSafe(TEST_CITY))
    test_rows = feed_c.agg(F.count_if(F.col("city").eqNullSafe(TEST_CITY))
                           .alias("value")) \
        .select(F.lit("store_feed_c").alias("table_name"),
                F.lit("test_rows_removed").alias("metric"), "value")
    return reduce(DataFrame.unionByName, [
        out_of_box(feed_a, "store_feed_a"), out_of_box(feed_b, "store_feed_b"),
        out_of_box(kept_c, "store_feed_c"), test_rows])


def stores_from(spark: SparkSession, base: str) -> DataFrame:
    """Store network built from the raw tables under ``base``."""
    return build_store_network(*(read_table(spark, base, n) for n in (
        "store_feed_a", "store_feed_b", "store_feed_c", "gazetteer",
        "city_alias")))


def geocode_stores_from(spark: SparkSession, base: str) -> DataFrame:
    return geocode_stores(read_table(spark, base, "store_feed_a"),
                          read_table(spark, base, "store_feed_b"),
                          read_table(spark, base, "gazetteer"))

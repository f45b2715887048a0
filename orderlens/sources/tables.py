"""Raw feed schemas and readers.

Every raw input is read with an explicit schema: schema inference costs a
pass over the data and drifts with it, and a declared schema lets the
Parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_FEED = _schema(
    ("order_id", _L), ("ingest_seq", _L), ("loaded_at", T.TimestampNTZType()),
    ("company", _S), ("city", _S), ("customer_age", _I), ("order_value", _D),
    ("delivery_time_min", _D), ("distance_km", _D), ("items_count", _I),
    ("product_category", _S), ("payment_method", _S),
    ("customer_rating", _D), ("discount_applied", _S),
    ("delivery_partner_rating", _D))

FEEDBACK_FEED = _schema(
    ("order_id", _S), ("customer_id", _S), ("platform", _S),
    ("order_datetime", _S), ("delivery_time_min", _I),
    ("product_category", _S), ("order_value", _I),
    ("customer_feedback", _S), ("service_rating", _I),
    ("delivery_delay", _S), ("refund_requested", _S))

ORDER_CUSTOMERS = _schema(("order_id", _L), ("customer_id", _L),
                          ("ordered_on", T.DateType()))

STORE_FEED_A = _schema(("id", _L), ("lat", _D), ("lng", _D), ("accuracy", _D))
STORE_FEED_B = _schema(("id", _L), ("locality", _S), ("lat", _D), ("lng", _D))
STORE_FEED_C = _schema(("id", _L), ("name", _S), ("city", _S), ("lat", _D),
                       ("lng", _D), ("state", _S))

CENSUS_RAW = _schema(
    ("level", _S), ("tru", _S), ("state", _I), ("district", _I), ("name", _S),
    ("tot_p", _L), ("no_hh", _L), ("p_lit", _L), ("p_ill", _L),
    ("tot_work_p", _L), ("main_ot_p", _L), ("non_work_p", _L))

GAZETTEER = _schema(("place_id", _L), ("place", _S), ("admin1", _S),
                    ("lat", _D), ("lng", _D))
CITY_ALIAS = _schema(("alias", _S), ("city", _S))
DISTRICT_OVERRIDE = _schema(("city_key", _S), ("district_key", _S))
BRAND_ALIAS = _schema(("raw_name", _S), ("company", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_feed": ORDER_FEED,
    "feedback_feed": FEEDBACK_FEED,
    "order_customers": ORDER_CUSTOMERS,
    "store_feed_a": STORE_FEED_A,
    "store_feed_b": STORE_FEED_B,
    "store_feed_c": STORE_FEED_C,
    "census_raw": CENSUS_RAW,
    "gazetteer": GAZETTEER,
    "city_alias": CITY_ALIAS,
    "district_override": DISTRICT_OVERRIDE,
    "brand_alias": BRAND_ALIAS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))


def stream_files(spark: SparkSession, schema: StructType, source: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``source``.

    All files that are there are read at once, unless a limit is given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)

"""Data-quality profile of the raw feeds and of the cleaning outcome, as
one tidy table (table_name, column_name, metric, value).

Rows and nulls of all columns come from one pass over each table. Exact distinct
counts are a small aggregate for each column, so the Parquet scan of each reads a
single column and none multiplies the rows (one aggregate with several distinct counts
would copy every row once per column).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.census import clean_census_report
from orderlens.plans.customers import clean_customer_orders_report
from orderlens.plans.orders import clean_orders_report
from orderlens.plans.stores import store_network_report
from orderlens.sources.tables import read_table

PROFILED_TABLES = ("order_feed", "feedback_feed", "store_feed_a",
                   "store_feed_b", "store_feed_c", "census_raw")


def _row(table: str, column: str, metric: str, value) -> list:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(metric).alias("metric"), value.cast("long").alias("value")]


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """rows, and per column nulls and distinct non-null values."""
    cells = F.array(
        F.struct(F.lit("").alias("column_name"), F.lit("rows").alias("metric"),
                 F.count(F.lit(1)).alias("value")),
        *[F.struct(F.lit(c).alias("column_name"), F.lit("nulls").alias("metric"),
                   F.count_if(F.col(c).isNull()).alias("value")) for c in df.columns])
    parts = [df.agg(cells.alias("cells")).select(
        F.lit(table).alias("table_name"), F.inline("cells"))]
    parts += [df.select(c).agg(*_row(table, c, "distinct", F.count_distinct(F.col(c))))
              for c in df.columns]
    return reduce(DataFrame.unionByName, parts)


def _tag(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "column_name",
                     "metric", F.col("value").cast("long").alias("value"))


def dq_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile plus job metrics: duplicates removed, nulls filled per
    imputed order column, store rows removed, census rows kept."""
    parts = [profile_table(tables[t], t) for t in PROFILED_TABLES]
    parts.append(_tag(clean_orders_report(tables["order_feed"]), "order_feed"))
    parts.append(_tag(clean_customer_orders_report(tables["feedback_feed"]),
                      "feedback_feed"))
    stores = store_network_report(tables["store_feed_a"],
                                  tables["store_feed_b"],
                                  tables["store_feed_c"])
    parts.append(stores.select("table_name", F.lit("").alias("column_name"),
                               "metric", F.col("value").cast("long")))
    census = clean_census_report(tables["census_raw"])
    parts.append(census.select(*_row("census_raw", "", "rows_kept",
                                     F.col("rows_kept"))))
    return reduce(DataFrame.unionByName, parts)


def dq_report_from(spark: SparkSession, base: str) -> DataFrame:
    return dq_report({t: read_table(spark, base, t) for t in PROFILED_TABLES})

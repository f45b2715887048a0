"""Write the cleaned and the expansion tables once, for reports to read.

Reports take DataFrames, so ``executive.market_share(published(spark, folder,
"clean_orders"))`` groups the stored table and cleans nothing again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import census, customers, network, orders, stores
from orderlens.session import work_dir
from orderlens.sources.sinks import publish_tables, write_table
from orderlens.sources.tables import read_table

CLEAN_TABLES = {"orders": orders.orders_from,
                "customer_orders": customers.customer_orders_from,
                "stores": stores.stores_from, "census": census.census_from}

#: Cleaned tables by the name of their job, with the raw feeds they are made from.
REFRESHED = {
    "clean_orders": (orders.orders_from, ("order_feed",)),
    "clean_customer_orders": (customers.customer_orders_from, ("feedback_feed",)),
    "build_store_network": (stores.stores_from,
                            ("store_feed_a", "store_feed_b", "store_feed_c")),
    "clean_census": (census.census_from, ("census_raw",)),
}


def write_clean_tables(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Clean the raw tables under ``base`` and write them under ``out``.

    Returns the path of each table.
    """
    return {name: write_table(clean(spark, base), f"{out.rstrip('/')}/{name}")
            for name, clean in CLEAN_TABLES.items()}


def _rejected(spark: SparkSession, base: str) -> dict[str, int]:
    """Raw rows that cleaning leaves out though they are no duplicates."""
    raw = read_table(spark, base, "census_raw")
    dropped = stores.store_network_report(
        *(read_table(spark, base, name) for name in REFRESHED["build_store_network"][1]))
    return {"build_store_network": dropped.agg(F.sum("value")).first()[0] or 0,
            "clean_census": raw.count() - census.clean_census_report(raw).first()["rows_kept"]}


def refresh_cleaned_tables(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Clean all raw feeds under ``base`` and publish the tables in ``folder``.

    Returns the manifest: rows read, written, removed as duplicates and rejected for
    each table. Every row read must be accounted for, else the run fails and the
    tables of the last one stay current.
    """
    rejected = _rejected(spark, base)
    manifest = []

    def account(written: dict[str, DataFrame]) -> None:
        for name, (_, feeds) in REFRESHED.items():
            raw = [read_table(spark, base, feed) for feed in feeds]
            read = sum(feed.count() for feed in raw)
            copies = 0 if name in rejected else \
                read - raw[0].select("order_id").distinct().count()
            row = (name, read, written[name].count(), copies, rejected.get(name, 0))
            if row[1] != sum(row[2:]):
                raise ValueError(f"{name}: {read} rows read, but written, duplicates and "
                                 f"rejected are {row[2:]}")
            manifest.append(row)

    publish_tables(spark, folder, {name: clean(spark, base) for name, (clean, _)
                                   in REFRESHED.items()}, verify=account)
    return spark.createDataFrame(
        manifest, "table_name string, rows_read long, rows_written long, "
                  "duplicates_removed long, rows_rejected long")


def publish_expansion_tables(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Publish store density, expansion priorities and each company's ten best districts.

    Returns rows written and the highest score per table and company. The two company
    tables are stored in a part for each company.
    """
    joined = network.density_census_from(spark, base)
    priority = network.expansion_priority(joined)
    by_company = {name: ["company"] for name in ("expansion_priority", "expansion_top10")}
    stored = publish_tables(spark, folder, {
        "metro_density": network.metro_density(joined), "expansion_priority": priority,
        "expansion_top10": network.expansion_top10(priority)}, by_company)
    companies = spark.createDataFrame(
        [(name,) for name, _ in network.COMPANY_COLUMNS], "company string")
    written = [stored["metro_density"].agg(
        F.lit("metro_density").alias("table_name"), F.lit("All").alias("company"),
        F.count("*").alias("rows_written"), F.lit(None).cast("double").alias("top_score"))]
    for name in by_company:
        written.append(companies.join(stored[name], "company", "left").groupBy(
            F.lit(name).alias("table_name"), "company").agg(
            F.count("expansion_priority").alias("rows_written"),
            F.max("expansion_priority").alias("top_score")))
    return reduce(DataFrame.union, written)


# ---- (spark, base) entry points: tables go to the session's work folder -----

def refresh_cleaned_tables_from(spark: SparkSession, base: str) -> DataFrame:
    return refresh_cleaned_tables(spark, base, f"{work_dir(spark)}/cleaned-tables")


def publish_expansion_tables_from(spark: SparkSession, base: str) -> DataFrame:
    return publish_expansion_tables(spark, base, f"{work_dir(spark)}/expansion-tables")

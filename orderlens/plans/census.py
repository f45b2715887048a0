"""Urban district rows of the census with literacy and household size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import dec
from orderlens.functions.text import title_case, trim_blanks
from orderlens.sources.tables import read_table

CENSUS_COLUMNS = (
    "state_code", "district_code", "district_name", "urban_population",
    "households", "literate_pop", "illiterate_pop", "total_workers",
    "service_workers", "non_workers", "literacy_rate", "avg_household_size")


def _urban_districts(census_raw: DataFrame) -> DataFrame:
    return census_raw.where((F.col("level") == "DISTRICT")
                            & (F.col("tru") == "Urban"))


def clean_census(census_raw: DataFrame) -> DataFrame:
    """One row per urban district with non-null population and households."""
    kept = _urban_districts(census_raw) \
        .where(F.col("tot_p").isNotNull() & F.col("no_hh").isNotNull())
    pop, hh, lit = (dec(F.col(c), 20, 0) for c in ("tot_p", "no_hh", "p_lit"))
    rate = F.when(pop != 0, F.round(lit * 100 / pop, 2))
    size = F.when(hh != 0, F.round(pop / hh, 2))
    return kept.select(
        F.col("state").alias("state_code"),
        F.col("district").alias("district_code"),
        trim_blanks(title_case(F.col("name"))).alias("district_name"),
        F.col("tot_p").alias("urban_population"),
        F.col("no_hh").alias("households"),
        F.col("p_lit").alias("literate_pop"),
        F.col("p_ill").alias("illiterate_pop"),
        F.col("tot_work_p").alias("total_workers"),
        F.col("main_ot_p").alias("service_workers"),
        F.col("non_work_p").alias("non_workers"),
        rate.cast(T.DecimalType(7, 2)).alias("literacy_rate"),
        size.cast(T.DecimalType(7, 2)).alias("avg_household_size"))


def clean_census_report(census_raw: DataFrame) -> DataFrame:
    """Rows dropped for null population or households, and rows kept."""
    urban = _urban_districts(census_raw)
    return urban.agg(
        F.count_if(F.col("tot_p").isNull() | F.col("no_hh").isNull())
        .alias("dropped_null_population_or_households"),
        F.count_if(F.col("tot_p").isNotNull() & F.col("no_hh").isNotNull())
        .alias("rows_kept"))


def census_from(spark: SparkSession, base: str) -> DataFrame:
    return clean_census(read_table(spark, base, "census_raw"))

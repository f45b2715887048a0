"""Writers for job outputs.

Outputs are Parquet: columnar, splittable and carrying their schema. A table
that is split per company is written with ``partitionBy`` so readers prune
whole folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder, and read back, so that
    several readers don't repeat the work above it."""
    path = write_table(df, f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}",
                       mode="error")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, on any file system that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def publish_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None,
                   verify: Callable[[dict[str, DataFrame]], None] | None = None
                   ) -> dict[str, DataFrame]:
    """Write ``tables`` under ``folder`` so that readers see all of them or none.

    Each run writes to folders of its own. Only when every table is stored, and
    ``verify`` (given the stored tables) has raised nothing, does an entry in the
    list of versions make them the current ones. A run that fails so leaves the
    tables of the last one in place. Returns the stored tables.
    """
    version = versions(spark, folder).agg(F.max("version")).first()[0] or 0
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    paths = {name: write_table(table, f"{run}/{name}", (partition_by or {}).get(name),
                               mode="error") for name, table in tables.items()}
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    if verify:
        verify(stored)
    spark.createDataFrame([(version + 1, *item) for item in paths.items()], VERSIONS) \
        .coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{LIST}")
    return stored


LIST, VERSIONS = "_versions", "version int, table_name string, path string"


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """All published versions of the tables under ``folder`` with their paths."""
    path = f"{folder.rstrip('/')}/{LIST}"
    return spark.read.schema(VERSIONS).parquet(path) if path_exists(spark, path) \
        else spark.createDataFrame([], VERSIONS)


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current version of table ``name`` under ``folder``."""
    found = versions(spark, folder).where(F.col("table_name") == name) \
        .agg(F.max_by("path", "version")).first()[0]
    if not found:
        raise ValueError(f"no table {name} has been published in {folder}")
    return spark.read.parquet(found)

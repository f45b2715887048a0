"""Helpers shared by the corpus operators: table readers and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import table_path


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read corpus table ``name`` (``documents``, ``pages``, ...) in full."""
    return spark.read.parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """Folder that the driver and all executors share.

    This is ``spark.checkpoint.dir`` where the cluster names one, else the
    checkpoint folder of the context, else a folder in the warehouse.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir") + "/_work")
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Folders of the tables staged in the innermost ``staging`` block of this thread.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staging() -> Iterator[list[str]]:
    """Collect the folders of the tables that are staged inside the block."""
    folders: list[str] = []
    outer = _STAGED.set(folders)
    try:
        yield folders
    finally:
        _STAGED.reset(outer)


def remove_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete the tables that a ``staging`` block collected.

    Call it when all results that were made from them are stored.
    """
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Spark's setting to delete a query's shuffle files as soon as the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: what follows reads committed files, so a lost
    executor never repeats the work above, and several readers share it. The
    shuffle files of the write are of no more use and go at once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    folders = _STAGED.get()
    if folders is not None:
        folders.append(path)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

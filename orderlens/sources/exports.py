"""Load feeds from CSV exports, and set aside the records that don't fit.

Types are declared, never guessed. A record is rejected as a whole when a value doesn't
fit its column's type or fields are missing or too many. Text comes through as it is:
an empty field is null and a quoted empty one is empty text; quotes inside quotes are
doubled. Quoted text may hold line breaks. Many tasks share a large file all the same:
they read its lines, and lines that are parts of one record are put together after that.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.sinks import publish_tables, write_table

RECORD = "_record"
#: No text holds this, so quoted text never reads as null.
NO_TEXT = "\x00null"
FORMAT = {"escape": '"', "nullValue": NO_TEXT, "emptyValue": "", "mode": "PERMISSIVE",
          "columnNameOfCorruptRecord": RECORD}

QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
#: A line at whose end quoted text is still open. What follows a closing quote belongs to
#: the field, up to the next comma.
OPEN = rf'^(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{QUOTED}\z'


def _places(opens: Column, stays: Column, empty: Column, part: Column) -> Column:
    """Record number of each line in its part of a file, and how it lies in the record.

    Whether a part begins inside quoted text is known only when those before it have been
    read, so there are two answers: ``n0`` and ``at0`` if it doesn't, ``n1`` and ``at1`` if
    it does. Records count from 1, and 0 is one that began earlier; empty lines between
    records have -1. ``at`` is 0 for a record on one line, 1 for the first line of a
    longer one, 3 for lines within it and 2 for its last.
    """
    @F.pandas_udf("n0 long, at0 int, n1 long, at1 int")
    def places(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            rows = []
            for opened, stayed, blank, key in zip(*[x.tolist() for x in batch]):
                if key != current:
                    current, n0, n1, in0, in1 = key, 0, 0, False, True
                skip0, skip1 = blank and not in0, blank and not in1
                n0 += not (in0 or blank)
                n1 += not (in1 or blank)
                after0, after1 = stayed if in0 else opened, stayed if in1 else opened
                rows.append((-1 if skip0 else n0, 2 * in0 + after0,
                             -1 if skip1 else n1, 2 * in1 + after1))
                in0, in1 = after0, after1
            yield pd.DataFrame(rows, columns=["n0", "at0", "n1", "at1"])

    return places(opens, stays, empty, part)


def _records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Text of each record of the CSV files in ``path``, without their headers.

    The lines are stored in ``folder``, so that all steps see the same parts of files.
    """
    text, part = F.col("value"), ("file", "start")
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    write_table(lines.withColumn("place", _places(
        text.rlike(OPEN), F.concat(F.lit('"'), text).rlike(OPEN), text == "",
        F.xxhash64(*part))).select("value", *part, "line", "place.*"), folder, mode="error")
    lines = spark.read.parquet(folder)
    # One row for each part of a file, which is what one task reads.
    ends = lines.groupBy(*part).agg(
        F.max("n0").alias("n0"), F.max("n1").alias("n1"), F.max_by("at0", "line").alias("at0"),
        F.max_by("at1", "line").alias("at1")).orderBy(*part).collect()
    begins, file = [], None
    for end in ends:
        if end.file != file:
            file, inside, before = end.file, 0, 0
        begins.append((file, end.start, inside, before))
        before += max(end[f"n{inside}"], 0)
        inside = end[f"at{inside}"] % 2
    known = lambda x: F.when(F.col("inside") == 1, F.col(f"{x}1")).otherwise(F.col(f"{x}0"))
    placed = lines.join(F.broadcast(spark.createDataFrame(
        begins, "file string, start long, inside int, before long")), [*part]) \
        .withColumns({"n": known("n"), "at": known("at")}).where("n >= 0") \
        .withColumn("n", F.col("n") + F.col("before")).where("n > 1")
    longer = placed.where("at > 0").groupBy("file", "n").agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines"))
    return placed.where("at = 0").select("value").union(
        longer.select(F.array_join("lines.value", "\n")))


def read_export(spark: SparkSession, path: str, schema: T.StructType,
                folder: str) -> DataFrame:
    """Records of the CSV files in ``path``; ``_record`` has the text of those that
    don't fit. Store the result before selecting from it: Spark checks only the
    columns that are asked for. ``folder`` is a new one for the lines of the files."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in [*schema, T.StructField(RECORD, T.StringType())])
    return _records(spark, path, folder).select(F.from_csv(
        "value", fields, {**FORMAT, "multiLine": "true", "lineSep": "\n"}).alias("fields")) \
        .select("fields.*")


def _reason(schema: T.StructType) -> Column:
    """Why a record was rejected: its fields are read again as text."""
    plain = ", ".join(f"`{name}` string" for name in [*schema.names, RECORD])
    text = F.from_csv(RECORD, plain, FORMAT)
    wrong = F.array_compact(F.array(*[
        F.when(F.col(field.name).isNull() & text[field.name].isNotNull(),
               F.lit(f"{field.name} is no {field.dataType.simpleString()}"))
        for field in schema]))
    return F.when(text[RECORD].isNotNull() | (F.size(wrong) == 0),
                  "wrong number of fields").otherwise(F.array_join(wrong, ", "))


def load_exports(spark: SparkSession, exports: dict[str, tuple[str, T.StructType]],
                 folder: str) -> DataFrame:
    """Load ``exports`` (feed name -> path of its files, and schema) into ``folder``.

    Publishes a typed table for each feed and ``<feed>_rejected`` with the text of each
    rejected record and the reason. Returns records read, accepted and rejected.
    """
    tables, run = {}, f"{folder.rstrip('/')}/parsed-{uuid.uuid4().hex}"
    for name, (path, schema) in exports.items():
        read_export(spark, path, schema, f"{run}/{name}-lines").write.parquet(f"{run}/{name}")
        parsed = spark.read.parquet(f"{run}/{name}")
        tables[name] = parsed.where(F.col(RECORD).isNull()).drop(RECORD)
        tables[f"{name}_rejected"] = parsed.where(F.col(RECORD).isNotNull()).select(
            F.col(RECORD).alias("record"), _reason(schema).alias("reason"))
    stored = publish_tables(spark, folder, tables)
    count = lambda name: stored[name].agg(F.count("*").alias("n"))
    return reduce(DataFrame.union, [
        count(name).join(count(f"{name}_rejected").withColumnRenamed("n", "rejected")).select(
            F.lit(name).alias("feed"), (F.col("n") + F.col("rejected")).alias("records"),
            F.col("n").alias("accepted"), "rejected") for name in exports])

"""Loading of CSV exports with text of all kinds and damaged records, made up here."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import types as T

from orderlens.sources.exports import FORMAT, RECORD, load_exports, read_export
from orderlens.sources.sinks import published
from orderlens.sources.tables import STORE_FEED_B

TEXTS = ["plain", " outer blanks ", "\ttab\t", 'a "quoted" word', "a, b", "back\\slash\\",
         "two\nlines", "carriage\r\nreturn", "\r", "दुकान 店 🛒", "", None, "\\", '"', "null"]


def quoted(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def test_text_survives_and_damage_is_set_aside(spark, scratch):
    rows = [f"{i},{quoted(text)},{i / 7},77.5" for i, text in enumerate(TEXTS)]
    bad = ['50,"x, y",n/a,1.0', '51,"short",1.0', "52,long,1.0,2.0,3", '5.5,"z",1.0,']
    os.mkdir(f"{scratch}/csv")
    for name, lines in (("a", rows[:5] + bad), ("b", rows[5:]), ("c", [])):
        with open(f"{scratch}/csv/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(["id,locality,lat,lng", *lines]) + "\n")
    report = load_exports(spark, {"shops": (f"{scratch}/csv", STORE_FEED_B)},
                          f"{scratch}/tables").collect()
    assert [tuple(r) for r in report] == [("shops", len(TEXTS) + 4, len(TEXTS), 4)]
    got = published(spark, f"{scratch}/tables", "shops")
    assert got.dtypes == [(f.name, f.dataType.simpleString()) for f in STORE_FEED_B]
    assert sorted(map(tuple, got.collect())) == [
        (i, text, i / 7, 77.5) for i, text in enumerate(TEXTS)]
    rejected = {r.record: r.reason for r in
                published(spark, f"{scratch}/tables", "shops_rejected").collect()}
    assert rejected == dict(zip(bad, ["lat is no double", "wrong number of fields",
                                      "wrong number of fields", "id is no bigint"]))


def test_many_tasks_share_a_file(spark, scratch):
    # Made-up text: line breaks, empty lines and quotes that no one closed or doubled.
    texts = ["one\n\ntwo", "a", 'say "x",\n"y"', "\n", "b, c", "\n\n1,2\n", "d" * 300]
    rows = [f"{i},{quoted(texts[i % 7])},{i / 7},77.5" for i in range(3000)]
    rows[500:500] = ["", '7,"left open,1.0,2.0', '8,"quote" inside,1.0,2.0', '9,x"y,1.0,2.0']
    os.mkdir(f"{scratch}/csv")
    with open(f"{scratch}/csv/all.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(["", "id,locality,lat,lng", *rows]))
    fields = T.StructType([*STORE_FEED_B, T.StructField(RECORD, T.StringType())])
    whole = spark.read.schema(fields).csv(
        f"{scratch}/csv", header=True, multiLine=True, lineSep="\n", **{
            x: FORMAT[x] for x in ("escape", "nullValue", "emptyValue", "mode")},
        columnNameOfCorruptRecord=RECORD)
    want = Counter(map(tuple, whole.collect()))
    assert sum(want.values()) > 2900
    for size in (7000, 10 ** 8):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            read_export(spark, f"{scratch}/csv", STORE_FEED_B, f"{scratch}/lines-{size}") \
                .write.parquet(f"{scratch}/read-{size}")
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        parts = spark.read.parquet(f"{scratch}/lines-{size}").select("start").distinct().count()
        assert parts > 1 or size == 10 ** 8
        got = spark.read.schema(fields).parquet(f"{scratch}/read-{size}").collect()
        assert Counter(map(tuple, got)) == want

"""The corpus pipeline as a whole and stage by stage.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from orderlens.llm import near_duplicates


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    draw = random.Random(4)
    text = lambda n: " ".join(f"word{draw.randrange(10**6)}" for _ in range(n))
    question = text(30)
    good = [text(150) for _ in range(30)]
    footer = text(60)
    rows = [(i, t, "en", "site", len(t or "")) for i, t in enumerate(good + [
        good[0] + " more", good[1], "$$$$ #### " * 60, None, "", question + " " + text(90),
        text(100) + "\n" + footer, text(100) + "\n" + footer])]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, base, tmp_path):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, {"documents": set(range(38))}
    for name, work in corpus_pipeline.STAGES:
        work(spark, docs, base).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns
            ids[name] = {r.doc_id for r in docs.collect()}
            if name == "line dedup":
                texts = {r.doc_id: r.text for r in docs.collect()}
    assert not ids["quality rules"] & {32, 33, 34}
    assert "\n" in texts[36] and "\n" not in texts[37]
    assert not ids["near duplicates"] & {30, 31}
    assert 35 in ids["near duplicates"] and 35 not in ids["decontamination"]
    assert ids["decontamination"] >= {*range(30), 36, 37}
    assert docs.count() > 0


def test_the_pipeline_leaves_other_results_readable(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr("doc_id AS id", "text")
    classes = near_duplicates.near_duplicates(docs)
    assert corpus_pipeline.run(spark, base).count() > 0
    assert classes.count() == 38

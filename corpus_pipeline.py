"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored Parquet
table, and does its own part: quality rules reject poor documents, line dedup
removes repeated lines, near-duplicate detection keeps one document of each
group, decontamination drops documents that hold benchmark items, and packing
turns the rest into sequences of token ids. As its input is stored, a stage first
removes the working tables of the stage before it, and no others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import local

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (decontaminate, line_dedup, near_duplicates, packing,
                           quality_rules)
from orderlens.llm.common import (new_folder, read_corpus, remove_staged,
                                  staged, staging)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working tables of this thread's last stage.
_last = local()


def stage(work: Stage) -> Stage:
    """Remove what the stage before left, and note what this one leaves."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        remove_staged(spark, getattr(_last, "tables", []))
        with staging() as _last.tables:
            return work(spark, docs, base)
    return run_stage


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame,
                        base: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


@stage
def remove_repeated_lines(spark: SparkSession, docs: DataFrame,
                          base: str) -> DataFrame:
    """Keep the first of all lines that are alike."""
    return line_dedup.remove_repeats(docs)


@stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame,
                     base: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


@stage
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame,
                         base: str) -> DataFrame:
    """Drop documents that hold items of the table ``benchmark``."""
    return decontaminate.drop_leaks(docs, read_corpus(spark, base, "benchmark"))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences, each with the pieces of documents that it holds."""
    pieces = staged(packing.cut(docs, packing.default_tokenizer()), "pieces")
    return packing.sequences(packing.pack(pieces))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base``."""
    docs = read_corpus(spark, base, "documents")
    for name, work in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        work(spark, docs, base).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

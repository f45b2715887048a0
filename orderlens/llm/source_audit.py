"""How far the sources of each language differ in the words they use.

Texts are cut into terms in one pass over their bytes: a translation table lowers
A-Z and blanks everything else in ASCII that is no letter. A ``Counter`` for each
document gives the frequencies, which each task adds up for each source before they
are shuffled. A language keeps the terms that ``LEAST_DOCS`` of its documents hold.

Each source has a share of every kept term, counted once more than it occurs so
that no share is zero. The difference of two sources is the sum of the squared
differences of their shares, over the share in the second (a chi-squared distance);
all shares are whole billionths, so results are exact. The audit gives each source's
difference from every other source of its language, and the terms that it uses most
beyond the language as a whole.

A null text, language or source counts as empty. Sources without any kept term are
compared all the same. Rows may repeat and count each time; other columns don't
matter; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, staged

#: Lower-case letters for A-Z, blanks for the rest of ASCII but a-z.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                for b in range(256))
LEAST_DOCS = 3
MOST_TERMS = 200
#: Terms that a task holds counts of before it hands them on.
MOST_HELD = 800_000
ONE_DOC = 1 << 40
#: Terms over which all sources of a language are compared in one group.
TERMS = 20_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it), with
    several rows for a term."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()),
                        ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Occurrences in the low bits and documents in the high ones.
        held = defaultdict(lambda: defaultdict(int))
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), sums in held.items():
                both = np.fromiter(sums.values(), dtype=np.int64, count=len(sums))
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(sums)), pa.repeat(source, len(sums)),
                    pa.array(sums.keys(), pa.binary()), pa.array(both % ONE_DOC),
                    pa.array(both // ONE_DOC)], schema=schema)
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                sums = held[lang, source]
                size -= len(sums)
                for term, n in Counter(text.translate(LETTERS).split()).items():
                    sums[term] += n + ONE_DOC
                size += len(sums)
                if size > MOST_HELD:
                    yield from rows()
                    size = 0
        yield from rows()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(tally, "lang string, source string, term binary, n long, docs long") \
        .withColumn("term", F.col("term").cast("string"))


def _share(n: str, total: str) -> Column:
    """(n + 1) / total in whole billionths, and one more.

    Three digits at a time, so that it is exact for up to 9e15 terms in all.
    """
    left, digits = f"({n} + 1)", []
    for _ in range(3):
        digits.append(f"({left} * 1000L div {total})")
        left = f"({left} * 1000L % {total})"
    return F.expr(f"1L + {digits[0]} * 1000000L + {digits[1]} * 1000L + {digits[2]}")


def _difference(own: str, other: str) -> Column:
    return F.expr(f"(({own} - {other}) * ({own} - {other})) div {other}")


def _compare(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources over some of their language's terms."""
    at, terms = pd.factorize(cells["term"])
    shares = np.repeat(sources["unseen"].to_numpy(np.int64, na_value=1)[:, None],
                       len(terms), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(cells["source"]), at] = cells["p"]
    values = np.stack([((own - shares) ** 2 // shares).sum(axis=1) for own in shares])
    names = sources["source"].to_numpy()
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[i],
                         "item": names[j], "value": values[i, j]})


def audit(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank, for ``lang``, ``source``, ``text``.

    Part ``pair`` gives the difference from each other source of the language, and
    part ``term`` the ``MOST_TERMS`` terms that add most to the difference from the
    whole language, of those that the source uses more. Ranks follow the value, then
    the item.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    # Tasks have added up their own counts, so these are only added after the shuffle.
    counts = term_counts(docs).repartition("lang", "source", "term") \
        .groupBy("lang", "source", "term").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    cells = staged(counts.select(
        "lang", "source", "term", "n", F.sum("docs").over(term).alias("docs"),
        F.sum("n").over(term).alias("lang_n"),
        (F.min("source").over(term) == F.col("source")).cast("long").alias("first"))
        .where(F.col("docs") >= LEAST_DOCS), "term-counts")

    langs = cells.groupBy("lang").agg(F.sum("first").alias("terms"),
                                      F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct()
    # Every kept term counts once more than it occurs.
    shares = lambda n: F.nullif(F.coalesce(n, F.lit(0)) + F.col("terms"), F.lit(0))
    sources = staged(groups.join(totals, ["lang", "source"], "left")
                     .join(langs, "lang", "left").select(
        "lang", "source", shares("total").alias("total"),
        shares("lang_total").alias("lang_total"),
        F.coalesce(F.ceil(F.col("terms") / TERMS), F.lit(1)).alias("parts")), "sources")
    priced = cells.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "parts").alias("part"),
        _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))

    terms = priced.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _difference("p", "q").alias("value"))
    each_part = sources.select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        .alias("part"),
        _share("0L", "total").alias("unseen"))
    pairs = priced.select("lang", "part", "source", "term", "p") \
        .groupBy("lang", "part").cogroup(each_part.groupBy("lang", "part")) \
        .applyInPandas(_compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= MOST_TERMS))


def divergence(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the table ``documents``."""
    return audit(read_corpus(spark, base, "documents"))

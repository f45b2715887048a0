"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs punish whole languages and sites: a wiki in German has longer
words than a forum in English. Here each document is measured, a mergeable
quantile sketch of every measure is kept per language and source, and a
document is rejected when a measure lies far outside what is usual for its
own group. The fewer documents a group has, the more its thresholds lean on the
sketch merged over its language, and those of a language on the one merged over
everything. One more document so never moves a threshold by much.

A source that is mostly junk would make junk usual. So symbols, capitals and
repetition, which depend little on the language, also have to stay within what
the lower half of the language and of the whole corpus shows to be usual. This
holds as long as less than half of the documents there are junk.

Two base rules hold everywhere: at least ``MIN_WORDS`` words, and at most half
of the words in three-word windows that occur twice or more.

Nulls: a null text has no words and fails the base rule; null languages and
sources are groups of their own. Equal rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, staged

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
#: Documents at which a group's own thresholds weigh as much as its language's.
HALF_WEIGHT = 200
#: Interquartile ranges beyond the upper quartile that are still usual.
REACH = 4.0
#: Signal -> least distance from the quartile that counts as unusual.
SIGNALS = {"symbol_share": 0.05, "capital_share": 0.25,
           "dup_line_share": 0.5, "repeat_share": 0.3, "word_length": 4.0}
#: Signals that a source cannot have far above its language and the corpus.
BOUNDED = ("symbol_share", "capital_share", "dup_line_share", "repeat_share")


def measure(docs: DataFrame) -> DataFrame:
    """Measure each text: ``row`` (the document), ``lang``, ``source``, counts.

    Counts: n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines
    and n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE))
    split = docs.select(
        F.struct("*").alias("row"), "lang", "source",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))
    windows = split.withColumn("windows", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1),
                                F.get("words", i + 2))))
    # Only texts that repeat a window pay for sorting their windows.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(
            w.alias("window"), i.alias("at"))))))
    same = lambda x, i: F.get("ordered", i)["window"].eqNullSafe(x["window"])
    starts = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)),
        lambda x: x["at"])))
    # A window covers three words, or as many as there are up to the next one.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(
            F.get("starts", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return starts.select(
        "row", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
        .alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _signals() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1)).cast("double")
    chars = F.greatest("word_chars", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / chars,
            "capital_share": F.col("n_capitals") / chars,
            "dup_line_share": F.col("n_dup_lines")
            / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def base_failed() -> Column:
    """The rules that hold for every language and source."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def thresholds(measured: DataFrame) -> DataFrame:
    """Largest usual value of each signal per language and source.

    The sketches of the groups are merged into those of the languages and of
    the whole corpus, so the documents are read once.
    """
    signals = _signals()
    sketches = staged(
        measured.where(~base_failed()).groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(c).alias(s) for s, c in signals.items()]),
        "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        # Without any group the whole corpus has no sketch to read.
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"),
            *[F.kll_merge_agg_double(s).alias(s) for s in SIGNALS]).where("n > 0")

    def limits(level: DataFrame, name: str, *keys: str) -> DataFrame:
        def limit(s: str, bound: bool = False) -> Column:
            low, middle, high = (F.kll_sketch_get_quantile_double(s, F.lit(q))
                                 for q in (0.25, 0.5, 0.75))
            if bound:  # the upper quartile as the lower half mirrors it
                high = 2 * middle - low
            return high + F.greatest(REACH * (high - low), F.lit(SIGNALS[s]))
        return level.select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                            F.struct("n", *[limit(s).alias(s) for s in SIGNALS],
                                     *[limit(s, True).alias(f"{s}_bound")
                                       for s in BOUNDED]).alias(name))

    own = limits(sketches, "own", "lang", "source")
    language = limits(merged("lang"), "language", "lang")
    everything = limits(merged(), "everything")

    def blended(level: str, limit: str, wider: Column) -> Column:
        weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + HALF_WEIGHT)
        return weight * F.col(f"{level}.{limit}") + (1 - weight) * wider

    def usual(s: str) -> Column:
        common = blended("language", s, F.col(f"everything.{s}"))
        limit = blended("own", s, common)
        if s not in BOUNDED:
            return limit
        bound = F.col(f"everything.{s}_bound")
        return F.least(limit, bound, blended("language", f"{s}_bound", bound))

    return (own.join(language, F.col("own_lang").eqNullSafe(
                F.col("language_lang")))
            .join(F.broadcast(everything))  # one row
            .select("own_lang", "own_source", F.struct(
                *[usual(s).alias(s) for s in SIGNALS]).alias("usual")))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``measured`` is read twice, so pass a stored table.
    """
    usual = staged(thresholds(measured), "quality-thresholds")
    within = reduce(Column.__and__, [
        c <= F.col(f"usual.{s}") for s, c in _signals().items()])
    return (measured.join(
                usual, F.col("lang").eqNullSafe(F.col("own_lang"))
                & F.col("source").eqNullSafe(F.col("own_source")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(within, F.lit(True)))
            .drop("own_lang", "own_source", "usual"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they came."""
    judged = judge(staged(measure(docs), "quality-measures"))
    return judged.where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_corpus(spark, base, "documents").select(
        "doc_id", "text", "lang", "source")
    measured = measure(docs)
    measured = measured.select("row.doc_id", *measured.columns[1:])
    return judge(staged(measured, "quality-measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")

"""Removal of lines that repeat, exactly or nearly, across documents.

A line is the set of its runs of ``GRAM`` words. Two lines match when their sets
have a Jaccard similarity of at least 0.8, and an exact similarity join finds
all such lines: the runs of a line are ordered by rarity, and lines can only
match if they share one of the few rarest. Of the pairs that do, those whose
sizes, or places of the first shared run, leave too small an overlap are left
out, and the rest are compared in full. Of all lines that matches connect, the
first one stays, in the order of ``doc_id`` and line.

A line of fewer than ``GRAM`` words is one run of all its words, so it matches
only lines of the same words. Lines without a word are never removed. A null
text has no lines. Rows that repeat an id and text are one document here,
so they keep or lose the same lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, remove_staged, staged, staging
from orderlens.llm.linking import settle

GRAM = 5
#: White space beside the plain space, at which words end too.
SPACES = "\t\x0b\x0c\r"
#: Runs are counted in this many buckets, which tells common runs from rare.
BUCKETS = 4096
#: Documents whose lines are read again are taken in this many shares.
SHARES = 4
PLACE = ("doc_id", "text_key", "line")


def _words(line: Column) -> Column:
    """Hashes of the words of a line from ``_lines``, in order."""
    # Each word is hashed once here, not once for every run that it stands in.
    return F.array_remove(F.transform(F.split(line, " "), lambda word: F.xxhash64(word)),
                          F.xxhash64(F.lit("")))


def _run(words: Column, first: Column, at: Column) -> Column:
    """Hash of the run of ``GRAM`` words that ``first``, at place ``at``, begins.

    Words past the end of a short line are null, which leaves a hash as it is.
    """
    return F.xxhash64(first, *[F.get(words, at + k) for k in range(1, GRAM)])


def _runs(line: Column) -> Column:
    """Hashes of the distinct runs of ``GRAM`` words, or of all if fewer."""
    # A lambda over a one-element array names the words once for all runs.
    runs = F.transform(F.array(_words(line)), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - GRAM + 1, F.least(F.size(w), F.lit(1)))),
        lambda x, i: _run(w, x, i)))
    return F.array_distinct(F.get(runs, F.lit(0)))


def _lines(docs: DataFrame) -> DataFrame:
    """Each line of each text, numbered from 0, in lower case with plain spaces."""
    # Splitting at one plain character is much faster than at a pattern.
    text = reduce(lambda x, space: F.replace(x, F.lit(space), F.lit(" ")), SPACES,
                  F.lower("text"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.posexplode(F.split(text, "\n")).alias("line", "words"))


def rarity(docs: DataFrame) -> Column:
    """Array with the rank of each bucket of runs, rarest first."""
    # Rows of single runs are hashed in compiled code, which arrays of them are not.
    runs = _lines(docs).select(_words(F.col("words")).alias("words")).select(
        "words", F.posexplode("words").alias("at", "first")).where(
        (F.col("at") == 0) | (F.col("at") <= F.size("words") - GRAM)).select(
        _run(F.col("words"), F.col("first"), F.col("at")).alias("run"))
    counts = runs.groupBy(F.pmod("run", F.lit(BUCKETS)).alias("bucket")).count()
    # BUCKETS rows at most, at any size of the corpus.
    found = {x["bucket"]: x["count"] for x in counts.collect()}
    order = sorted(range(BUCKETS), key=lambda b: (found.get(b, 0), b))
    ranks = sorted(range(BUCKETS), key=order.__getitem__)
    return F.expr(f"array({','.join(map(str, ranks))})")


def _prefix_size(n: Column) -> Column:
    """Runs among which two matching lines must share one: n - ceil(0.8 n) + 1."""
    return (n - F.floor((4 * n + 4) / 5) + 1).cast("int")


def signatures(docs: DataFrame) -> DataFrame:
    """Place of each line with its set's digest, size and rarest runs."""
    ranks = rarity(docs)
    # The rank stands in the high bits, so the runs sort by rarity.
    ordered = _lines(docs).select(*PLACE, F.sort_array(F.transform(
        _runs(F.col("words")), lambda run: F.shiftleft(
            F.get(ranks, F.pmod(run, F.lit(BUCKETS)).cast("int")).cast("long"), 48)
        .bitwiseOR(F.shiftrightunsigned(run, 16)))).alias("runs"))
    size = F.size("runs")
    return ordered.select(
        *PLACE, F.when(size > 0, F.xxhash64("runs")).alias("digest"),
        size.alias("size"), F.slice("runs", F.lit(1), _prefix_size(size))
        .alias("prefix"))


def _may_match(pairs: DataFrame) -> DataFrame:
    """Length, positional and bitmap filters, which no matching pair fails.

    Each run turns one bit of its line's bitmap, so two bitmaps differ in no
    more bits than the lines have runs of their own.
    """
    least = F.ceil(4 * (F.col("a_size") + F.col("b_size")) / 9)
    shared = F.get(F.array_intersect("a_prefix", "b_prefix"), F.lit(0))
    after = lambda x: F.col(f"{x}_size") - F.array_position(f"{x}_prefix", shared)
    return pairs.where(
        (5 * F.least("a_size", "b_size") >= 4 * F.greatest("a_size", "b_size"))
        & (9 * F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
           <= F.col("a_size") + F.col("b_size"))
        & (1 + F.least(after("a"), after("b")) >= least))


def line_classes(docs: DataFrame) -> DataFrame:
    """Place of each line that matches others, and ``first``: the place of the first
    line that matches connect it with."""
    spark, place = docs.sparkSession, F.struct(*PLACE).alias("place")
    # Signatures and runs take much room, so each table of them goes after its last use.
    with staging() as signed:
        marks = staged(signatures(docs), "signatures").where("digest is not null")
    lines = staged(marks.select("digest", place), "lines")
    # Small numbers take less room than digests in all that follows.
    with staging() as numbered:
        sets = staged(marks.groupBy("digest").agg(F.min(F.struct(
            place, "size", "prefix")).alias("one"), F.count("*").alias("n"))
            .select(F.monotonically_increasing_id().alias("node"), "digest", "n", "one.*"),
            "line-sets")
    remove_staged(spark, signed)
    firsts = staged(sets.select("node", "digest", "n", "place"), "line-places")
    with staging() as working:
        shared = _shared_runs(sets)
        full = _all_runs(docs, sets.join(shared.select("node").distinct(), "node", "left_semi"))
        remove_staged(spark, numbered)
        labels = _matches(shared, full)
    labels = staged(labels, "line-classes")
    remove_staged(spark, working)
    group = firsts.join(labels, "node", "left").where("n > 1 or label is not null").select(
        "digest", "place", F.coalesce("label", "node").alias("group"))
    first = group.groupBy("group").agg(F.min("place").alias("first"))
    return lines.join(group.join(first, "group").select("digest", "first"), "digest") \
        .select("place", "first")


def _shared_runs(sets: DataFrame) -> DataFrame:
    """Rare runs that several sets have: band, node, and centre, one node of the band."""
    runs = sets.select("node", F.explode("prefix").alias("band"))
    common = runs.groupBy("band").agg(
        F.count("*").alias("n"), F.min("node").alias("centre")).where("n > 1")
    return staged(runs.join(common.drop("n"), "band"), "shared-runs")


def _all_runs(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """node, size, prefix, bits and all runs of ``sets``, from the lines themselves.

    The text of the lines moves for this, so one share of the documents goes at a time.
    """
    wanted = sets.select("node", "size", "prefix", "place.*") \
        .toDF("node", "size", "prefix", "id", "key", "number")
    here = (F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
            & (F.col("line") == F.col("number")))

    def share(i: int) -> DataFrame:
        mine = lambda doc: F.pmod(F.xxhash64(doc), F.lit(SHARES)) == i
        return staged(_lines(docs.where(mine("doc_id"))).join(wanted.where(mine("id")), here)
                      .select("node", "size", "prefix", _runs(F.col("words")).alias("runs"))
                      .withColumn("bits", F.aggregate(
                          "runs", F.lit(0).cast("long"), lambda a, run: a.bitwiseXOR(
                              F.call_function("shiftleft", F.lit(1).cast("long"),
                                              F.pmod(run, F.lit(64)).cast("int"))))),
                      "line-runs")

    return reduce(DataFrame.union, [share(i) for i in range(SHARES)])


def _matches(shared: DataFrame, full: DataFrame) -> DataFrame:
    """node and label of the sets that match others; matches connect equal labels."""
    def side(rows: DataFrame, x: str, *columns: str) -> DataFrame:
        return rows.select(F.col("node").alias(x), *[
            F.col(c).alias(f"{x}_{c}") for c in columns])

    def confirm(pairs: DataFrame) -> DataFrame:
        # Few pairs pass the filters. Stored, they leave no shuffle files behind.
        some = staged(_may_match(pairs).select("a", "b").distinct(), "likely-pairs")
        both = F.size(F.array_intersect("a_runs", "b_runs"))
        union = F.size("a_runs") + F.size("b_runs") - both
        return some.join(side(full, "a", "runs"), "a").join(side(full, "b", "runs"), "b") \
            .where(5 * both >= 4 * union).select("a", "b")

    def check(pairs: DataFrame) -> DataFrame:
        return confirm(pairs.join(side(full, "a", "size", "prefix", "bits"), "a")
                       .join(side(full, "b", "size", "prefix", "bits"), "b"))

    def compare(nodes: DataFrame) -> DataFrame:
        # Pairs are many more than nodes, so what the filters read joins the nodes.
        marked = staged(nodes.join(full.drop("runs"), "node"), "marked")
        columns = "size", "prefix", "bits"
        return confirm(
            side(marked.where("not inside"), "a", "main", *columns)
            .join(side(marked, "b", "main", *columns), F.col("a_main") == F.col("b_main"))
            .where("a <> b"))

    return settle(shared, check, compare)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and ``removed``: the numbers of the lines to remove."""
    return line_classes(docs).where("place <> first").groupBy(
        "place.doc_id", "place.text_key").agg(
        F.array_sort(F.collect_set("place.line")).alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, other columns as they came.

    A document of which no word is left goes. ``n_chars``, where there is one,
    is counted again.
    """
    found = repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "removed")
    # The row holds the text already; a column of its own would move it twice.
    joined = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).join(
        found, F.col("row.doc_id").eqNullSafe(F.col("id"))
        & (F.col("text_key") == F.col("key")), "left")
    left = F.array_join(F.filter(
        F.split("row.text", "\n"),
        lambda x, i: ~F.array_contains("removed", i)), "\n")
    done = joined.withColumn("left", F.when(F.col("removed").isNotNull(), left)
                             .otherwise(F.col("row.text")))
    done = done.where(F.col("removed").isNull()
                      | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return done.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of lines and the lines that repeat."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    found = repeated_lines(docs).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "removed")
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counted.join(
        found, F.col("doc_id").eqNullSafe(F.col("id"))
        & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", F.col("n_lines").cast("long"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))

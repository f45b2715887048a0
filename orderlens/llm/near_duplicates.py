"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct runs of ``n`` words. Its sketch has
``REGISTERS`` buckets. Each keeps, of the smallest hash that fell into it, the
number of leading zeros and the next ``MANTISSA`` bits, so a register takes two
bytes at any size of set. Buckets that nothing fell into are filled by further
rounds with other hashes, so short texts are compared as well as long ones.

Four neighbouring registers make a band, and texts that agree in a band are
candidates: two sets with a Jaccard similarity of 0.8 share no band once in
twenty million times. Candidates whose registers, corrected for chance matches,
suggest enough similarity are verified on the full sets.

Groups of copies are not expanded into pairs. Equal sets count once. In each
band the texts are first compared with one of them. Texts that this leaves
outside the largest class of their band are then compared with that class, in
blocks of texts that meet in one task.

A text without words is linked with nothing, and one with fewer than ``n`` words
is its whole sequence. Rows may repeat; a null id is never the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, staged
from orderlens.llm.linking import settle

REGISTERS, MANTISSA, BAND = 128, 10, 4
BANDS = REGISTERS // BAND
LEAST_PERCENT = 80
#: Chance that registers of two unrelated sets agree: equal leading zeros
#: (one in three) and equal mantissas.
CHANCE = 2.0 ** -MANTISSA / 3
#: Six standard deviations of the estimate at the least similarity.
MARGIN = 6 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Texts compared with one centre, or side of a block, in the same task.
MEMBERS = 256
#: Words whose hashes a task keeps; others are hashed each time.
MOST_KEPT = 300_000
#: Orders in which a band's centre is chosen, so that a text that is not
#: close enough to one centre meets others.
ORDERS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MOST_KEPT:
            self[word] = value
        return value


_HASHES = _Hashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words.

    Words stand between ASCII white space; A-Z and a-z are alike.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words = np.fromiter(map(_HASHES.__getitem__, found), dtype=np.uint64,
                        count=len(found))
    n = min(n, len(words))
    if not n:
        return words
    runs = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        runs = _mixed(runs + words[i:len(words) - n + 1 + i])
    return np.unique(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set that is not empty, as 16-bit numbers."""
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    missing = np.ones(REGISTERS, dtype=bool)
    step, first = max(1, -(-8 * REGISTERS // len(runs))), 0
    while missing.any():
        rounds = np.arange(first, first + step, dtype=np.uint64)
        hashes = _mixed(runs[None, :] ^ _mixed(rounds + np.uint64(1))[:, None])
        bucket = (hashes >> np.uint64(57)).astype(np.int64)
        # The earliest round decides, and the smallest hash within it.
        key = (bucket * step + np.arange(step)[:, None]).ravel()
        values = (hashes << np.uint64(7)).ravel()
        order = np.lexsort((values, key))
        bucket = bucket.ravel()[order]
        new = np.flatnonzero(np.diff(bucket, prepend=-1))
        new = new[missing[bucket[new]]]
        least = np.maximum(values[order[new]] >> np.uint64(1), np.uint64(1))
        zeros = 63 - np.frexp(least.astype(np.float64))[1]
        mantissa = (least << (zeros + 2).astype(np.uint64)) \
            >> np.uint64(64 - MANTISSA)
        turn = first + key[order[new]] % step
        registers[bucket[new]] = ((zeros << MANTISSA) + mantissa.astype(np.int64)
                                  + turn * 40503) & 0xFFFF
        missing[bucket[new]] = False
        first += step
    return registers


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimate from two sketches, corrected for registers equal by chance."""
    return (float((a == b).mean()) - CHANCE) / (1 - CHANCE)


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """id, text_key, n_shingles, node (the set's digest; null if empty) and
    registers, for ``id`` and ``text``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs = shingles(text, n)
                digest = hashlib.blake2b(runs.tobytes(), digest_size=8).digest()
                rows.append((len(runs), int.from_bytes(digest, "big", signed=True),
                             sketch(runs).tobytes()) if len(runs)
                            else (0, None, None))
            made = pd.DataFrame(rows, columns=["n_shingles", "node", "registers"]) \
                .astype({"node": "Int64"})
            yield pd.concat([batch[["id", "text_key"]], made], axis=1)

    docs = docs.select("id", F.xxhash64("text").alias("text_key"), "text")
    return docs.mapInPandas(
        build, docs.select("id", "text_key").schema
        .add("n_shingles", "long").add("node", "long").add("registers", "binary"))


def _bands(sets: DataFrame) -> DataFrame:
    """band, node and turn (a key that orders the band) of each set's bands."""
    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            if len(batch):
                parts = np.frombuffer(b"".join(batch["registers"]), dtype=np.uint64)
                keys = _mixed(parts.reshape(-1, BANDS) ^ _mixed(number + np.uint64(1)))
                yield pd.DataFrame({
                    "band": keys.ravel().astype(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(np.int64), BANDS),
                    "turn": np.tile(np.array(ORDERS, dtype=np.int64)[
                        np.arange(BANDS) % len(ORDERS)], len(batch))})

    return sets.select("node", "registers").mapInPandas(
        bands, "band long, node long, turn long")


def verify(pairs: DataFrame, texts: DataFrame, n: int,
           percent: int = LEAST_PERCENT) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough.

    ``texts`` has node, registers and text. All pairs with the same b are
    compared in tasks of at most about ``MEMBERS`` pairs, each with its own
    copy of b, so a text with very many partners is shared out.
    """
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    members = pairs.join(sizes, "b").withColumn(
        "part", F.pmod(F.xxhash64("a"), F.col("parts")))
    centres = sizes.select("b", F.explode(F.sequence(
        F.lit(0), F.col("parts") - 1)).alias("part"), F.col("b").alias("a"))
    rows = (members.select("b", "part", "a", F.lit(False).alias("centre"))
            .union(centres.select("b", "part", "a", F.lit(True)))
            .join(texts.withColumnRenamed("node", "a"), "a"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        registers, own = None, None
        for batch in batches:
            held = []
            for x in batch.itertuples(index=False):
                other = np.frombuffer(x.registers, dtype=np.uint16)
                if x.centre:
                    registers, own = other, shingles(x.text, n)
                elif similarity(registers, other) >= percent / 100 - MARGIN:
                    runs = shingles(x.text, n)
                    both = len(np.intersect1d(own, runs, assume_unique=True))
                    if 100 * both >= percent * (len(own) + len(runs) - both):
                        held.append((x.a, x.b))
            yield pd.DataFrame(held, columns=["a", "b"], dtype="int64")

    return rows.repartition("b", "part") \
        .sortWithinPartitions("b", "part", F.desc("centre")) \
        .mapInPandas(compare, "a long, b long")


def _blocks(nodes: DataFrame) -> DataFrame:
    """main, x, y, node and query: the nodes of each class in square blocks.

    Side x of a block are nodes outside the class (queries), side y all nodes,
    so each query meets each node in one block.
    """
    number = lambda n: F.pmod(F.xxhash64("node"), F.greatest(F.ceil(
        F.col(n) / MEMBERS), F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(
        F.col(n) / MEMBERS), F.lit(1)) - 1))
    sizes = nodes.groupBy("main").agg(
        F.count_if(~F.col("inside")).alias("outside"), F.count("*").alias("all"))
    sized = nodes.join(sizes, "main")
    queries = sized.where("not inside").select(
        "main", number("outside").alias("x"), every("all").alias("y"), "node",
        F.lit(True).alias("query"))
    return queries.union(sized.select(
        "main", every("outside").alias("x"), number("all").alias("y"), "node",
        F.lit(False)))


def compare_blocks(nodes: DataFrame, texts: DataFrame, n: int,
                   percent: int = LEAST_PERCENT) -> DataFrame:
    """Links (a, b) between nodes outside a class and all with the same main."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, queries, index = None, [], None
        for batch in batches:
            held = []
            for x in batch.itertuples(index=False):
                if (x.main, x.x, x.y) != block:
                    block, queries, index = (x.main, x.x, x.y), [], None
                runs = shingles(x.text, n)
                if x.query:
                    queries.append((x.node, runs))
                    continue
                if index is None:
                    every = np.concatenate([r for _, r in queries])
                    sizes = np.array([len(r) for _, r in queries])
                    order = np.argsort(every)
                    index = every[order], np.repeat(
                        np.arange(len(queries)), sizes)[order]
                first, last = (np.searchsorted(index[0], runs, side)
                               for side in ("left", "right"))
                found = last - first
                at = np.repeat(last - np.cumsum(found), found) \
                    + np.arange(found.sum())
                both = np.bincount(index[1][at], minlength=len(queries))
                close = 100 * both >= percent * (sizes + len(runs) - both)
                held += [(queries[k][0], x.node) for k in np.flatnonzero(close)
                         if queries[k][0] != x.node]
            yield pd.DataFrame(held, columns=["a", "b"], dtype="int64")

    return _blocks(nodes).join(texts.select("node", "text"), "node") \
        .repartition("main", "x", "y") \
        .sortWithinPartitions("main", "x", "y", F.desc("query")) \
        .mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5,
                    percent: int = LEAST_PERCENT) -> DataFrame:
    """Class of each document: id, n_shingles, ``first`` (smallest id in it).

    ``docs`` has ``id`` and ``text``. Documents are in one class when links of
    at least ``percent`` similarity lead from one to the other.
    """
    made = staged(sketches(docs, n), "sketches")
    nodes = made.where("node is not null")
    sets = staged(nodes.groupBy("node").agg(
        F.min(F.struct("id", "text_key", "registers")).alias("one"))
        .select("node", "one.*"), "sets")
    bands = staged(_bands(sets), "bands")
    # Bands in which several sets meet, each with the set that is its centre.
    centres = bands.groupBy("band").agg(
        F.count("*").alias("size"),
        F.min(F.col("node").bitwiseXOR(F.col("turn"))).alias("least")) \
        .where("size > 1").select("band", "least")
    shared = staged(bands.join(centres, "band").select(
        "band", "node", F.col("least").bitwiseXOR(F.col("turn")).alias("centre")),
        "shared-bands")

    needed = sets.join(shared.select("node").distinct(), "node", "left_semi")
    texts = staged(
        docs.select(F.col("id").alias("own"), F.xxhash64("text").alias("key"), "text")
        .join(needed, F.col("own").eqNullSafe(F.col("id"))
              & (F.col("key") == F.col("text_key")))
        .select("node", "registers", "text"), "candidate-texts")
    labels = settle(shared, lambda pairs: verify(pairs, texts, n, percent),
                    lambda nodes: compare_blocks(nodes, texts, n, percent))

    group = F.coalesce("label", "node")
    members = made.join(labels, "node", "left").select(
        "id", "text_key", "n_shingles", group.alias("group"))
    firsts = members.where("group is not null").groupBy("group").agg(
        F.min("id").alias("first"))
    return members.join(firsts, "group", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))


def keep_first(docs: DataFrame, n: int = 5) -> DataFrame:
    """One document of each class, with its columns as they came."""
    rows = staged(docs.select(F.struct("*").alias("row"), "text",
                              F.monotonically_increasing_id().alias("id")), "rows")
    kept = near_duplicates(rows.select("id", "text"), n).where("id = first")
    return rows.join(kept.select("id"), "id", "left_semi").select("row.*")


def duplicate_classes(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    docs = read_corpus(spark, base, "documents").select(
        F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, n).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("first").alias("component_id"),
        F.col("id").eqNullSafe(F.col("first")).alias("kept"))

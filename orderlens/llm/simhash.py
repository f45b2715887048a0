"""Near-duplicate documents by 64-bit SimHash fingerprints.

A text's fingerprint has a bit set when more than half the hashes of its runs of
``n`` words have it set, so texts that share most runs differ in few bits.

Equal fingerprints count once. To find pairs that differ in at most ``MOST_BITS``
bits, the 64 bits are cut into ``PARTS``: as each differing bit spoils one part,
two parts at least are equal, and fingerprints meet once for each pair of equal
parts. Where they meet, the task first fills a table with each fingerprint's
distances to ``REFERENCES`` fixed fingerprints. By the triangle inequality these
distances differ by no more than the two fingerprints do, so pairs with a larger
difference in any column are discarded, and only the survivors are compared bit by
bit. Links are reduced to a spanning forest in each task, so large groups of near
copies never give all their pairs.

A text without words (null and empty ones too) has the fingerprint zero and is
linked like any other; one with fewer than ``n`` words is a single run. Rows may
repeat, other columns don't matter, and an empty table gives an empty result. Very
long texts are hashed in pieces, so memory is bounded by the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.blocks import compare_in_blocks
from orderlens.llm.common import read_corpus, staged
from orderlens.llm.linking import classes

MOST_BITS = 3
SEED = 42
#: First and last bit of each part.
PARTS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
#: Fingerprints of one side of a block.
SIDE = 1024
#: Hashes whose bits are counted at once.
PIECE = 1 << 16


def _walsh(row: int) -> int:
    """Row of the 64 x 64 Walsh matrix, as bits: any two differ in 32 bits."""
    return sum((bin(row & bit).count("1") & 1) << bit for bit in range(64))


#: References as far from one another as can be, so that the columns of the
#: distance table tell different things.
REFERENCES = np.array([_walsh(row) for row in (63, 21, 42, 14, 49, 35, 28, 7)],
                      dtype=np.uint64)


def fingerprint(text: bytes | None, n: int = 3) -> int:
    """SimHash of the runs of ``n`` words, repeats included; A-Z and a-z are alike."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - n + 1].tolist()
    ends = ends[n - 1:].tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + PIECE], ends[at:at + PIECE])],
                          dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """id and ``node`` (the fingerprint as a signed number) for ``id`` and ``text``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, n) for text in
                               batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints.view(np.int64))], ["id", "node"])

    docs = docs.select("id", F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(build, docs.select("id").schema.add("node", "long"))


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of fingerprints ``MOST_BITS`` apart or less."""
    from_a, from_b = (np.bitwise_count(side[:, None] ^ REFERENCES) for side in (a, b))
    survives = np.ones((len(a), len(b)), dtype=bool)
    for column in range(len(REFERENCES)):
        # Unsigned bytes wrap round, so one comparison covers both signs.
        survives &= (from_a[:, None, column] + np.uint8(MOST_BITS)
                     - from_b[None, :, column]) <= 2 * MOST_BITS
    i, j = np.nonzero(survives)
    held = np.bitwise_count(a[i] ^ b[j]) <= MOST_BITS
    return i[held], j[held]


def spanning_forest(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """Positions of links (i, j) that join the same nodes as all links do.

    In each turn every tree that is linked with a tree of lower number is hung
    on one of these.
    """
    root, chosen = np.arange(size), []
    while True:
        a, b = root[i], root[j]
        apart = np.flatnonzero(a != b)
        if not len(apart):
            return np.concatenate(chosen) if chosen else apart
        high, first = np.unique(np.maximum(a, b)[apart], return_index=True)
        picked = apart[first]
        chosen.append(picked)
        root[high] = np.minimum(a, b)[picked]
        while (root[root] != root).any():
            root = root[root]


def _links(_: tuple, first: list, second: list) -> list[tuple[int, int]]:
    a, b = (np.array(side, dtype=np.int64).ravel() for side in (first, second))
    i, j = close_pairs(a.view(np.uint64), b.view(np.uint64))
    nodes = a if first is second else np.concatenate([a, b])
    shift = 0 if first is second else len(a)
    kept = spanning_forest(i, j + shift, len(nodes))
    return list(zip(a[i[kept]].tolist(), b[j[kept]].tolist()))


def links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all ``node`` values ``MOST_BITS`` apart or less."""
    masks = [sum((1 << last) - (1 << first) for first, last in pair)
             for pair in combinations(PARTS, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    rows = nodes.select("node", F.posexplode(F.array(*[
        F.col("node").bitwiseAND(F.lit(mask)) for mask in signed]))
        .alias("pair", "bits"))
    return compare_in_blocks(rows, ["pair", "bits"], ["node"], SIDE, _links,
                             "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 3) -> DataFrame:
    """id, node and ``first`` (smallest id that links lead to) of each document.

    ``docs`` has ``id`` and ``text``. A null id is never the smallest.
    """
    made = staged(fingerprints(docs, n), "fingerprints")
    nodes = staged(made.groupBy("node").agg(F.min("id").alias("least")), "nodes")
    labels = classes(links(nodes))
    placed = nodes.join(labels, "node", "left").select(
        "node", "least", F.coalesce("label", "node").alias("label"))
    firsts = placed.groupBy("label").agg(F.min("least").alias("first"))
    return made.join(placed.join(firsts, "label").select("node", "first"),
                     "node", "left").select("id", "node", "first")


def duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its class."""
    docs = read_corpus(spark, base, "documents").select(
        F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"))

"""Packing of documents into training sequences of one length.

Documents longer than a sequence are cut at its length. The pieces' lengths
make a histogram, with one count for each possible length, and the packing is
decided on that alone: lengths are placed longest first, each into the packs
that hold least so far. Packs filled alike are one pattern with a count, so the
work depends on the sequence length and not on the number of documents. Each
pattern is then an interval of the ranks of the pieces of each length, and a
piece finds its sequence and place by its own rank.

A null or empty text has its end id only. Repeated rows are packed each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.common import read_corpus, staged
from orderlens.llm.token_files import CHUNK, id_lists
from orderlens.llm.tokens import encoder

SIZE, END_ID = 2048, 1

PIECE = ("doc_id long, doc_tokens long, start long, length int, "
         "ids_crc32 long, part int, part_rank long, ids array<int>")


def shortest_pack_first(counts: dict[int, int], size: int
                        ) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that hold ``counts[length]`` pieces of each length.

    Returns (number of packs, [(length, pieces of it in each pack), ...]).
    """
    # Room left -> packs with that room, as (number, lengths) with the lengths
    # as nested pairs, so that patterns share what they have in common.
    packs: dict[int, list[tuple[int, tuple]]] = {size: []}
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, some in packs.items() if some and r >= length),
                       default=size)
            # New packs take as many pieces of this length as they have room for.
            n, held = packs[room].pop() if packs.get(room) else (
                max(1, left // (room // length)), ())
            each = min(room // length, max(1, left // n)) if held == () else 1
            used = min(n, left // each)
            if used < n and held != ():
                packs[room].append((n - used, held))
            new = (used, ((length, each), held))
            rest = room - each * length
            if rest:
                packs.setdefault(rest, []).append(new)
            else:
                done.append(new)
            left -= used * each
    patterns = []
    for n, held in done + [x for some in packs.values() for x in some]:
        lengths = []
        while held:
            lengths.append(held[0])
            held = held[1]
        patterns.append((n, lengths[::-1]))
    return patterns


def slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, packs' first sequence, offset, pieces a pack),
    sorted: the pieces from that rank on go to these packs."""
    rows, ranks, sequence = [], {}, 0
    for n, lengths in patterns:
        offset = 0
        for length, each in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset, each))
            ranks[length] = rank + n * each
            offset += length * each
        sequence += n
    return np.array(sorted(rows), dtype="int64").reshape(-1, 5)


def cut(docs: DataFrame, tokenizer: str, size: int = SIZE,
        end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` and cut the ids into pieces of at most ``size``.

    ``part_rank`` numbers the pieces of each length within ``part``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = [x.split()[0] for x in PIECE.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.slice(at, CHUNK)
                rows = []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"]):
                    ids = encode(text.as_py()) + end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start:start + 4 * size]
                        length = len(piece) // 4
                        rank = seen[length] = seen.get(length, -1) + 1
                        rows.append((doc_id, len(ids) // 4, start // 4, length,
                                     zlib.crc32(piece), part, rank, piece))
                *columns, ids = zip(*rows)
                types = map(pa.field, names, [pa.int64()] * 3 + [pa.int32()]
                            + [pa.int64(), pa.int32(), pa.int64()])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, f.type) for c, f in zip(columns, types)),
                     id_lists(ids)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of ``cut``."""
    counts = staged(pieces.groupBy("length", "part").count(), "piece-lengths")
    # One row for each length; at most ``size`` rows.
    histogram = {x["length"]: x["n"] for x in counts.groupBy("length").agg(
        F.sum("count").alias("n")).collect()}
    table = slots(shortest_pack_first(histogram, size))
    first, ranks = table[:, 0], table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.searchsorted(first, np.arange(size + 2))
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (0, 1))
            at = np.empty(len(length), dtype="int64")
            for n in np.unique(length):
                of = length == n
                a, b = limits[n], limits[n + 1]
                at[of] = a + np.searchsorted(ranks[a:b], rank[of], "right") - 1
            _, start, sequence, offset, each = table[at].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:],
                 pa.array(sequence + (rank - start) // each),
                 pa.array(offset + (rank - start) % each * length)],
                [*batch.schema.names[2:], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(
        F.sum("count").over(before), F.lit(0)).alias("base"))
    rest = [c for c in pieces.columns if c not in ("part", "part_rank")]
    ranked = pieces.join(bases, ["length", "part"]).select(
        F.col("length").alias("piece"),
        (F.col("base") + F.col("part_rank")).alias("rank"), *rest)
    schema = pieces.select(*rest).schema.add("sequence_id", "long") \
        .add("offset", "long")
    return ranked.mapInArrow(place, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """sequence_id, ids, and ``pieces``: doc_id, start, length, in order."""
    return placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(
        F.struct("offset", "doc_id", "start", "length", "ids"))).alias("held")) \
        .select("sequence_id", F.flatten("held.ids").alias("ids"),
                F.transform("held", lambda x: F.struct(
                    x["doc_id"].alias("doc_id"), x["start"].alias("start"),
                    x["length"].alias("length"))).alias("pieces"))


def default_tokenizer() -> str:
    """The byte-level file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def packed_documents(spark: SparkSession, base: str,
                     tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = staged(cut(read_corpus(spark, base, "documents"),
                        tokenizer or default_tokenizer()), "pieces")
    return pack(pieces.drop("ids")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset")

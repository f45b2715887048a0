"""Token ids of documents in Parquet files that can be read in parts.

Each row is a document: its id, where its ids start, how many they are, and the
ids as a list. Ids are dictionary-encoded, so they take as many bits as the
vocabulary needs; document ids and offsets are delta-encoded. Row groups and
pages are small, and their indexes let a reader skip to a document, or read the
lengths of all documents without touching an id.

Files are in ascending order of ``doc_id``, nulls first; repeated ids stand in
the order of their texts' hashes. A null text is empty: it has the end id only.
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

from orderlens.llm.common import new_folder, read_corpus
from orderlens.llm.tokens import encoder

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 5_000
#: Documents that a task hands on at once.
CHUNK = 500


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Arrow lists of 32-bit ids from their little-endian bytes."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    values = np.frombuffer(b"".join(ids), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str,
                 end_id: int) -> None:
    """Write the ids of ``text``, and ``end_id``, for each ``doc_id``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.slice(at, CHUNK)
                ids = [encode_text(t.as_py()) + end for t in some["text"]]
                sizes = np.array([len(x) // 4 for x in ids], dtype="int64")
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([part] * len(ids), pa.int32()),
                     pa.array(ends - sizes), pa.array(sizes), id_lists(ids)],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start = int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange(
        "doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    writer = ordered.mapInArrow(
        encode, "doc_id long, part int, part_start long, n_tokens long, "
                "ids array<int>").write
    for name, value in {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "true",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#part_start": "false",
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size": PAGE_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS}.items():
        writer = writer.option(name, value)
    writer.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids; only the columns in use are read.

    ``start`` counts the ids of all documents before this one.
    """
    rows = spark.read.parquet(folder)
    # One row for each file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
        .alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"),
        "n_tokens", "ids")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids``, the last column, by the CRC-32 of their bytes."""
    for batch in batches:
        ids = batch.column(batch.num_columns - 1)
        ends = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)) \
            .cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sums, pa.int64())],
            [*batch.schema.names[:-1], "ids_crc32"])


def token_offsets(spark: SparkSession, base: str,
                  tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's ids, and tell from the files where they are.

    ``tokenizer`` is a file of the ``tokenizers`` library; by default the
    word-level one in the folder that TOKENIZER_DIR names.
    """
    folder = new_folder(spark, "tokens")
    write_tokens(read_corpus(spark, base, "documents"), folder, tokenizer
                 or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id)
    return read_tokens(spark, folder).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""WARC archives with one Zstandard frame per record.

An archive starts with a skippable frame that holds a dictionary trained on
the pages; each record follows in a frame of its own, so a reader can fetch any
record alone. Spark's text writer writes the frames, with an empty skippable
frame between them in place of line ends. So archives are committed like any
other Spark output, on every file system that Spark writes to, and a lost
executor leaves no half archive.

Pages with equal payloads are stored once: the page with the smallest id is a
``response`` record and the others are ``revisit`` records that refer to it.
Payloads under ``LEAST_SHARED`` bytes are always stored. A null payload is
empty; rows that share the smallest id are all responses; a null id is written
as an empty one and read back as null.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import new_folder, read_corpus

LEAST_SHARED = 100
#: An empty skippable frame, in bytes that are plain ASCII.
BETWEEN = "P*M\x18\x00\x00\x00\x00"
SKIPPABLE, DICTIONARY = 0x184D2A50, 0x184D2A5D
#: Pages, and characters of each, that the dictionary is trained on. The
#: dictionary changes the archives' size and nothing that is read from them.
TRAINED_ON, TRAINED_CHARS, DICTIONARY_BYTES = 400, 16_000, 64_000
#: Records and bytes that a reader hands on at once.
BATCH_RECORDS, BATCH_BYTES = 2_000, 32_000_000

RECORD = ("page_id long, url string, record_type string, refers_to long, "
          "payload binary, payload_bytes long, payload_digest string, "
          "problem string")


def train(pages: DataFrame) -> bytes:
    """A dictionary for ``payload`` texts; empty where there are too few.

    The pages are drawn by number first, so only the drawn ones send their text.
    """
    numbered = pages.withColumn("draw", F.xxhash64("page_id", "url"))
    draws = [x.draw for x in numbered.select("draw").distinct()
             .orderBy("draw").limit(TRAINED_ON).collect()]
    # Rows with equal ids and URLs share a number, and one of them will do.
    drawn = numbered.where(F.col("draw") <= max(draws, default=0)) \
        .where(F.length("payload") > 0).groupBy("draw").agg(
            F.min(F.substring("payload", 1, TRAINED_CHARS)).alias("start")) \
        .orderBy("draw").collect()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, [x.start.encode() for x in drawn]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to`` (null for pages to be stored)."""
    pages = pages.withColumn("digest", F.sha2(F.encode("payload", "UTF-8"), 256))
    shared = (pages.where(F.octet_length("payload") >= LEAST_SHARED)
              .groupBy("digest").agg(F.min("page_id").alias("first"),
                                     F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    again = ~F.col("page_id").eqNullSafe(F.col("first"))
    return pages.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(again, F.col("first"))).drop("first")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: str, digest: str,
            refers_to: int | None, date: str) -> bytes:
    body = payload.encode()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(body))
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
            "Content-Type": "application/http;msgtype=response",
            "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to is None:
        block += body
    else:
        head["WARC-Refers-To"] = _urn(refers_to)
        head["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                "identical-payload-digest")
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``payload`` as archives in ``folder``.

    There is an archive for each partition that holds pages. ``date`` is the
    time of capture.
    """
    pages = pages.select("page_id", "url",
                         F.coalesce("payload", F.lit("")).alias("payload"))
    trained = train(pages)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(trained) if trained else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        first = [struct.pack("<II", DICTIONARY, len(trained)) + trained] \
            if trained else []
        for batch in batches:
            columns = zip(batch["page_id"].astype("Int64"), batch["url"],
                          batch["payload"], batch["digest"],
                          batch["refers_to"].astype("Int64"))
            yield pd.DataFrame({"frame": first + [packer.compress(_record(
                None if pd.isna(i) else i, url, payload, digest,
                None if pd.isna(to) else to, date))
                for i, url, payload, digest, to in columns]})
            first = []

    with_references(pages).mapInPandas(frames, "frame binary") \
        .select(F.col("frame").cast("string").alias("value")) \
        .write.option("lineSep", BETWEEN).option("compression", "none") \
        .text(folder)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends."""
    head = bytes(data[at:at + 18])
    at += zstandard.frame_header_size(head)
    last = 0
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each frame that is not skippable."""
    data, at = memoryview(archive), 0
    unpacker = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & ~0xF == SKIPPABLE:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if magic == DICTIONARY and at == 0:
                unpacker = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(
                        bytes(data[8:8 + size])))
            at += 8 + size
        else:
            end = _frame_end(data, at)
            yield unpacker.decompressobj().decompress(data[at:end])
            at = end


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode().split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _page(urn: str) -> int | None:
    return int(x) if (x := urn.strip("<>").rpartition(":")[2]) else None


def parse(record: bytes) -> tuple:
    """A record as a row of ``RECORD``; ``problem`` says what is not valid."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    size = int(warc.get("content-length", -1))
    http, gap, payload = rest[:max(size, 0)].partition(b"\r\n\r\n")
    http = _headers(http)
    digest = warc.get("warc-payload-digest", "").removeprefix("sha256:")
    length = int(http.get("content-length", -1))
    revisit = warc.get("warc-type") == "revisit"
    checks = {
        "no WARC version": head.startswith(b"WARC/1."),
        "wrong record length": size >= 0 and rest[size:] == b"\r\n\r\n",
        "no HTTP header": bool(gap),
        "wrong payload length": revisit or length == len(payload),
        "wrong payload digest":
            revisit or digest == hashlib.sha256(payload).hexdigest()}
    return (_page(warc.get("warc-record-id", "")), warc.get("warc-target-uri"),
            warc.get("warc-type"), _page(warc.get("warc-refers-to", "")),
            None if revisit else payload, length, digest,
            next((k for k, right in checks.items() if not right), None))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the archives of ``folder``, with columns ``RECORD``.

    A record that fails a check is returned with its ``problem``.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype(
            {"page_id": "Int64", "refers_to": "Int64"})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in frames_of(archive):
                    rows.append(parse(record))
                    size += len(record)
                    if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    return spark.read.format("binaryFile").load(folder).select("content") \
        .mapInPandas(records, RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    folder = new_folder(spark, "archives")
    write_archives(read_corpus(spark, base, "pages").select(
        "page_id", "url", F.col("html").alias("payload")), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        "refers_to", "problem")

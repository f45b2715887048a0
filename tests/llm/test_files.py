"""Token files, packing and archives: exact round trips on built rows.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import packing, token_files, warc
from orderlens.llm.common import staged
from orderlens.llm.tokens import TextEncoder

ROWS = [(3, "Hello there, world"), (1, None), (2, ""), (3, "Hello there, world"),
        (None, "no id"), (4, "long text " * 3000), (5, "  odd\n\n white  space ")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


def encoded(tokenizer: str, end: int) -> Counter:
    from tokenizers import Tokenizer
    one = Tokenizer.from_file(tokenizer)
    return Counter((i, (*one.encode(t or "", add_special_tokens=False).ids, end))
                   for i, t in ROWS)


def test_token_files_give_all_ids_back(spark, docs, scratch):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_files.write_tokens(docs, f"{scratch}/ids", path, 2)
    got = sorted(token_files.read_tokens(spark, f"{scratch}/ids").collect(),
                 key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == encoded(path, 2)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i])
                                      for i in range(len(got))]
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 4, 5]


def test_packed_sequences_hold_every_id_once(docs):
    path = packing.default_tokenizer()
    pieces = staged(packing.cut(docs, path, size=64), "pieces")
    found: dict = {}
    for s in packing.sequences(packing.pack(pieces, 64)).collect():
        at = 0
        assert len(s.ids) <= 64
        for p in s.pieces:
            found.setdefault(p.doc_id, Counter())[p.start, tuple(
                s.ids[at:at + p.length])] += 1
            at += p.length
        assert at == len(s.ids)
    want: dict = {}
    for (i, ids), n in encoded(path, 1).items():
        for k in range(0, len(ids), 64):
            want.setdefault(i, Counter())[k, ids[k:k + 64]] += n
    assert found == want


def test_patterns_hold_all_lengths():
    counts = {64: 3, 40: 5, 24: 4, 7: 30, 1: 100}
    held: Counter = Counter()
    for n, lengths in packing.shortest_pack_first(counts, 64):
        assert sum(size * each for size, each in lengths) <= 64
        for size, each in lengths:
            held[size] += n * each
    assert held == counts


def test_one_hot_length_fills_its_sequences():
    def packs(counts: dict[int, int]) -> int:
        return sum(n for n, _ in packing.shortest_pack_first(counts, 2048))

    assert packs({100: 1000}) == 50
    assert packs({1: 5000}) == 3
    # 10 sequences of 2,000 leave room for 480 of the single ids.
    assert packs({2000: 10, 1: 480 + 2049}) == 12


def test_archives_give_all_pages_back(spark, scratch):
    page = "<p>" + "gleich große Seite " * 20
    rows = [(5, "http://a/ä b", page), (2, "http://b", page), (9, None, page),
            (1, "http://c", "tiny"), (3, "http://d", "tiny"), (4, "http://e", None),
            (None, "http://f", "x" * 200), (2, "http://b", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    warc.write_archives(pages, f"{scratch}/warc")
    got = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    held = {r.page_id: (r.record_type, r.refers_to) for r in got}
    assert held[5] == held[9] == ("revisit", 2)
    assert all(held[i] == ("response", None) for i in (1, 2, 3, 4, None))
    texts = {r.page_id: bytes(r.payload).decode() for r in got if r.payload is not None}
    assert texts[2] == page and texts[4] == "" and texts[None] == "x" * 200


def test_damaged_record_is_reported():
    record = warc._record(1, "http://a", "text", "0" * 64, None, "2024-01-01T00:00:00Z")
    assert warc.parse(record)[-1] == "wrong payload digest"
    assert warc.parse(record[:-5])[-1] == "wrong record length"


def test_encoder_equals_the_tokenizer():
    path = packing.default_tokenizer()
    encode = TextEncoder(path).encode
    for _, text in ROWS:
        ids = memoryview(encode(text)).cast("I").tolist()
        assert (*ids, 1) in {x[1] for x in encoded(path, 1)}


def test_words_are_encoded_as_by_the_whole_tokenizer():
    for name in ("word_bpe_49k", "byte_bpe_50k"):
        encoder = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
        plain = encoder.first.tokenizer
        for text in ("The end.\nOf it, don't", "a  b \n c", "Été 12 the. the.", "", " x"):
            want = np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4")
            assert encoder.encode(text) == want.tobytes()
        # Words of plain letters need the model alone.
        encoder.first.tokenizer = encoder.later.tokenizer = None
        assert encoder.encode("Quite plain WORDS")

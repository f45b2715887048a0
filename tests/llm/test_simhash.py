"""Fingerprints and their classes against plain Python over all pairs.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from orderlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "") \
        .translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    words = [w for w in words if w]
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42)
              for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    first = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = sorted((first[i], first[j]), reverse=True)
                first = [new if x == old else x for x in first]
    return first


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    base, group = made(400), []
    for k in range(60):
        text = list(base)
        for i in draw.sample(range(len(text)), k % 5):
            text[i] = f"new{k}-{i}"
        group.append(" ".join(text))
    return group + [" ".join(made(30)) for _ in range(20)] + [
        None, "", " \t\n", "One", "one", "two words", "Ünder score É \x1f x y",
        group[3].upper(), "a b c " * 50_000]


def test_classes_equal_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].node % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].first for i in range(len(texts))] == components(prints)


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SIDE", 16)
    draw = random.Random(1)
    near = [0x0123456789ABCDEF]
    for _ in range(200):
        near.append(near[draw.randrange(len(near))] ^ 1 << draw.randrange(64)
                    ^ 1 << draw.randrange(64))
    near = list(dict.fromkeys(near)) + [0xFFFF0000FFFF0000, 0xFFFF0000FFFF00FF]
    signed = np.array(near, dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(n,) for n in signed], "node long")
    first = list(range(len(near)))
    for a, b in simhash.links(nodes).collect():
        i, j = signed.index(a), signed.index(b)
        assert (near[i] ^ near[j]).bit_count() <= simhash.MOST_BITS
        old, new = sorted((first[i], first[j]), reverse=True)
        first = [new if x == old else x for x in first]
    assert first == components(near)


def test_odd_rows(spark, scratch):
    rows = [(1, "a b c d", 5), (1, "a b c d", 5), (None, "a b c d", 5), (None, None, 6)]
    docs = spark.createDataFrame(rows, "id long, text string, node int")
    got = [(r.id, r.first) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint int") \
        .write.parquet(f"{scratch}/documents.parquet")
    made = simhash.duplicate_classes(spark, scratch)
    assert made.columns == ["doc_id", "fingerprint", "component_id"]
    assert {r.fingerprint for r in made.where("doc_id is null").collect()} == {
        "0" * 16, f"{plain_fingerprint('a b c d'):016x}"}

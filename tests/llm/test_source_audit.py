"""The audit of sources against plain Python with whole numbers.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows: list[tuple]) -> set[tuple]:
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}
        diff = lambda p, q: (p - q) ** 2 // q
        for s in groups.keys() - {None}:
            pair = [(o, sum(diff(share[s][t], share[o][t]) for t in kept))
                    for o in groups.keys() - {None, s}]
            term = [(t, diff(share[s][t], share[None][t])) for t in kept
                    if groups[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", pair), ("term", term)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, *x, rank) for rank, x in enumerate(found, 1)
                        if part == "pair" or rank <= 200}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in ("x", "é", "Yz", "ßÄ", "q")
             ] + [chr(0x4E00 + i) for i in range(300)]
    made = [(draw.choice(["en", "de"]), f"s{draw.randrange(4)}",
             " ".join(draw.choices(words, k=draw.randrange(300)))) for _ in range(120)]
    return made + [(None, None, "x"), ("", None, None), ("en", "silent", None),
                   ("fr", "one", "rare words"), ("fr", "two", "Don't... stop\x00now"),
                   made[0], made[0], ("en", "s1", "long " * 100_000)]


def test_audit_equals_plain_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS", 50)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = [tuple(r) for r in source_audit.audit(docs.repartition(3)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows)


def test_empty_table_and_other_columns(spark, rows, scratch):
    docs = spark.createDataFrame(
        [(*r, "x", 1) for r in rows[-8:]],
        "lang string, source string, text string, term string, n int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = source_audit.divergence(spark, scratch)
    assert {tuple(r) for r in got.collect()} == plain_audit(rows[-8:])
    assert dict(got.dtypes)["rank"] == "int" and dict(got.dtypes)["value"] == "bigint"
    assert source_audit.audit(docs.limit(0)).collect() == []

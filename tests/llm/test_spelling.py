"""Spelling variants against a comparison of all pairs of words.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from orderlens.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    found, forms = {}, {}
    for word, n in counts.items():
        beside = [x for x in counts if near(word, x)]
        best = min(beside, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        found[word] = len(beside)
    out = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, found[word], counts.get(form)))
    return out


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(11)
    words = {"".join(draw.choices("abé", k=draw.randrange(2, 9))) for _ in range(500)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaa", "abababab", "babababa", "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿ"}
    return {word: draw.choice([1, 1, 2, 10, 20, 100, 1000]) for word in sorted(words)}


@pytest.mark.parametrize("side", [16, 2048])
def test_variants_equal_all_pairs(spark, counts, monkeypatch, side):
    monkeypatch.setattr(spelling, "SIDE", side)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.variants(words).collect()]
    assert len(got) == len(counts)
    assert set(got) == plain_variants(counts)


def test_words_are_counted_over_all_documents(spark):
    texts = ["Straße, STRASSE strasse; naïveté", None, "", "日本strasse日本", "NAÏVETé naÏveté",
             "short words only", "strasse " * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"strasse": 100_003, "naÏveté": 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.variants(spelling.word_counts(docs)).collect() == []

"""Near duplicates, repeated lines and benchmark leaks against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from orderlens.llm import decontaminate, line_dedup, near_duplicates
from orderlens.llm.common import staging


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def edited(text: list[str], edits: int, seed: int) -> str:
    draw, text = random.Random(seed), list(text)
    for i in draw.sample(range(len(text)), edits):
        text[i] = f"new{draw.randrange(10**6)}"
    return " ".join(text)


def runs(text: str | None, n: int) -> set[tuple]:
    found = (text or "").lower().split()
    n = min(n, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()


def components(texts: list[str | None], n: int) -> list[int]:
    """Smallest position linked with each text, from all pairs."""
    sets, first = [runs(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((first[i], first[j]), reverse=True)
                first = [new if x == old else x for x in first]
    return first


@pytest.fixture(scope="module")
def texts():
    base = words(1, 60)
    group = [edited(base, k % 9, k) for k in range(60)]
    return group + [" ".join(words(k, 30)) for k in range(2, 20)] + [
        group[3], group[3].upper(), None, "", "one", "one", "two words", " ", "ONE"]


def test_classes_equal_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.first for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert [got[i] for i in range(len(texts))] == components(texts, 2)


def test_one_of_each_class_stays_with_its_columns(spark, texts):
    rows = [(7, t, "x", "y") for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, node string")
    kept = near_duplicates.keep_first(docs, 2)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(components(texts, 2)))
    assert near_duplicates.keep_first(docs.limit(0)).count() == 0


def test_estimate_is_near_the_true_similarity():
    a = near_duplicates.shingles(" ".join(words(3, 2000)), 1)
    b = a[: int(len(a) * 0.8)]
    got = near_duplicates.similarity(*map(near_duplicates.sketch, (a, b)))
    assert abs(got - 0.8) < near_duplicates.MARGIN


def test_later_lines_go(spark):
    line, other = words(5, 40), " ".join(words(6, 40))
    docs = spark.createDataFrame([
        (1, " ".join(line) + "\nshort line", "a", 0),
        (2, other + "\n" + " ".join(line[1:]) + " more", "b", 0),
        (3, " ".join(line), "c", 0), (4, None, "d", None), (5, "short line", "e", 0),
        (None, other, "f", 0)], "doc_id long, text string, line string, n_chars long")
    got = {r.line: r for r in line_dedup.remove_repeats(docs).collect()}
    # Nulls come first, so the row without an id keeps the line.
    assert set(got) == {"a", "d", "f"}
    assert got["a"].text == docs.first().text and got["a"].n_chars == len(got["a"].text)
    assert line_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_short_lines_repeat_only_as_a_whole(spark):
    docs = spark.createDataFrame([
        (1, "All rights reserved.\n\n-\none two three four"),
        (2, "all  rights reserved.\n\nrights reserved.\none two three four five"),
        (3, "-\n\none two three\nall rights reserved. "), (4, "one two three four")],
        "doc_id long, text string")
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {2: [0], 3: [0, 3], 4: [0]}


def test_words_end_at_any_white_space(spark):
    line = words(21, 9)
    docs = spark.createDataFrame(
        [(0, " ".join(line))] + [(1 + i, f" {space.join(line).upper()}{space}\n{space}")
                                 for i, space in enumerate(["\t", "\x0b", "\x0c", "\r", "  "])]
        + [(9, "\xa0".join(line))], "doc_id long, text string")
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {i: [0] for i in range(1, 6)}


def test_leaks_with_changed_words_are_found():
    question, answer = words(11, 20), words(12, 7)
    index = decontaminate.ItemIndex(
        [(5, " ".join(question) + "? " + " ".join(answer) + ".")])
    noise = words(13, 200)

    def found(*parts: list[str]) -> list[tuple]:
        text = " ".join(w for p in (noise, *parts, noise) for w in p)
        return [(x[0], x[1], *x[3:]) for x in index.search([text])[0]]

    assert found(question, answer) == [(5, 200, 1, 1)]
    for i in range(7):
        changed = [*answer[:i], "new", *answer[i + 1:]]
        assert found(question, changed) == [(5, 200, 1, 6 / 7)]
        assert found(question[:9], ["other"], question[10:], changed) == [
            (5, 200, 19 / 20, 6 / 7)]
    # A missing and an added word, and another answer or the same words mixed.
    assert found(question[:4], question[5:], answer[:3], ["more"], answer[3:]) == [
        (5, 200, 19 / 20, 1)]
    assert not found(question, words(14, 7)) and not found(question[::-1], answer)


def test_leaks_are_found_inside_other_text(spark):
    item = " ".join(words(8, 20)) + "? " + " ".join(words(9, 8)) + "."
    noise = " ".join(words(10, 300))
    docs = spark.createDataFrame([
        (1, f"{noise} {item.upper()} {noise}"), (2, noise), (3, None), (4, item[:60])],
        "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short")],
                                  "item_id long, text string")
    got = decontaminate.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.word) for r in got] == [(1, 5, 300)]
    clean = decontaminate.drop_leaks(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    shared = words(20, 12)  # common to all items, so word rarity matters
    items = [(i, " ".join(words(30 + i, 9 + i) + shared[:3 + i % 9]) + "? "
              + " ".join(words(60 + i, 6)) + ".") for i in range(16)]
    texts = [(i, " ".join(words(90 + i, 50)) + " " + text[: -7 * (i % 3) or None])
             for i, text in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame([*items, (99, None), (98, "short")],
                                  "item_id long, text string")

    def found(size: int) -> dict:
        return {(r.doc_id, r.item_id): (r.word, round(r.score, 9)) for r in
                decontaminate.find_leaks(docs, table, size).collect()}

    one = found(1000)
    assert {(i, i) for i in range(0, 16, 3)} <= set(one)
    assert found(3) == one


def test_tables_of_runs_are_gone_when_lines_are_matched(spark):
    docs = spark.createDataFrame([(i, f"one line that stands in all of the texts\nnumber {i}")
                                  for i in range(4)], "doc_id long, text string")
    with staging() as left:
        found = line_dedup.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.removed) for r in found) == [(i, [0]) for i in (1, 2, 3)]
    assert left and not [path for path in left if {"prefix", "runs"} & set(
        spark.read.parquet(path).columns)]

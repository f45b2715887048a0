"""Group words with those they may be misspellings of.

Two words are near when one letter inserted, deleted or replaced turns one into the
other. A word's ``form`` is the most frequent of its near words, if that is at least
``RATIO`` times as frequent; following the forms to the last gives its ``root``.

An error leaves the first or the second half of a word as it is, so words are
compared only with words that share a half. Each block of words has a position
index: for every position and letter, the set of words with that letter there, as
the bits of one number. A word is then compared with all others at once. Going
through its letters, one number keeps the words that agree so far without an error,
and three more those with one error, looked up at the same position after a
replaced letter, one further on after an inserted one and one back after a deleted
one.

A word has a bounded number of near words, so results don't grow with the square of
a group. Ties of frequency go to the smaller word. Null texts hold no words, repeated
rows count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.blocks import compare_in_blocks
from orderlens.llm.common import staged

LEAST_LETTERS, LEAST_COUNT, RATIO = 7, 2, 10
#: Words of one side of a block.
SIDE = 2048
#: Words that a task counts before it hands them on.
MOST_HELD = 500_000
#: Latin-1 letters, A-Z lowered, and blanks for the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32
                for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), a byte for each."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n (occurrences) for the words of the column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()

        def rows() -> Iterator[pd.DataFrame]:
            long = {word.decode("latin-1"): n for word, n in held.items()
                    if len(word) >= least_letters}
            if long:
                yield pd.DataFrame({"word": list(long), "n": list(long.values())})
            held.clear()

        for batch in batches:
            for text in batch["text"]:
                held.update(letter_runs(text))
                if len(held) > MOST_HELD:
                    yield from rows()
        yield from rows()

    return docs.select("text").mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Sets of words by position and letter, each the bits of one number."""

    def __init__(self, words: list[str]):
        self.at = defaultdict(lambda: defaultdict(int))
        self.sized = defaultdict(int)
        self.all = (1 << len(words)) - 1
        for number, word in enumerate(words):
            bit = 1 << number
            self.sized[len(word)] |= bit
            for position, letter in enumerate(word):
                self.at[position][letter] |= bit

    def near(self, word: str, head: int) -> tuple[int, int, int, int]:
        """Words that ``word`` turns into by one replaced, inserted and deleted letter,
        and those that share its first ``head`` letters."""
        exact, replaced, inserted, deleted = self.all, 0, 0, 0
        same_head = exact
        behind, here = {}, self.at.get(0, {})
        for position, letter in enumerate(word):
            ahead = self.at.get(position + 1, {})
            same = exact & here.get(letter, 0)
            replaced = replaced & here.get(letter, 0) | exact ^ same
            inserted = (inserted | exact) & ahead.get(letter, 0)
            deleted = deleted & behind.get(letter, 0) | exact
            exact, behind, here = same, here, ahead
            if position + 1 == head:
                same_head = exact
        size = self.sized.get
        return (replaced & size(len(word), 0),
                (inserted | exact) & size(len(word) + 1, 0),
                deleted & size(len(word) - 1, 0), same_head)


def _near_words(group: tuple, first: list, second: list) -> Iterator[tuple]:
    """word, n_near, and the count and word of the most frequent near word.

    The group's words share a half of ``length`` letters in all, and one word of each
    pair has that length. Pairs that share the first half are left to its group.
    """
    length, is_head, _ = group
    for words, others in ((first, second), (second, first)):
        ranked = sorted(others, key=lambda item: (-item[1], item[0]))
        index = PositionIndex([word for word, _ in ranked])
        for word, _ in words:
            replaced, inserted, deleted, same_head = index.near(word, length // 2)
            near = replaced | inserted if len(word) == length else deleted
            if not is_head:
                near &= ~same_head
            if near:
                best, n = ranked[(near & -near).bit_length() - 1]
                yield word, near.bit_count(), n, best
        if first is second:
            return


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form_n and form of each word that has a near word.

    ``form`` is here the most frequent near word, however frequent it is.
    """
    def half(length: Column, is_head: bool) -> Column:
        head = F.floor(length / 2).cast("int")
        letters = F.left("word", head) if is_head else F.right("word", length - head)
        return F.struct(length.alias("length"), F.lit(is_head).alias("is_head"),
                        letters.alias("half"))

    halves = [half(F.length("word") - shorter, is_head)
              for shorter in (0, 1) for is_head in (True, False)]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    found = compare_in_blocks(
        rows, ["length", "is_head", "half"], ["word", "n"], SIDE, _near_words,
        "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, for ``word`` and ``form``: each turn doubles the way made."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n, for distinct ``word`` and ``n``.

    Words have two letters at least. A word without a form is its own root.
    """
    words = staged(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("form_n") >= ratio * F.col("n")
    near = staged(near.select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

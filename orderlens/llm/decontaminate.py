"""Search of benchmark items in training texts.

The items are indexed by their words with BM25 weights, each item's weights
scaled so that the item itself scores 1. A text is read as overlapping passages
as long as the longest item, and each passage is a query. Block-max WAND skips
what cannot reach ``LEAST_SCORE``: first passages whose rare words give no item
enough weight to get there with common words, then blocks of items whose largest
weights for the passage's words add up to too little. All remaining items above
the score are aligned with the text word by word, so that changed, missing and
added words cost no more than themselves. Item words that the text has in their
place count as found, and enough of the question and of the answer must be found.

The last sentence of an item is its answer and the rest the question. Null and
empty texts have no leaks; items under ``GRAM`` words are too short to tell.
Repeated items and rows are each reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from orderlens.llm.common import read_corpus, staged

MARKS = re.compile(r"[\W_]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
GRAM = 5
LEAST_SCORE, LEAST_QUESTION, LEAST_ANSWER = 0.5, 0.8, 0.5
K1, B = 1.2, 0.75
BLOCK = 64
#: Texts whose passages are pruned together, and words whose terms are kept.
TEXTS, MOST_KEPT = 200, 300_000
#: Share of the least score that common words may give an item.
COMMON_SHARE = 0.6
#: Items in one index; more items make more indexes, each searched in turn. The
#: weights come from the statistics of all items, so scores don't depend on this.
INDEX_ITEMS = 5_000

LEAK = ("doc_id long, item_id long, word long, score double, "
        "question_overlap double, answer_overlap double")


def words(text: str | None) -> list[str]:
    """Words between white space, in lower case and without marks."""
    bare = (MARKS.sub("", w) for w in (text or "").lower().split())
    return [w for w in bare if w]


def align(item: list[int], text: list[int], asked: int) -> tuple[int, int, int]:
    """Best place of an item's terms in a text's.

    A term in its place counts 1, another one 0, and a missing or added one -1.
    Returns the place of the first term found, and how many are found of the
    first ``asked`` terms and of the others.
    """
    # Room on both sides for an item of which the text has only a part.
    edge = np.full(len(item), -1)
    terms = np.concatenate([edge, np.array(text, dtype="int64"), edge])
    places = np.arange(len(terms) + 1)
    # For each end in the text: the score, and the first place and the counts.
    score = np.zeros(len(places), dtype="int64")
    held = np.zeros((3, len(places)), dtype="int64")
    held[0] = -1
    for i, term in enumerate(item):
        same = terms == term
        after, missing = score[:-1] + same, score[1:] - 1
        new = held[:, :-1].copy()
        new[0] = np.where(same & (new[0] < 0), places[:-1], new[0])
        new[1 if i < asked else 2] += same
        score[1:] = np.maximum(after, missing)
        held[:, 1:] = np.where(after >= missing, new, held[:, 1:])
        # Added terms: the best earlier end, less the terms since then.
        best = np.maximum.accumulate((score + places) * len(places) + places)
        score, held = best // len(places) - places, held[:, best % len(places)]
    first, question, rest = held[:, np.argmax(score)].tolist()
    return max(first - len(item), 0), question, rest


class _Terms(dict):
    """Word as it stands in a text -> number of its term, or -1."""

    def __init__(self, terms: dict[str, int]) -> None:
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        term = self.terms.get(MARKS.sub("", word.lower()), -1)
        if len(self) < MOST_KEPT:
            self[word] = term
        return term


@dataclass(frozen=True)
class Statistics:
    """What weights depend on: how many items there are, their words in all, the
    words of the longest, and how many items each word is in."""
    items: int
    words: int
    longest: int
    spread: dict[str, int]


class ItemIndex:
    """Inverted index of (item id, text) pairs with scaled BM25 weights.

    ``whole`` describes all items where these are only a part of them.
    """

    def __init__(self, items: list[tuple[int, str]],
                 whole: Statistics | None = None) -> None:
        texts = [(i, words(t), len(words(SENTENCE_END.split(t.strip())[-1])))
                 for i, t in items if t]
        self.items = [x for x in texts if len(x[1]) >= GRAM]
        n = len(self.items)
        counts = [Counter(w) for _, w, _ in self.items]
        sizes = [len(w) for _, w, _ in self.items]
        whole = whole or Statistics(n, sum(sizes), max(sizes, default=0),
                                    Counter(t for c in counts for t in c))
        self.longest = whole.longest
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(chain(*counts)))}
        self.known = _Terms(self.terms)
        df = np.array([whole.spread[t] for t in self.terms], dtype="float64")
        idf = np.log1p((whole.items - df + 0.5) / (df + 0.5))
        mean = whole.words / max(whole.items, 1)
        term, item, weight = [], [], []
        for k, (c, (_, w, _)) in enumerate(zip(counts, self.items)):
            ids = np.array([self.terms[t] for t in c])
            tf = np.array(list(c.values()), dtype="float64")
            x = idf[ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(w) / mean))
            term.append(ids)
            item.append(np.full(len(ids), k))
            weight.append(x / x.sum())
        if not n:
            return
        term, item, weight = map(np.concatenate, (term, item, weight))
        by_term = np.argsort(term, kind="stable")
        self.starts = np.searchsorted(term[by_term], np.arange(len(df) + 1))
        self.item, self.weight = item[by_term], weight[by_term]
        # Common words: those that leave every item below most of the score.
        held, common = np.zeros(n), np.zeros(len(df) + 1, dtype=bool)
        for t in np.argsort(-df):
            own = slice(self.starts[t], self.starts[t + 1])
            more = held[self.item[own]] + self.weight[own]
            if more.max() >= COMMON_SHARE * LEAST_SCORE:
                break
            held[self.item[own]] = more
            common[t] = True
        common[-1] = True  # words of no item
        self.rare, self.rest = ~common, LEAST_SCORE - held.max()
        self.blocks = np.zeros((len(df), (n - 1) // BLOCK + 1), dtype="float32")
        np.maximum.at(self.blocks, (term, item // BLOCK), weight)

    def search(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text (item id, first word, score, question and answer
        overlap) of the items found in it."""
        some = [texts[i:i + TEXTS] for i in range(0, len(texts), TEXTS)]
        return [x for part in some for x in self._search(part)]

    def _search(self, texts: list[str | None]) -> list[list[tuple]]:
        leaks: list[dict[int, tuple]] = [{} for _ in texts]
        if self.items:
            found = [(t or "").split() for t in texts]
            sizes = np.array([len(w) for w in found])
            ids = np.fromiter(map(self.known.__getitem__, chain(*found)),
                              dtype="int64", count=sizes.sum())
            # Half passages are numbered through all texts, with an empty one
            # between two texts.
            step = -(-self.longest // 2)
            ends, halves = np.cumsum(sizes), np.cumsum(-(-sizes // step) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            first = np.concatenate([[0], halves[:-1]])
            at = np.flatnonzero(self.rare[ids])
            text = np.searchsorted(ends, at, "right")
            half = (at - starts[text]) // step + first[text]
            for k in self._passages(ids[at], half):
                n = int(np.searchsorted(halves, k, "right"))
                a = int(k - first[n]) * step
                own = ids[starts[n] + a:min(ends[n], starts[n] + a + 2 * step)]
                for item, score in self._above(np.unique(own)):
                    if item not in leaks[n]:
                        self._verify(item, score, found[n], a, leaks[n])
        return [list(x.values()) for x in leaks]

    def _verify(self, item: int, score: float, found: list[str], a: int,
                leaks: dict[int, tuple]) -> None:
        start = max(0, a - self.longest)
        near = words(" ".join(found[start:a + 2 * self.longest + 2]))
        at, question, answer = self._overlap(item, near)
        if question >= LEAST_QUESTION and answer >= LEAST_ANSWER:
            leaks[item] = (self.items[item][0], start + at, score, question,
                           answer)

    def _passages(self, ids: np.ndarray, half: np.ndarray) -> list[int]:
        """Passages in which rare words give one item enough weight.

        ``ids`` are rare terms and ``half`` the half passages they stand in;
        passage k is the halves k and k + 1.
        """
        if not len(ids):
            return []
        own, sizes = self._postings(ids)
        key = np.repeat(half, sizes) * len(self.items) + self.item[own]
        key = np.concatenate([key, key - len(self.items)])
        weight = np.concatenate([self.weight[own]] * 2)
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sums = np.add.reduceat(weight[order], new)
        return np.unique(key[new[sums >= self.rest - 1e-9]]
                         // len(self.items)).tolist()

    def _postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms' postings, and how many each term has."""
        end = self.starts[terms + 1]
        sizes = end - self.starts[terms]
        return (np.repeat(end - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum()), sizes)

    def _above(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that score enough with these words."""
        terms = terms[terms >= 0]
        near = self.blocks[terms].sum(axis=0) >= LEAST_SCORE - 1e-6
        if not near.any():
            return []
        own = self._postings(terms)[0]
        own = own[near[self.item[own] // BLOCK]]
        scores = np.bincount(self.item[own], self.weight[own])
        return [(int(k), float(scores[k]))
                for k in np.flatnonzero(scores >= LEAST_SCORE)]

    def _overlap(self, item: int, passage: list[str]) -> tuple[int, float, float]:
        """First shared word, and found shares of the question and answer."""
        _, own, answer = self.items[item]
        asked = len(own) - answer

        def shares(question: int, rest: int) -> tuple[float, float]:
            whole = (question + rest) / len(own)
            # One changed word is much of a short question, and an answer of
            # few words cannot be told from chance words.
            return (question / asked if asked >= GRAM else
                    max(question / asked, whole) if asked else whole,
                    rest / answer if answer >= GRAM else 1.0)

        # No alignment finds more than the words that the passage has at all.
        known = set(passage)
        there = [w in known for w in own]
        most = shares(sum(there[:asked]), sum(there[asked:]))
        if most[0] < LEAST_QUESTION or most[1] < LEAST_ANSWER:
            return 0, *most
        at, *found = align([self.terms[w] for w in own],
                           [self.terms.get(w, -1) for w in passage], asked)
        return at, *shares(*found)


@F.pandas_udf(ArrayType(StringType()))
def _words(text: pd.Series) -> pd.Series:
    return text.map(words)


def indexes(items: DataFrame, size: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of ``item_id`` and ``text``, of about ``size`` items each."""
    parts = -(-items.count() // size)
    items = items.select("item_id", "text", F.pmod(
        F.xxhash64("item_id", "text"), F.lit(max(parts, 1))).alias("part"))
    if parts > 1:
        split = staged(items.select("part", _words("text").alias("words"))
                       .where(F.size("words") >= GRAM), "item-words")
        totals = split.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0)),
                           F.coalesce(F.max(F.size("words")), F.lit(0))).first()
        each = split.select("part", F.explode(F.array_distinct("words")).alias("word"))
        spread = staged(each.groupBy("word").agg(
            F.count("*").alias("n"), F.collect_set("part").alias("parts")), "item-spread")
    for k in range(parts):
        whole = Statistics(*totals, dict(map(tuple, spread.where(
            F.array_contains("parts", k)).select("word", "n").collect()))) \
            if parts > 1 else None
        yield ItemIndex([tuple(x) for x in items.where(F.col("part") == k).select(
            "item_id", "text").orderBy("item_id", "text").collect()], whole)


def find_leaks(docs: DataFrame, items: DataFrame,
               index_items: int = INDEX_ITEMS) -> DataFrame:
    """Every item found in each text, with columns ``LEAK``."""
    spark = docs.sparkSession
    names = [x.split()[0] for x in LEAK.split(", ")]
    found = spark.createDataFrame([], LEAK)
    for index in indexes(items, index_items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared
                   ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc_id, *leak) for doc_id, leaks in
                     zip(batch["doc_id"].astype("Int64"),
                         shared.value.search(list(batch["text"])))
                     for leak in leaks],
                    columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(
            docs.select("doc_id", "text").mapInPandas(search, LEAK))
    return found


def _is_clean(index: Broadcast) -> Callable[[str], Column]:
    """Function that tells of a text column whether no item is in it."""
    @F.pandas_udf("boolean")
    def clean(text: pd.Series) -> pd.Series:
        return pd.Series([not x for x in index.value.search(list(text))])
    return clean


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item was found."""
    for index in indexes(items):
        clean = _is_clean(docs.sparkSession.sparkContext.broadcast(index))
        docs = docs.where(clean("text"))
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_corpus(spark, base, "documents"),
                      read_corpus(spark, base, "benchmark"))

"""License scan: phrases, and license notices found by diagonal voting.

Every run of ``GRAM`` words of a text is joined to the places where the same
words stand in a known notice. A match votes for the diagonal "place in the
text minus place in the notice". Votes on one diagonal, or on diagonals a few
words apart where words were added or left out, belong to one copy of the
notice. The copy counts when the words that its votes confirm make up at
least ``LEAST_SHARE`` of both the notice and the span they stand in, and when the words
that set the notice apart from its relatives (``GNU Lesser``, ``version 2``) stand
in one of the matching runs. So versions and variants get no label but their own.

Nulls and empty texts have no words and no labels. Repeated rows each get a
result. Words are runs of ASCII letters, digits and characters beyond ASCII;
A-Z and a-z are alike.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.common import read_corpus, staged

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Phrases that name a license family, and the family's label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
           "cc by": "cc-by", "mit license": "mit"}

#: Members of the GNU family: label, name, version as printed.
GNU = (("gpl", "General", "2"), ("gpl", "General", "3"), ("lgpl", "Lesser General", "2.1"),
       ("lgpl", "Lesser General", "3"), ("agpl", "Affero General", "3"))
#: Creative Commons variants by their short and long names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices() -> list[tuple[str, str]]:
    """The notice and the short form of each member, with deciding words marked."""
    made = []
    for family, name, version in GNU:
        kind = f"[GNU {name}] Public License"
        label = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
        made += [
            (label, f"This work is licensed under the {kind}, [version {version}]."),
            (label, f"Licensed under the [GNU {name} Public License v{version}]."),
            (label, "you can redistribute it and/or modify it under the terms of the "
                    f"{kind} as published by the Free Software Foundation, either "
                    f"[version {version}] of the License, or (at your option) any later "
                    "version.")]
    return made


def _creative_commons_notices() -> list[tuple[str, str]]:
    return [notice for short, long in CREATIVE_COMMONS.items()
            for version in ("2.0", "2.5", "3.0", "4.0")
            for notice in (
                (f"cc-{short.lower()}-{version}", f"Licensed under [CC {short} {version}]."),
                (f"cc-{short.lower()}-{version}",
                 f"licensed under a [Creative Commons {long} {version}]"))]


#: License notices as projects print them, each with its label. Words in brackets are
#: in no other license's notice.
NOTICES = [
    *_gnu_notices(), *_creative_commons_notices(),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("apache-2.0", 'Licensed under the [Apache License, Version 2.0] (the "License"); you '
                   "may not use this file except in compliance with the License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public "
                "License, v. 2.0]."),
    ("mit", "Released under the [MIT License]."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files (the \"Software\"), to deal in "
            "the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted provided that the following conditions are met"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and "
                "related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

GRAM = 5
LEAST_SHARE = 0.8
#: Words added or left out between two parts of one copy.
LARGEST_SHIFT = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(
        F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), NOT_WORD), "")


def _grams(words: str) -> Column:
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - GRAM + 1, F.lit(0))),
        lambda w, i: F.xxhash64(
            w, *[F.get(words, i + k) for k in range(1, GRAM)]))


def _places(phrase: str) -> Column:
    """First words of all places in ``words`` where the phrase stands."""
    first, *rest = phrase.split(" ")
    starts = lambda w, i: reduce(Column.__and__, [
        F.get("words", i + k + 1).eqNullSafe(F.lit(x))
        for k, x in enumerate(rest)], w == first)
    found = F.filter(F.transform(
        "words", lambda w, i: F.when(starts(w, i), i)), lambda i: i.isNotNull())
    return F.when(F.contains("joined", F.lit(f" {phrase} ")), found) \
        .otherwise(F.array().cast("array<int>"))


def _row_key() -> tuple[Column, Column]:
    """Rows with the same id and text have the same result."""
    return F.col("doc_id"), F.xxhash64("text").alias("text_key")


def find_phrases(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """doc_id, text_key, n_words and ``found``: label and start of each place."""
    split = docs.select(*_row_key(), _words(F.col("text")).alias("words"))
    joined = split.withColumn("joined", F.concat(
        F.lit(" "), F.array_join("words", " "), F.lit(" ")))

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(_places(phrase), lambda i: F.struct(
            F.lit(label).alias("label"), i.cast("long").alias("start")))

    return joined.select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
        F.concat(*[labelled(*x) for x in phrases.items()]).alias("found"))


def _deciding(notice: str) -> list[tuple[int, int]]:
    """First and last word of each part in brackets, in pieces of ``GRAM`` words."""
    count = lambda text: len([w for w in re.split(NOT_WORD, text.lower()) if w])
    pieces = []
    for part in re.finditer(r"\[[^]]*\]", notice):
        first, last = count(notice[:part.start()]), count(notice[:part.end()]) - 1
        pieces += [(i, min(last, i + GRAM - 1))
                   for i in range(first, max(first, last - GRAM + 1) + 1)]
    return pieces


def find_notices(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Copies of the notices: doc_id, text_key, label, start, length, share.

    A copy without the notice's deciding words is none.
    """
    template = (docs.sparkSession.createDataFrame(
        [(i, label, text, _deciding(text)) for i, (label, text) in enumerate(notices)],
        "notice int, label string, text string, deciding array<struct<first:int,last:int>>")
        .select("notice", "label", "deciding", _words(F.col("text")).alias("words"))
        .select("notice", "label", "deciding", F.size("words").alias("size"),
                F.posexplode(_grams("words")).alias("there", "gram")))
    grams = (docs.select(*_row_key(), _words(F.col("text")).alias("words"))
             .select("doc_id", "text_key",
                     F.posexplode(_grams("words")).alias("here", "gram")))
    # The notices are an argument of a few KB, so each task can hold them.
    votes = (grams.join(F.broadcast(template), "gram")
             .withColumn("diagonal", F.col("here") - F.col("there")))
    copy = ["doc_id", "text_key", "notice", "label", "size", "deciding"]
    diagonals = votes.groupBy(*copy, "diagonal").agg(
        F.min("here").alias("first"), F.max("here").alias("last"),
        F.collect_set("there").alias("there"))
    order = Window.partitionBy(*copy).orderBy("diagonal")
    near = F.col("diagonal") - F.lag("diagonal").over(order) <= LARGEST_SHIFT
    merged = (diagonals
              .withColumn("new", F.when(near, 0).otherwise(1))
              .withColumn("part", F.sum("new").over(order))
              .groupBy(*copy, "part").agg(
                  F.min("first").alias("start"),
                  (F.max("last") + GRAM - F.min("first")).alias("length"),
                  F.flatten(F.collect_list("there")).alias("there")))
    confirmed = F.size(F.array_distinct(F.flatten(F.transform(
        "there", lambda i: F.sequence(i, i + GRAM - 1)))))
    decided = F.forall("deciding", lambda part: F.exists("there", lambda i: (
        i <= part["first"]) & (i + GRAM > part["last"])))
    return merged.where(decided).select(
        "doc_id", "text_key", "label", F.col("start").cast("long"),
        F.col("length").cast("long"),
        (confirmed / F.greatest("size", "length")).alias("share"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES,
         notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Labels of every document (columns ``doc_id`` and ``text`` are read).

    Returns doc_id, n_words, ``found`` (label and start of each phrase) and
    ``notices`` (label, start, length and share of each copy of a notice).
    """
    # A row that repeats another has the same votes, so copies are judged once.
    copies = staged(find_notices(docs, notices), "license-notices") \
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
            "label", "start", "length", "share")).alias("notices"))
    base = find_phrases(docs, phrases)
    right = copies.select(F.col("doc_id").alias("id"),
                          F.col("text_key").alias("key"), "notices")
    return base.join(
        right, F.col("doc_id").eqNullSafe(F.col("id"))
        & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "n_words", "found", F.coalesce(
            "notices", F.array().cast(right.schema["notices"].dataType))
        .alias("notices"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """License labels of every document, with the places of the phrases."""
    found = scan(read_corpus(spark, base, "documents").select("doc_id", "text"))
    starts = F.transform("found", lambda x: x["start"])
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    phrases = F.transform("found", lambda x: x["label"])
    whole = F.transform(
        F.filter("notices", lambda x: x["share"] >= LEAST_SHARE),
        lambda x: x["label"])
    return found.select(
        "doc_id", "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.concat(phrases, whole)).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: F.least(
            x["share"], F.lit(1.0)))), F.lit(0.0)).alias("score"))

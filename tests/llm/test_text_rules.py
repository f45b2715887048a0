"""Quality rules, license scan, pseudonyms and URL rules on built rows.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import license_scan, pseudonyms, quality_rules, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def good(i: int) -> str:
    return " ".join(f"word{i}x{k}" for k in range(80))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, good(i), "en", "site", "own") for i in range(20)]
    return spark.createDataFrame(rows + [
        (20, " ".join(f"w{k}$$$$" for k in range(80)), "en", "site", "own"),
        (21, "same three words " * 40, "en", "site", "own"),
        (22, None, None, None, None), (23, "", "en", None, None),
        (0, good(0), "en", "site", "own")], DOCS)


def test_quality_keeps_good_rows_as_they_came(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, *range(20)]
    assert {r["n_words"] for r in kept.collect()} == {"own"}


def test_quality_counts(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d a b c\n x \n x \n\n#5", "en", "s", None)], DOCS)
    got = quality_rules.measure(docs).collect()[0]
    assert (got.n_words, got.word_chars, got.n_symbols) == (10, 11, 1)
    assert (got.n_lines, got.n_dup_lines, got.n_repeat_words) == (4, 1, 6)


def test_quality_of_a_source_that_is_mostly_junk(spark):
    junk = " ".join(f"w{k}$$$$" for k in range(80))
    rows = [(i, good(i), "en", f"site{i % 2}", None) for i in range(500)]
    rows += [(500 + i, good(i) if i < 20 else f"{i} {junk}", "en", "spam", None)
             for i in range(270)]
    # A language that only the junk source has.
    rows += [(800 + i, f"{i} {junk}", "xx", "spam", None) for i in range(210)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [*range(520)]


def test_one_more_document_hardly_moves_thresholds(spark):
    def limits(n: int) -> dict:
        rows = [(i, good(i), "en", "large", None) for i in range(400)]
        rows += [(i, f"{i} " + " ".join(f"longer{k}word{i}x" for k in range(80)), "en",
                  "small", None) for i in range(n)]
        measured = quality_rules.measure(spark.createDataFrame(rows, DOCS))
        found = quality_rules.thresholds(measured).where("own_source = 'small'")
        return found.first().usual.asDict()

    few, more = limits(199), limits(200)
    assert all(abs(few[s] - more[s]) < 0.02 for s in few)
    # The group's own longer words count all the same.
    assert limits(20)["word_length"] < few["word_length"]


def test_quality_of_an_empty_table(docs):
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([
        (1, "see: Licensed under the APACHE License, Version 2.0."),
        (2, "Licensed, as we said, under the Apache License Version 2.0"),
        (3, "the mit-license and the MIT License"), (4, None), (5, "summit license"),
        (1, "see: Licensed under the APACHE License, Version 2.0.")],
        "doc_id long, text string")
    got = sorted(license_scan.scan(docs).collect(), key=lambda r: r.doc_id)
    assert [len(r.found) for r in got] == [1, 1, 1, 2, 0, 0]
    assert [x.start for x in got[3].found] == [1, 5]
    whole = [{x.label for x in r.notices if x.share >= license_scan.LEAST_SHARE}
             for r in got]
    assert whole[0] == whole[1] == {"apache-2.0"} and not whole[4]


GNU_NOTICE = ("This library is free software; you can redistribute it and/or modify it "
              "under the terms of the GNU {} Public License as published by the Free "
              "Software Foundation; either version {} of the License, or (at your option) "
              "any later version. It comes without any warranty.")
LICENSED = {
    GNU_NOTICE.format("General", "2"): "gpl-2.0",
    GNU_NOTICE.format("General", "3"): "gpl-3.0",
    GNU_NOTICE.format("Lesser General", "2.1"): "lgpl-2.1",
    GNU_NOTICE.format("Lesser General", "3"): "lgpl-3.0",
    GNU_NOTICE.format("Affero General", "3"): "agpl-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Licensed under CC BY 4.0.": "cc-by-4.0",
    "Licensed under CC BY-SA 3.0.": "cc-by-sa-3.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
    "Text licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
    "International License": "cc-by-nc-sa-4.0",
    "Text licensed under a Creative Commons Attribution-ShareAlike 2.5 License": "cc-by-sa-2.5",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under the Apache License, Version 1.1.": None,
    "Released under the MIT License.": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.":
        "mpl-2.0",
}


def test_each_license_and_version_has_its_own_label(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSED)), "doc_id long, text string")
    got = {r.doc_id: {x.label for x in r.notices if x.share >= license_scan.LEAST_SHARE}
           for r in license_scan.scan(docs).collect()}
    for i, (text, label) in enumerate(LICENSED.items()):
        assert got[i] == ({label} if label else set()), text


def test_pseudonyms_keep_format_and_links(spark):
    docs = spark.createDataFrame([
        (1, "pay 4111 1111 1111 1111 on 2024-02-29, not 4111111111111112"),
        (2, "again 4111111111111111 or 2024-02-30"), (3, None), (4, "")],
        "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    one, two = got[1].text, got[2].text
    assert got[1].kinds == ["card", "date"] and got[2].kinds == ["card"]
    card = one[4:23]
    assert card != "4111 1111 1111 1111" and card.replace(" ", "") in two
    assert one.endswith("not 4111111111111112") and "2024-02-30" in two
    assert got[3].text is None and got[4].text == ""


def test_secrets_in_capitals_are_replaced_too(spark):
    secret = "0123456789abcdef" * 2 + "ab"  # made up for the test
    docs = spark.createDataFrame(
        [(1, f"token={secret};"), (2, f'TOKEN = "{secret.upper()}"'),
         (3, f"id {secret[:-2]}AB"), (4, "A" * 32)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = got[1].text[6:-1]
    assert new != secret and len(new) == len(secret) and new == new.lower()
    assert got[2].text == f'TOKEN = "{new.upper()}"'
    assert got[3].text == f"id {new}"
    assert [got[i].kinds for i in (1, 2, 3, 4)] == [["secret"]] * 3 + [[]]


def test_feistel_is_a_permutation(spark):
    values = spark.range(17 * 4297).select(pseudonyms.feistel(
        F.col("id"), F.lit(17), F.lit(4297), "key").alias("v"))
    got = sorted(r.v for r in values.collect())
    assert got == list(range(17 * 4297))


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"),
         ("a.com", "/x/y", "allow")], "host string, path string, verdict string")
    urls = spark.createDataFrame(
        [(1, "http://a.com/x/1"), (2, "https://c.A.com/x/y?q"), (3, "http://b.a.com/x/"),
         (4, "http://aa.com/x/"), (5, "ftp://d.org"), (6, None), (7, "a.com/x/"),
         (1, "http://a.com/x/1")], "id long, url string")
    got = sorted((r.id, r.rule, r.verdict) for r in
                 url_rules.apply_rules(urls, rules, "none").collect())
    assert got == [(1, "a.com/x/", "block"), (1, "a.com/x/", "block"),
                   (2, "a.com/x/y", "allow"), (3, "b.a.com/x/", "allow"),
                   (4, "com/", "allow"), (5, None, "none"), (6, None, "none"),
                   (7, None, "none")]
    assert url_rules.apply_rules(urls, rules.limit(0)).where("rule is null").count() == 8


def test_url_rules_equal_a_search_of_all_rules(spark):
    rnd = random.Random(5)
    hosts = [".".join(rnd.choices("abc", k=rnd.randint(1, 4))) for _ in range(60)]
    path = lambda: "/" + "".join(rnd.choices("xy/", k=rnd.randint(0, 4)))
    rules = {(rnd.choice(hosts), path()): rnd.choice(["allow", "block"])
             for _ in range(80)}
    # Host "a.b" holds a third of all URLs, and some rows are repeated.
    urls = [(i, rnd.choice(hosts) if i % 3 else "a.b", path()) for i in range(3000)]
    urls += urls[:50]

    def verdict(host: str, path: str) -> tuple:
        fit = [(len(h) + len(p), h + p, v) for (h, p), v in rules.items()
               if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fit)[0] if fit else None, {x[1:] for x in fit}

    judged = url_rules.apply_rules(
        spark.createDataFrame([(i, f"http://{h}{p}") for i, h, p in urls],
                              "id long, url string"),
        spark.createDataFrame([(*k, v) for k, v in rules.items()],
                              "host string, path string, verdict string"), "none").collect()
    assert len(judged) == len(urls)
    for r in judged:
        size, fit = verdict(r.host, r.path)
        if size is None:
            assert r.rule is None and r.verdict == "none"
        else:
            assert len(r.rule) == size and (r.rule, r.verdict) in fit

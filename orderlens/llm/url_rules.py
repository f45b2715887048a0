"""Allow and block rules for URLs, applied by a range join in sorted order.

A rule names a host and the start of a path. It fits the host and all its
subdomains where the path starts as the rule's does; of several rules that
fit, the longest decides. Read from right to left, the hosts under one domain
stand next to each other: ``com.example.`` begins all hosts of example.com. So
each rule is an interval of the sorted hosts, and intervals are nested or
apart. URLs and rules are dealt out by ranges of that order, a rule to every
range that it reaches into, and each range is swept once with a stack of the
rules that are open at that place. A host with very many URLs spans several
ranges, because the URL and its row's hash are part of the order.

A null URL, or one without ``://``, has an empty host and path. Repeated URLs
each get a result. With no rules, every URL gets the default verdict.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus

#: (host, start of the path, verdict)
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block")]

#: URLs drawn for each range, to find borders that give even ranges. The
#: borders balance the work; they don't change the result.
DRAWN = 20
RANGES_PER_PARTITION = 4
#: How many different numbers URLs are drawn by.
NUMBERS = 1 << 40
#: Sorts after every character that a host can hold.
LAST = "\U0010FFFF"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path, of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(
        url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(host, upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def host_key(host: Column) -> Column:
    """Labels from right to left, each with a dot: ``com.example.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."),
                    F.lit("."))


def _borders(urls: DataFrame, ranges: int) -> list[tuple[str, str, int]]:
    """About ``ranges - 1`` places that cut the sorted URLs evenly."""
    # Numbers spread evenly, so a limit on them draws about as many as are wanted.
    share = min(1.0, DRAWN * ranges / max(urls.count(), 1))
    number = F.pmod(F.xxhash64("tie", F.lit(1)), F.lit(NUMBERS))
    drawn = urls.where(number < int(share * NUMBERS)).select("key", "path", "tie")
    places = sorted(map(tuple, drawn.distinct().collect()))
    return sorted(set(places[DRAWN // 2::DRAWN]))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide sorted URLs, with a stack of the rules open at each host."""
    part, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        for x in batch.itertuples(index=False):
            if x.part != part:
                part, stack = x.part, []
            while stack and not x.key.startswith(stack[-1][0]):
                stack.pop()
            if x.is_rule:
                if not stack or stack[-1][0] != x.key:
                    stack.append((x.key, {}))
                stack[-1][1][x.path] = (x.rule, x.verdict)
                best = None
            else:
                best = _longest(stack, x.path)
            rules.append(best and best[0])
            verdicts.append(best and best[1])
        done = batch.assign(rule=rules, verdict=verdicts)
        done = done[~batch["is_rule"]]
        yield done[["id", "host", "path", "rule", "verdict"]]


def _longest(stack: list[tuple[str, dict]], path: str) -> tuple | None:
    best, size = None, -1
    for key, paths in stack:
        for start, rule in paths.items() if len(paths) <= len(path) else (
                (path[:n], paths[path[:n]]) for n in range(len(path) + 1)
                if path[:n] in paths):
            if len(key) + len(start) >= size and path.startswith(start):
                best, size = rule, len(key) + len(start)
    return best


def apply_rules(urls: DataFrame, rules: DataFrame,
                default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``urls`` has ``id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. Returns id, host, path, rule (null where none fits) and
    verdict. Two rules for the same host and path: the last verdict in the
    alphabet decides, so ``block`` wins over ``allow``.
    """
    spark = urls.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    urls = urls.select("id", host.alias("host"), path.alias("path")) \
        .withColumn("key", host_key(F.col("host"))) \
        .withColumn("tie", F.xxhash64("id"))
    borders = _borders(urls, RANGES_PER_PARTITION * partitions)

    @F.pandas_udf("int")
    def part_of(key: pd.Series, path: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, x) for x in zip(key, path, tie)],
                         dtype="int32")

    @F.pandas_udf("array<int>")
    def parts_of(key: pd.Series) -> pd.Series:
        low = [bisect_left(borders, (k, "", -2**63)) for k in key]
        high = [bisect_right(borders, (k + LAST, "", 0)) for k in key]
        return pd.Series([list(range(a, b + 1)) for a, b in zip(low, high)])

    left = urls.select(part_of("key", "path", "tie").alias("part"), "key",
                       F.lit(False).alias("is_rule"), "path", "id", "host",
                       F.lit(None).cast("string").alias("rule"),
                       F.lit(None).cast("string").alias("verdict"))
    right = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")) \
        .withColumn("key", host_key(F.col("host"))).select(
            F.explode(parts_of("key")).alias("part"), "key",
            F.lit(True).alias("is_rule"), "path",
            F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host",
            F.concat("host", "path").alias("rule"), "verdict")
    schema = urls.select("id", "host", "path").schema \
        .add("rule", "string").add("verdict", "string")
    swept = (left.unionByName(right).repartition(partitions, "part")
             .sortWithinPartitions("part", "key", F.desc("is_rule"))
             .mapInPandas(_sweep, schema))
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_corpus(spark, base, "pages")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"),
                 F.lit(v).alias("verdict")) for h, p, v in RULES])))
    return apply_rules(pages.select(F.col("page_id").alias("id"), "url"),
                       rules).withColumnRenamed("id", "page_id")

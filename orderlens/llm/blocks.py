"""Compare the rows of each group with one another, in blocks of bounded size.

A group may hold a large part of all rows, so no task takes a whole one. A group
of more than ``side`` rows is dealt into slices of about that size, and each pair
of slices is a block of its own. So each pair of rows meets in exactly one block,
and a large group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One row of a block: its slice and the values of the item.
Member = tuple


def compare_in_blocks(rows: DataFrame, group: list[str], item: list[str], side: int,
                      compare: Callable[[tuple, list[Member], list[Member]],
                                        Iterable[tuple]],
                      schema: str) -> DataFrame:
    """Rows of ``schema`` that ``compare`` yields for each block of ``rows``.

    ``rows`` has the columns ``group`` and ``item``, which tells the rows of a
    group apart; no column holds nulls. ``compare`` takes the group's key and two
    lists of items. They are one and the same list for pairs within a slice, else
    different slices. Blocks of one row are left out.
    """
    large = rows.groupBy(*group).count().where(F.col("count") > side).select(
        *group, F.ceil(F.col("count") / side).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    dealt = rows.select(*group, *item).join(large, group, "left").select(
        *group, F.pmod(F.xxhash64(*item), slices).cast("int").alias("own"), *item,
        F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
    key = [*group, "x", "y"]
    blocks = dealt.select(*group, F.least("own", "other").alias("x"),
                          F.greatest("own", "other").alias("y"), "own", *item)
    width = len(key)
    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members = chain.from_iterable(
            batch.itertuples(index=False, name=None) for batch in batches)
        found = []
        for block, held in groupby(members, key=lambda row: row[:width]):
            first, second = [], []
            for row in held:
                (first if row[width] == block[-2] else second).append(row[width + 1:])
            if block[-2] == block[-1]:
                second = first
            if first and second and (first is not second or len(first) > 1):
                found.extend(compare(block[:-2], first, second))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)

    return blocks.repartition(*key).sortWithinPartitions(*key) \
        .mapInPandas(run, schema)

"""Classes of linked nodes, found without listing all pairs of a large group.

Nodes are 64-bit digests of what is compared, so equal things are one node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import staged


def classes(links: DataFrame) -> DataFrame:
    """node and label for each node of ``links`` (a, b).

    Two nodes have the same label when links lead from one to the other. In
    each turn every node takes the smallest node beside it, and the nodes taken
    are linked on. Nodes are digests, so few remain after a few turns.
    """
    links = staged(links.select("a", "b").where("a <> b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        taken = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
                       .withColumnRenamed("a", "node"), "taken")
        left = taken.select(F.col("node").alias("a"), F.col("label").alias("x"))
        right = taken.select(F.col("node").alias("b"), F.col("label").alias("y"))
        links = staged(links.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"),
                               F.greatest("x", "y").alias("b")).distinct(), "links")
        if labels is None:
            labels = taken
        else:
            moved = taken.select(F.col("node").alias("label"),
                                 F.col("label").alias("next"))
            labels = staged(labels.join(moved, "label", "left").select(
                "node", F.coalesce("next", "label").alias("label")), "labels")
    return labels if labels is not None else links.select(
        F.col("a").alias("node"), F.col("b").alias("label"))


Linker = Callable[[DataFrame], DataFrame]


def settle(shared: DataFrame, check: Linker, compare: Linker) -> DataFrame:
    """Labels of the nodes that are linked, among those that share a band.

    ``shared`` is a stored table of band, node and centre, a node of the same
    band. First ``check`` takes pairs (a, b) of each node and its centres, which
    joins up most of a large group, and returns those that are linked. Where
    nodes of different classes still share a band, the band's largest class is
    its ``main`` one, and ``compare`` takes rows of main, node and inside (whether
    the node is in that class). It returns the links between the nodes outside
    and all nodes with the same main class. So every link that joins two classes
    is tried, and none within a class.
    """
    pairs = staged(shared.where("node <> centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), "pairs")
    links = staged(check(pairs), "verified")
    labels = classes(links)
    placed = shared.join(labels, "node", "left").select(
        "band", "node", F.coalesce("label", "node").alias("label"))
    largest = placed.groupBy("band", "label").count().groupBy("band").agg(
        F.count("*").alias("labels"), F.max(F.struct("count", "label")).alias("most")) \
        .where("labels > 1").select("band", F.col("most.label").alias("main"))
    apart = staged(placed.join(largest, "band").select(
        "main", "node", (F.col("label") == F.col("main")).alias("inside"))
        .distinct(), "unsettled")
    more = staged(compare(apart), "verified")
    return labels if more.isEmpty() else classes(links.union(more))

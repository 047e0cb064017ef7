"""Connected components of links between nodes that can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.store import TableStore


def connected_components(links: DataFrame, store: TableStore) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node with a link. Every round hangs the larger
    neighbours of a node, then its smaller ones, on the smallest of them
    (alternating stars), until nothing changes; the number of rounds grows with
    the logarithm of a component's length. Only counts reach the driver, and
    each round's links are written to ``store``, so lost executors cost a round
    at most.
    """
    def stars(edges: DataFrame) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        large = large.where("a <> b").distinct()
        # Now a > b for every link: hang all smaller neighbours on the smallest.
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return small.union(roots.select("a", F.col("root").alias("b"))).distinct()

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = store.materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links-0")
    before, turn = summary(edges), 0
    while before[0]:
        turn += 1
        edges = store.materialize(stars(edges), f"links-{turn}")
        now = summary(edges)
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

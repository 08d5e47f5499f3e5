"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each node of ``links`` (a, b) that isn't the smallest of its component: node, root (the smallest).

    Links are rewired to ever smaller nodes until every node is linked to its root alone (the alternating large-star
    and small-star steps of Kiveris et al., 2014). ``save`` writes a table to shared storage and returns it read back; a
    lost executor then costs one step at most. Null ends and links of a node with itself are ignored.
    """
    links = save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before, now = None, mark(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = save(small.where("a != b").distinct())
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate: every node points its larger
neighbours, then its smaller ones, at the smallest node it knows. Both are
an aggregation and a join over the links, so a node with very many links is
combined before it moves, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import pin


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Takes links with ``a > b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: for every node that is not the smallest of its component, that smallest node.

    Links of a node to itself and repeated links do no harm; nodes without
    links do not appear. Node ids are whole numbers.
    """
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now = pin(now)
    before, mark = None, _signature(now)
    while mark != before and mark[0]:
        now = pin(_small_star(_large_star(now)))
        before, mark = mark, _signature(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))

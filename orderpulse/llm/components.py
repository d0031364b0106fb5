"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for edges in columns ``a`` and ``b``.

    Returns ``node`` and ``root`` for every node that has an edge and is not
    its own root. Alternates two steps that hang the neighbours of a node below
    the smallest of them, first the larger neighbours and then the smaller
    ones, until all components are stars.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(_hang_smaller(_hang_larger(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("m"))
    joined = both.join(least, F.col("a") == F.col("at")).where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("at", "m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("m"))
    joined = links.join(least, F.col("a") == F.col("at")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.union(least.select("at", "m")).distinct()

"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Label every linked node: ``node``, ``component`` (smallest node reachable).

    ``links`` has the long columns ``a`` and ``b``, in any direction. Nodes
    that are the smallest of their component are left out, like nodes without
    links. Each step moves links towards the smallest neighbour (large-star,
    then small-star), so the number of steps grows with the logarithm of the
    longest path; every step is written to the shared folder.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now, before = stored(links.where("a <> b").select(high, low).distinct(), "links"), None
    while (mark := _mark(now)) != before:
        before = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(moved.union(least).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

"""Groups of linked items, found without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.shared import settled


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a``, ``b``).

    Each round hangs the neighbours of every id below the smallest of them,
    first the larger neighbours, then the smaller ones, until only stars are
    left. Paths halve, so the rounds grow with the logarithm of the longest
    chain. Smallest neighbours are combined before the shuffle, and an id with
    very many links takes part in joins that Spark can split.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
        # Larger neighbours of c hang below the least id around c.
        hung = links.join(least, links.b == least.c).select(F.col("a"), F.col("m").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        # Smaller neighbours of a, and a itself, hang below the least of them.
        joined = hung.join(low.withColumnRenamed("a", "c"), F.col("a") == F.col("c"))
        following = settled(joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("m").alias("b")).filter("a > b").distinct())
        if not _changed(links, following):
            return following.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
                following.select("b", "b").distinct())
        links = following


def _changed(before: DataFrame, after: DataFrame) -> bool:
    """Whether two sets of links differ, by count and by sum of hashes."""
    sign = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return before.agg(*sign).head() != after.agg(*sign).head()

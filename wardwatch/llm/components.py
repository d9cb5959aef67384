"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.sources.staging import drop_staged, staged


def _nearest(links: DataFrame, low: str, high: str) -> DataFrame:
    """Smallest neighbour of each node, itself included."""
    return links.groupBy(F.col(low).alias("node")).agg(F.least(F.min(high), F.first(low)).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns a and b).

    Each round moves the larger neighbours of every node, then the smaller ones,
    to the smallest (large and small star), so the rounds grow with the logarithm
    of the longest chain and no node's neighbours are gathered in one place.
    """
    now = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        both = now.union(now.select("b", "a"))
        large = both.join(_nearest(both, "a", "b"), F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = _nearest(large, "a", "b")
        joined = large.join(least, F.col("a") == F.col("node"))
        small = joined.select("b", "least").where("b <> least").union(least.where("node <> least"))
        before, last, now = state, now, staged(small.toDF("a", "b").distinct(), "links")
        drop_staged(last)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

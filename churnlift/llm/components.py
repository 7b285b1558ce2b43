"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach) for every node in links a, b.

    Alternates two steps until nothing changes: each node points its larger neighbours,
    then its smaller ones, at the smallest neighbour.  Every step is a grouped minimum and
    a join, and rounds grow with the logarithm of the longest path, not with the graph.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = staged(larger.filter("a <> b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = staged(smaller.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        before = now

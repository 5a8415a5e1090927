"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.llm.inputs import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex of ``edges`` (a, b), whole-number ids.

    ``component`` is the smallest id that the vertex can reach.  Each round
    links larger neighbours to a vertex's smallest neighbour, then smaller
    ones, until every vertex hangs on its component's smallest id.  The number
    of rounds grows with the logarithm of the graph's size.  Minima are taken
    before the shuffle, so a vertex with very many links stays cheap.
    """
    def distinct_links(df: DataFrame) -> DataFrame:
        return df.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = staged(distinct_links(edges), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staged(distinct_links(large), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
        links = staged(distinct_links(small), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())

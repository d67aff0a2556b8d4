"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.texts import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """``a, b`` links with each ``a``'s smallest neighbour (itself included) as ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``a, b`` links.

    Two steps repeat until nothing changes: every node ties its larger neighbours to its
    smallest one, then does the same with itself and its smaller neighbours. Stars around the
    smallest nodes remain after a number of rounds that grows with the logarithm of the
    longest path. Links are joined, never gathered by node.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct(), "links")
    mark = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        tied = _to_smallest(large)
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", F.col("least").alias("b")))
        now = saved(small.where("a <> b").distinct(), "links")
        last, mark = mark, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())

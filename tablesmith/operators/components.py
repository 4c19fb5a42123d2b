"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a``, ``b``); ``component`` is the smallest id that is reached.

    Each round hangs the neighbours of every node under the smallest of them, first the larger neighbours, then the smaller.
    Groups shrink to stars in a number of rounds that grows with the logarithm of their size.
    """
    shared_dir(links.sparkSession)

    def hung(pairs: DataFrame) -> DataFrame:
        """Each ``b`` of an ``a`` under the smallest id among them."""
        least = pairs.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
        return pairs.join(least, "a")

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hung(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = hung(larger)
        edges = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

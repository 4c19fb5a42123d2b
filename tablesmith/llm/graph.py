"""Connected components of a graph of long ids, by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm import tables


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each vertex of ``edges`` (``a``, ``b``), as (``id``, ``component``).

    Every vertex hangs its larger neighbours under its smallest one, then its smaller neighbours likewise,
    until the graph is a set of stars. The number of rounds grows with the logarithm of the size.
    Smallest neighbours are combined before the shuffle, and each round is written to the shared folder.
    """
    edges = tables.stored(_ordered(edges), "edges")
    while not _stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        edges = tables.stored(_ordered(small), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _stars(edges: DataFrame) -> bool:
    """Whether every vertex is either the smaller end of its edges or the larger end of a single one."""
    upper, lower = (edges.select(F.col(c).alias("id"), F.lit(up).alias("up"), F.lit(1 - up).alias("down")) for c, up in (("a", 1), ("b", 0)))
    ends = upper.union(lower)
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger end to the smaller."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

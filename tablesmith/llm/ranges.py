"""Range partitioning by sampled splitters, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def splitters(rows: DataFrame, key: str, size: str, ranges: int, draws_per_range: int = 100) -> list[int]:
    """At most ``ranges - 1`` ascending boundaries that cut ``rows`` into ranges of similar total ``size``.

    ``key`` is a long column without NULLs. Each row is drawn in proportion to its size
    (a large row several times), so about ``ranges * draws_per_range`` draws reach the
    quantile aggregation however large the table is. The draw depends on the row's own
    values alone, so a rerun picks the same boundaries. An empty table has none.
    """
    total = rows.agg(F.sum(size)).first()[0]
    if not total or ranges < 2:
        return []
    share = F.pmod(F.xxhash64(key, size), F.lit(1_000_003)) / F.lit(1_000_003.0)
    draws = F.floor(F.col(size) * F.lit(ranges * draws_per_range / float(total)) + share)
    drawn = rows.select(F.col(key).alias("key"), draws.alias("draws")).where("draws > 0")
    cuts = F.percentile("key", F.array(*[F.lit(i / ranges) for i in range(1, ranges)]), F.col("draws"))
    found = drawn.agg(cuts.alias("cuts")).first()["cuts"] or []
    return sorted({int(x) for x in found})


def range_of(key: Column, bounds: list[int]) -> Column:
    """The number of boundaries at or below ``key``, found by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at),
    )

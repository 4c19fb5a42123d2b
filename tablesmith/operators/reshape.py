"""Reshaping between wide and long forms, and grouping keys.

``columns_to_rows`` turns numbered columns (choice_1, choice_2 ...) into rows with a
slot number; ``rows_to_columns`` turns them back with a pivot over a fixed slot list, so
Spark does not scan the data first to discover the slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def columns_to_rows(df: DataFrame, key: str, columns: list[str], slot: str, value: str) -> DataFrame:
    """``(key, slot, value)`` for every non-NULL column; slots are 1-based positions in
    ``columns`` and are not renumbered after a gap."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias(slot), F.col(c).alias(value)) for i, c in enumerate(columns)
    ])).alias("_p")
    return df.select(key, pairs).select(key, f"_p.{slot}", f"_p.{value}").where(F.col(value).isNotNull())


def rows_to_columns(df: DataFrame, key: str, slot: str, value: str, columns: list[str]) -> DataFrame:
    """One row per key with ``columns[i]`` holding the value of slot ``i + 1`` (NULL if absent)."""
    slots = list(range(1, len(columns) + 1))
    wide = df.groupBy(key).pivot(slot, slots).agg(F.first(value))
    return wide.select(key, *[F.col(str(s)).alias(c) for s, c in zip(slots, columns)])

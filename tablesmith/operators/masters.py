"""Master rows gathered from many records, each column with its latest known value.

Each value carries the stamp of the record it came from. Taking the later of two stamped values gives the same result in
any order and however often, so deliveries may come late, twice or split up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamped(rows: DataFrame, key: list[str], columns: list[str], stamp: list[str]) -> DataFrame:
    """One row per key without NULL; each of ``columns`` is a struct of ``stamp`` and ``value``, NULL if no record has a value.

    Records with the same stamp that disagree give the greatest value.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*stamp, F.col(c).alias("value")))).alias(c) for c in columns]
    known = rows.dropna(subset=key)
    return known.groupBy(*key).agg(*latest) if columns else known.select(*key).dropDuplicates()


def merged(stored: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Two sets of :func:`stamped` rows as one."""
    columns = [c for c in stored.columns if c not in key]
    both = stored.unionByName(fresh)
    return both.groupBy(*key).agg(*[F.max(c).alias(c) for c in columns]) if columns else both.dropDuplicates()


def values(rows: DataFrame, key: list[str]) -> DataFrame:
    """:func:`stamped` rows without their stamps."""
    return rows.select(*key, *[F.col(f"{c}.value").alias(c) for c in rows.columns if c not in key])

"""Normalization: parallel lists to rows (1NF), extraction of dependent columns into
their own tables (2NF/3NF), and the rejoin that proves a decomposition lossless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.expressions import unicode_trim


def list_items(c: str, sep: str = ",") -> Column:
    """A delimited list as an array of trimmed items; NULL or blank lists have none."""
    raw = F.col(c)
    return (
        F.when(raw.isNull() | (unicode_trim(raw) == ""), F.array().cast("array<string>"))
        .otherwise(F.transform(F.split(raw, sep, -1), lambda x: unicode_trim(x)))
    )


def to_1nf(df: DataFrame, key: str, lists: dict[str, str], keep: list[str] | None = None,
           sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split parallel lists by position into one row per item.

    ``lists`` maps each list column to its item column. Items are matched by 1-based
    position up to the longest list of the row; shorter lists give NULL there. Returns
    ``(items, uneven)``: the item rows (``key, position, items..., keep...``) and the rows
    whose lists differ in length (``key`` and each list's item count).
    """
    keep = keep or []
    arrays = df.select(key, *keep, *[list_items(c, sep).alias(item) for c, item in lists.items()])
    sizes = [F.size(item) for item in lists.values()]
    uneven = arrays.where(F.greatest(*sizes) != F.least(*sizes)).select(
        key, *[F.size(item).alias(f"{item}_count") for item in lists.values()])
    zipped = arrays.select(key, *keep, F.posexplode(F.arrays_zip(*[F.col(i) for i in lists.values()])).alias("_pos", "_z"))
    items = zipped.select(key, (F.col("_pos") + 1).cast("int").alias("position"),
                          *[F.col(f"_z.{i}").alias(i) for i in lists.values()], *keep)
    return items, uneven


def extract(df: DataFrame, key: list[str], dependents: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row per non-NULL key with its dependent columns, and the keys that disagree.

    Returns ``(table, conflicts)``. When the rows of a key carry different dependent
    values, the table keeps the smallest combination; ``conflicts`` lists those keys with
    the number of distinct combinations. One aggregation: min and max of the dependents
    differ exactly when the key disagrees.
    """
    rows = df.dropna(subset=key)
    if not dependents:
        return rows.select(*key).dropDuplicates(), rows.limit(0).select(*key, F.lit(0).alias("variants"))
    packed = F.struct(*dependents)
    grouped = rows.groupBy(*key).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    table = grouped.select(*key, *[F.col(f"_lo.{c}").alias(c) for c in dependents])
    conflicts = (
        rows.join(grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*key), key, "left_semi")
        .groupBy(*key).agg(F.count_distinct(packed).alias("variants"))
    )
    return table, conflicts


def widen(fact: DataFrame, steps: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Copy dimension attributes onto fact rows by left joins along the given keys."""
    out = fact
    for dim, on in steps:
        out = out.join(dim, on, "left")
    return out

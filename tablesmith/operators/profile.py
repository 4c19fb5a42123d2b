"""Column profiles, statistics estimates and predicate selectivity.

A profile is one typed aggregation (counts, min, max) plus a value count for each column.
Values are combined map-side before the shuffle, so a value held by a third of the rows
costs one partial count per task, and a task holds the values of one column at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, parts: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, distinct_count, top_count, top_value)`` over non-NULL values, as text."""
    sizes = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(c) for c in columns]).first()

    def counts(c: str, distinct: int) -> DataFrame:
        values = df.select(F.col(c).alias("value")).where("value is not null")
        if distinct * 10 > sizes[0]:
            # too many values for a task that reads a large part of the table: each is counted where it is dealt to
            values = values.repartition("value")
        return values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "n")

    each = [counts(c, n) for c, n in zip(columns, sizes[1:])]
    counted = reduce(DataFrame.unionByName, each)
    return counted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.max(F.struct("n", "value")).alias("_top"),
    ).select("column_name", "distinct_count", F.col("_top.n").alias("top_count"), F.col("_top.value").alias("top_value"))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, distinct values, min, max (in the column's own order, shown as text)
    and the share of the most common value, per column."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).cast("string").alias(f"_min{i}"),
                 F.max(c).cast("string").alias(f"_max{i}")]
    typed = df.agg(*aggs)
    basic = _long(typed, [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                 F.col(f"_min{i}").alias("min_value"), F.col(f"_max{i}").alias("max_value"))
        for i, c in enumerate(columns)
    ])
    values = value_counts(df, columns)
    return basic.join(values, "column_name", "left").select(
        "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value",
        F.when(F.col("row_count") > 0, F.coalesce("top_count", F.lit(0)) / F.col("row_count"))
        .otherwise(F.lit(0.0)).alias("top_share"),
    )


def statistics_estimate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL counts, distinct counts and the most common value, per column.

    The most common value needs every value counted, which gives the distinct count as well.
    """
    columns = columns or df.columns
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(columns)])
    nulls = _long(one, [F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("null_count"))
                        for i, c in enumerate(columns)])
    return nulls.join(value_counts(df, columns), "column_name", "left").select(
        "column_name", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("approx_distinct"), "top_value")


def selectivity(flagged: DataFrame, predicates: list[str], reach: str | None = None) -> DataFrame:
    """``(predicate, kept, total, fraction, reached)`` from boolean columns named by
    ``predicates``; ``reach`` is a per-row count summed over the kept rows. One pass."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, p in enumerate(predicates):
        aggs.append(F.count_if(F.col(p)).alias(f"_k{i}"))
        if reach:
            aggs.append(F.coalesce(F.sum(F.when(F.col(p), F.col(reach))), F.lit(0)).alias(f"_r{i}"))
    one = flagged.agg(*aggs)
    return _long(one, [
        F.struct(F.lit(p).alias("predicate"), F.col(f"_k{i}").alias("kept"), F.col("_total").alias("total"),
                 F.try_divide(f"_k{i}", "_total").alias("fraction"),
                 (F.col(f"_r{i}") if reach else F.lit(None).cast("bigint")).alias("reached"))
        for i, p in enumerate(predicates)
    ])


def list_columns(df: DataFrame, table: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Per text column: non-NULL values, the share holding ``sep`` and the most items."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_if(F.col(c).contains(sep)).alias(f"_l{i}"),
                 F.max(F.size(F.split(F.col(c), sep, -1))).alias(f"_m{i}")]
    one = df.agg(*aggs)
    return _long(one, [
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"),
                 F.try_divide(f"_l{i}", f"_nn{i}").alias("list_share"),
                 F.when(F.col(f"_nn{i}") > 0, F.col(f"_m{i}")).cast("int").alias("max_items"))
        for i, c in enumerate(columns)
    ])

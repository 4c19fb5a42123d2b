"""How far the values of a column move from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.session import shared_dir


def yearly_shifts(values: DataFrame, series: list[str]) -> DataFrame:
    """``(series..., from_year, to_year, distance)`` for each year of a series and the next year that has values.

    ``values`` has the ``series`` columns, ``year`` and ``value`` (any ordered type). Rows without a year or a value are left out. The distance is
    the greatest difference between the two years' shares of values up to any point: 0 for equal distributions, 1 for ranges
    that do not overlap. Values are counted first and then summed up in ranges, so no task holds a whole column.
    """
    shared_dir(values.sparkSession)
    counts = values.dropna(subset=["year", "value"]).groupBy(*series, "year", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    years = counts.groupBy(*series, "year").agg(F.sum("n").alias("total"))
    ordered = Window.partitionBy(*series).orderBy("year")
    pairs = years.select(*series, F.col("year").alias("from_year"), F.col("total").alias("from_total"),
                         F.lead("year").over(ordered).alias("to_year"), F.lead("total").over(ordered).alias("to_total")).where("to_year is not null")
    pair = [*series, "from_year", "to_year"]
    sides = [counts.join(F.broadcast(pairs), series).where(F.col("year") == F.col(f"{side}_year")).select(
        *pair, "value", (F.col("n") / F.col(f"{side}_total") * sign).alias("share")) for side, sign in (("from", 1.0), ("to", -1.0))]
    steps = sides[0].unionByName(sides[1]).groupBy(*pair, "value").agg(F.sum("share").alias("share"))
    ranged = steps.repartitionByRange(*pair, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*pair).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*pair, "part").agg(F.sum("share").alias("share")).select(
        *pair, "part", F.coalesce(F.sum("share").over(before), F.lit(0.0)).alias("start"))
    inside = Window.partitionBy(*pair, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = ranged.withColumn("gap", F.sum("share").over(inside)).join(F.broadcast(starts), [*pair, "part"])
    # shares are sums of fractions, whose last digits are rounding
    return gaps.groupBy(*pair).agg(F.round(F.max(F.abs(F.col("start") + F.col("gap"))), 12).alias("distance"))

"""Columns whose meaning changed from one year to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.distributions import yearly_shifts
from tablesmith.session import job_dir
from tablesmith.sources import releases
from tablesmith.sources.tables import read_tables

#: A column whose values moved farther than this means something else than before.
CHANGED_ABOVE = 0.5


def measured_values(rows: DataFrame, table: str, columns: list[str], year) -> DataFrame:
    """``(table_name, column_name, year, value)`` of whole-number ``columns``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns])).alias("c")
    return rows.select(F.lit(table).alias("table_name"), year.alias("year"), cells).select("table_name", "c.column_name", "year", "c.value")


def column_meaning_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each yearly measured column of the course site and the shop with its next year."""
    enrollments, reviews, orders, lines = [t.dropDuplicates() for t in read_tables(
        spark, folder, "enrollments", "course_reviews", "shop_orders", "shop_order_lines")]
    dated = lines.join(orders.select("order_id", "order_date"), "order_id")
    values = reduce(DataFrame.unionByName, [
        measured_values(enrollments, "enrollments", ["score", "progress_pct"], F.col("shard_year")),
        measured_values(reviews, "course_reviews", ["rating"], F.year("created_at")),
        measured_values(orders, "shop_orders", ["total_amount"], F.year("order_date")),
        measured_values(dated, "shop_order_lines", ["quantity", "unit_price"], F.year("order_date")),
    ])
    found = yearly_shifts(values, ["table_name", "column_name"]).withColumn("changed", F.col("distance") > CHANGED_ABOVE)
    return releases.publish_together(job_dir(spark, "column_meaning_scan", folder), {"column_meanings": found})["column_meanings"]


# ------------------------------------------------------- reference SQL (DuckDB dialect)

COLUMN_MEANING_SCAN_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrollments), r AS (SELECT DISTINCT * FROM course_reviews),
o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM shop_order_lines),
v AS (SELECT * FROM (
  SELECT 'enrollments' AS t, 'score' AS c, shard_year AS y, CAST(score AS BIGINT) AS v FROM e
  UNION ALL SELECT 'enrollments', 'progress_pct', shard_year, progress_pct FROM e
  UNION ALL SELECT 'course_reviews', 'rating', year(created_at), rating FROM r
  UNION ALL SELECT 'shop_orders', 'total_amount', year(order_date), total_amount FROM o
  UNION ALL SELECT 'shop_order_lines', 'quantity', year(order_date), quantity FROM l JOIN o ON o.order_id = l.order_id
  UNION ALL SELECT 'shop_order_lines', 'unit_price', year(order_date), l.unit_price FROM l JOIN o ON o.order_id = l.order_id) WHERE v IS NOT NULL),
p AS (SELECT t, c, y AS a, LEAD(y) OVER (PARTITION BY t, c ORDER BY y) AS b FROM (SELECT DISTINCT t, c, y FROM v)),
d AS (SELECT p.t, p.c, a, b, v, SUM(CAST(y = a AS INT)) AS n, SUM(CAST(y = b AS INT)) AS m
      FROM p JOIN v ON v.t = p.t AND v.c = p.c AND (y = a OR y = b) WHERE b IS NOT NULL GROUP BY ALL),
f AS (SELECT t, c, a, b, abs(SUM(n) OVER w / SUM(n) OVER g - SUM(m) OVER w / SUM(m) OVER g) AS gap
      FROM d WINDOW w AS (PARTITION BY t, c, a, b ORDER BY v), g AS (PARTITION BY t, c, a, b))
SELECT t AS table_name, c AS column_name, CAST(a AS INT) AS from_year, CAST(b AS INT) AS to_year, MAX(gap) AS distance, MAX(gap) > 0.5 AS changed
FROM f GROUP BY t, c, a, b
"""

"""Monthly category summary: build, read, refresh after the line change feed, and the
change feed's merge into the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.summary import (
    GROUP,
    add_up,
    apply_changes,
    drift,
    latest_changes,
    lines_of_orders_after,
    orders_of_lines,
    shares,
    summary_report,
)
from tablesmith.plans.shop import monthly_category_sales, order_partials
from tablesmith.session import job_dir
from tablesmith.sources import store
from tablesmith.sources.tables import read_table


def _unsorted_sales(lines, orders, products, categories) -> DataFrame:
    return monthly_category_sales(lines, orders, products, categories, sort=False)


def build_summary(spark: SparkSession, folder: str, table: str) -> str:
    """Write the monthly category sales as a new version of ``table``; return its path."""
    inputs = [read_table(spark, folder, n) for n in
              ("shop_order_lines", "shop_orders", "shop_products", "shop_categories")]
    return store.publish(_unsorted_sales(*inputs), table)


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The report from the stored summary alone, by month then sales descending."""
    return store.read_current(spark, table).orderBy("year_month", F.desc("total_sales"), "category_name")


def monthly_summary_build_job(spark: SparkSession, folder: str) -> DataFrame:
    path = build_summary(spark, folder, f"{job_dir(spark, 'monthly_summary_build', folder)}/summary")
    return spark.read.parquet(path)


def monthly_summary_read_job(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{job_dir(spark, 'monthly_summary_read', folder)}/summary"
    build_summary(spark, folder, table)
    return read_summary(spark, table)


def line_changes_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines with the change feed merged in, as a new table version."""
    lines = read_table(spark, folder, "shop_order_lines")
    winners = latest_changes(read_table(spark, folder, "line_changes"))
    path = store.publish(apply_changes(lines, winners), f"{job_dir(spark, 'line_changes_apply', folder)}/lines")
    return spark.read.parquet(path)


def refreshed_totals(
    totals: DataFrame, lines: DataFrame, before: DataFrame, after: DataFrame, ids: DataFrame, parents: tuple[DataFrame, DataFrame, DataFrame]
) -> DataFrame:
    """``totals`` brought from the lines after the winning changes ``before`` to those after ``after``.

    ``lines`` are the lines without any change, ``ids`` the lines whose winning change may differ, and ``parents``
    the orders, products and categories. Only orders that hold or held such a line are read.
    """
    touched = orders_of_lines(ids, lines, before, after)
    orders, products, categories = parents
    own = orders.join(touched, "order_id", "left_semi")

    def share(winners: DataFrame, sign: int) -> DataFrame:
        return shares(order_partials(lines_of_orders_after(touched, lines, winners), own, products, categories), sign)

    return add_up(totals, share(before, -1), share(after, 1))


def monthly_summary_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary as it was before the change feed, then add the difference that the feed makes."""
    out = job_dir(spark, "monthly_summary_refresh", folder)
    lines, changes, *parents = [read_table(spark, folder, n) for n in (
        "shop_order_lines", "line_changes", "shop_orders", "shop_products", "shop_categories")]
    totals = spark.read.parquet(store.publish(shares(order_partials(lines, *parents)), f"{out}/totals"))
    winners = spark.read.parquet(store.publish(latest_changes(changes), f"{out}/winning_changes"))
    renewed = refreshed_totals(totals, lines, winners.limit(0), winners, winners.select("line_id"), tuple(parents))
    return summary_report(spark.read.parquet(store.publish(renewed, f"{out}/totals")))


def monthly_summary_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary groups made stale by the line change feed.

    The summary is stored from the lines before the changes; each group is compared
    with a recomputation over the lines after the changes. A group whose sales or order
    count differ, or that exists on one side only, is reported with both values.
    """
    out = job_dir(spark, "monthly_summary_drift", folder)
    lines, changes, orders, products, categories = [read_table(spark, folder, n) for n in (
        "shop_order_lines", "line_changes", "shop_orders", "shop_products", "shop_categories")]
    stored = spark.read.parquet(build_summary(spark, folder, f"{out}/summary"))
    winners = spark.read.parquet(store.publish(latest_changes(changes), f"{out}/winning_changes"))
    current = _unsorted_sales(apply_changes(lines, winners), orders, products, categories)
    return drift(stored, current, GROUP, ["total_sales", "order_count"])


# ------------------------------------------------------- reference SQL (DuckDB dialect)

LINES_AFTER_SQL = """
WITH ch AS (SELECT * FROM line_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY
  batch_id NULLS FIRST, changed_at NULLS FIRST, op NULLS FIRST, line_id NULLS FIRST, order_id NULLS FIRST,
  line_no NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) = 1),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM ch) WHERE rn = 1),
merged AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_lines) WHERE line_id NOT IN (SELECT line_id FROM w)
  UNION ALL SELECT line_id, order_id, line_no, product_id, quantity, unit_price FROM w WHERE op <> 'delete')
"""

LINE_CHANGES_APPLY_SQL = LINES_AFTER_SQL + "SELECT * FROM merged"

MONTHLY_SUMMARY_REFRESH_SQL = LINES_AFTER_SQL + """
, o AS (SELECT DISTINCT * FROM shop_orders)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count
FROM merged l JOIN o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

MONTHLY_SUMMARY_BUILD_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count
FROM l JOIN o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

MONTHLY_SUMMARY_READ_SQL = MONTHLY_SUMMARY_BUILD_SQL + "ORDER BY year_month, total_sales DESC"

MONTHLY_SUMMARY_DRIFT_SQL = LINES_AFTER_SQL + """
, o AS (SELECT DISTINCT * FROM shop_orders),
l0 AS (SELECT DISTINCT * FROM shop_order_lines),
before AS (
  SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
         CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales, COUNT(DISTINCT l.order_id) AS order_count
  FROM l0 l JOIN o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id
  JOIN shop_categories c ON p.category_id = c.category_id GROUP BY 1, 2),
after AS (
  SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
         CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales, COUNT(DISTINCT l.order_id) AS order_count
  FROM merged l JOIN o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id
  JOIN shop_categories c ON p.category_id = c.category_id GROUP BY 1, 2)
SELECT COALESCE(b.year_month, a.year_month) AS year_month, COALESCE(b.category_name, a.category_name) AS category_name,
       b.total_sales AS stored_total_sales, a.total_sales AS current_total_sales,
       b.order_count AS stored_order_count, a.order_count AS current_order_count
FROM before b FULL OUTER JOIN after a ON a.year_month = b.year_month AND a.category_name = b.category_name
WHERE b.total_sales IS DISTINCT FROM a.total_sales OR b.order_count IS DISTINCT FROM a.order_count
   OR b.year_month IS NULL OR a.year_month IS NULL
"""

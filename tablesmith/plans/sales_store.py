"""Order lines stored with their order's date and member, by order month.

Raw lines carry no date, so a report on one quarter has to read all of them. Here each month has a
folder of its own, and inside a month the files are cut by member: a period reads only its months, and
one member's lines lie in few of a month's files. The change feed rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import in_range, year_month
from tablesmith.operators.summary import LINE_COLUMNS, latest_changes
from tablesmith.plans.shop import category_totals, in_categories, unique_orders
from tablesmith.plans.summaries import LINES_AFTER_SQL
from tablesmith.session import job_dir
from tablesmith.sources import releases, store
from tablesmith.sources.tables import distinct_rows, read_table, read_tables

TABLE = "sales_lines"
MONTH = "year_month"


def placed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``lines`` (distinct) with ``member_id``, ``order_date`` and ``year_month`` of their order; NULL if it does not exist."""
    own = unique_orders(orders, ["member_id", "order_date"])
    return lines.join(own, "order_id", "left").select(*LINE_COLUMNS, "member_id", "order_date", year_month("order_date").alias(MONTH))


def laid_out(rows: DataFrame, root: str, months: int, files_per_month: int = 4, rows_per_file: int = 4_000_000) -> DataFrame:
    """``rows`` cut into ranges of month, member and line, each written by one task.

    The line is part of the range, so a member with a third of a month's lines is spread over several files. The rows are
    stored under ``root`` first, because they are counted, measured for the ranges and then read.
    """
    rows = rows.sparkSession.read.parquet(store.publish(rows, f"{root}/unordered"))
    count = months * files_per_month + rows.count() // rows_per_file
    order = [MONTH, "member_id", "line_id"]
    return rows.repartitionByRange(max(count, 1), *order).sortWithinPartitions(*order)


def months_of(rows: DataFrame) -> list[str | None]:
    """The months of ``rows``: as many values as there are folders."""
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


def build(lines: DataFrame, orders: DataFrame, root: str) -> None:
    """Store ``lines`` (copies count once) under ``root``."""
    # copies have the same order, so one shuffle serves them and the join
    rows = placed(distinct_rows(lines.select(*LINE_COLUMNS), "order_id"), orders)
    months = orders.select(year_month("order_date")).distinct().count() + 1
    releases.make_current(lines.sparkSession, root, {TABLE: releases.written(laid_out(rows, root, months), root, TABLE, MONTH)})


def apply_feed(changes: DataFrame, orders: DataFrame, root: str) -> list[str | None]:
    """Bring the store up to date with ``changes``; returns the months that were rewritten.

    These are the months in which a changed line stood or stands now. The same changes again give the same rows.
    """
    spark = changes.sparkSession
    stored = releases.read(spark, root, TABLE)
    winners = latest_changes(changes)
    ids = winners.select("line_id")
    renewed = placed(winners.where("op <> 'delete'").select(*LINE_COLUMNS), orders)
    months = months_of(stored.join(ids, "line_id", "left_semi").select(MONTH).unionByName(renewed.select(MONTH)))
    if not months:
        return []
    known = [m for m in months if m is not None]
    touched = F.col(MONTH).isin(known) | (F.col(MONTH).isNull() if None in months else F.lit(False))
    rows = stored.where(touched).join(ids, "line_id", "left_anti").unionByName(renewed)
    releases.make_current(spark, root, {TABLE: releases.replace_partitions(laid_out(rows, root, len(months)), root, TABLE, MONTH, months)})
    return months


def lines_between(stored: DataFrame, start: str, end: str) -> DataFrame:
    """Stored lines of orders dated in [start, end]; only the folders of these months are read."""
    return stored.where(F.col(MONTH).between(start[:7], end[:7]) & in_range("order_date", start, end))


def period_sales(stored: DataFrame, products: DataFrame, categories: DataFrame, start: str, end: str) -> DataFrame:
    """Sales and distinct order count per category name for orders dated in [start, end], from the store alone."""
    return category_totals(in_categories(lines_between(stored, start, end), products, categories))


def sales_lines_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines as they were before the change feed, bring them up to date and return the stored table."""
    root = job_dir(spark, "sales_lines_store", folder)
    lines, orders = read_tables(spark, folder, "shop_order_lines", "shop_orders")
    build(lines, orders, root)
    apply_feed(read_table(spark, folder, "line_changes"), orders, root)
    return releases.read(spark, root, TABLE)


# ------------------------------------------------------- reference SQL (DuckDB dialect)

SALES_LINES_STORE_SQL = LINES_AFTER_SQL + """
SELECT m.*, o.member_id, o.order_date, strftime(o.order_date, '%Y-%m') AS year_month
FROM merged m LEFT JOIN (SELECT DISTINCT order_id, member_id, order_date FROM shop_orders) o ON o.order_id = m.order_id
"""

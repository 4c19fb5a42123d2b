"""The six bookshop tables kept current as order sheets arrive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import year_month
from tablesmith.operators.masters import merged, stamped, values
from tablesmith.plans.bookshop import SHEET_TABLES, TABLES_3NF, items_sql, sheet_items
from tablesmith.session import job_dir
from tablesmith.sources import releases
from tablesmith.sources.tables import read_table

STAMP = ["order_date", "order_no", "position"]
#: The first sheets are those of orders before this day.
FIRST_DELIVERY_BEFORE = dt.date(2025, 12, 1)
# master table -> (its name column, the column that refers to another master)
MASTERS = {"customers": ("customer_name", "pref_code"), "prefectures": ("pref_name", None),
           "books": ("book_title", "publisher_code"), "publishers": ("publisher_name", None)}


def delivered_tables(sheet: DataFrame) -> dict[str, DataFrame]:
    """The six tables of one delivery, every value with the order and position it came from.

    Orders also have ``year_month``, by which they are stored.
    """
    sheet = sheet.dropDuplicates()
    sources = {True: sheet.withColumn("position", F.lit(0)), False: sheet_items(sheet)[0]}
    tables = {name: stamped(sources[name in SHEET_TABLES], key, own, STAMP) for name, (key, own) in TABLES_3NF.items()}
    tables["orders"] = by_month(tables["orders"])
    return tables


def by_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("year_month", year_month("order_date.value"))


def merge_delivery(sheet: DataFrame, root: str) -> None:
    """Merge the order sheets of ``sheet`` into the tables under ``root``; the first delivery creates them.

    The masters are small and written anew. Of the orders only the months are rewritten in which a delivered order stood or
    stands, and new lines are added beside the old. All tables become current together.
    """
    spark, fresh = sheet.sparkSession, delivered_tables(sheet)
    if not releases.exists(spark, root, "orders"):
        entries = {name: releases.written(rows, root, name, "year_month" if name == "orders" else None) for name, rows in fresh.items()}
        releases.make_current(spark, root, entries)
        return
    stored = {name: releases.read(spark, root, name) for name in fresh}
    entries = {name: releases.written(merged(stored[name], fresh[name], TABLES_3NF[name][0]), root, name) for name in MASTERS}
    entries["lines"] = releases.append(fresh["lines"].join(stored["lines"], ["order_no", "book_id"], "left_anti"), root, "lines")
    moved = stored["orders"].join(fresh["orders"].select("order_no"), "order_no", "left_semi").select("year_month")
    months = [r[0] for r in moved.unionByName(fresh["orders"].select("year_month")).distinct().collect()]
    touched = stored["orders"].where(F.coalesce(F.col("year_month").isin([m for m in months if m]), F.lit(None in months)))
    orders = by_month(merged(touched.drop("year_month"), fresh["orders"].drop("year_month"), ["order_no"]))
    entries["orders"] = releases.replace_partitions(orders, root, "orders", "year_month", months)
    releases.make_current(spark, root, entries)


def master_rows(spark: SparkSession, root: str) -> DataFrame:
    """The four master tables in one: ``table_name``, ``row_key``, ``name``, ``parent_code``."""
    parts = []
    for table, (name, parent) in MASTERS.items():
        key = TABLES_3NF[table][0]
        rows = values(releases.read(spark, root, table), key)
        code = F.col(parent) if parent else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col(key[0]).alias("row_key"), F.col(name).alias("name"), code.alias("parent_code")))
    return reduce(DataFrame.unionByName, parts)


def book_masters_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sheets of earlier orders, merge those of later ones into them, and return the masters."""
    root, sheet = job_dir(spark, "book_masters_merge", folder), read_table(spark, folder, "book_orders_raw")
    early = F.coalesce(F.col("order_date") < F.lit(FIRST_DELIVERY_BEFORE), F.lit(False))
    merge_delivery(sheet.where(early), root)
    merge_delivery(sheet.where(~early), root)
    return master_rows(spark, root)


# ------------------------------------------------------- reference SQL (DuckDB dialect)

def _latest(column: str) -> str:
    return f"last({column} ORDER BY order_date, order_no, position, {column}) FILTER (WHERE {column} IS NOT NULL)"


BOOK_MASTERS_MERGE_SQL = items_sql() + f"""
, sheet AS (SELECT DISTINCT *, 0 AS position FROM book_orders_raw)
SELECT 'customers' AS table_name, customer_no AS row_key, {_latest('customer_name')} AS name, {_latest('pref_code')} AS parent_code
FROM sheet WHERE customer_no IS NOT NULL GROUP BY customer_no
UNION ALL SELECT 'prefectures', pref_code, {_latest('pref_name')}, NULL FROM sheet WHERE pref_code IS NOT NULL GROUP BY pref_code
UNION ALL SELECT 'books', book_id, {_latest('book_title')}, {_latest('publisher_code')} FROM items WHERE book_id IS NOT NULL GROUP BY book_id
UNION ALL SELECT 'publishers', publisher_code, {_latest('publisher_name')}, NULL FROM items WHERE publisher_code IS NOT NULL GROUP BY publisher_code
"""

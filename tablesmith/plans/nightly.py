"""The nightly run of the shop: checked tables, the line change feed and the monthly summary, current all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.summary import apply_changes, first_delivery, latest_changes
from tablesmith.plans.shop import monthly_category_sales
from tablesmith.plans.validation import ACCEPTED_SQL, checked_rows, load_shop, write_checked
from tablesmith.session import job_dir
from tablesmith.sources import releases
from tablesmith.sources.tables import read_table

CHANGE_REQUIRED = ["order_id", "product_id", "quantity", "unit_price"]


def nightly_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the raw tables, apply the change feed to the accepted lines and return the stored summary.

    A change that gives a line a NULL where a value is required, or an order or product that was not accepted, goes to
    the quarantine; the line stays as the other changes leave it. Readers see the tables of the last run until the end of this one.
    """
    entries, quarantine = load_shop(spark, folder, root)

    def stored(name: str) -> DataFrame:
        return releases.read_entry(spark, root, name, entries[name])

    changes = first_delivery(read_table(spark, folder, "line_changes"))
    parents = [("order_id", stored("shop_orders").select("order_id")), ("product_id", stored("shop_products").select("product_id"))]
    checked = checked_rows(changes.where("op <> 'delete'"), "line_changes", parents, required=CHANGE_REQUIRED)
    entries["line_changes"], refused = write_checked(checked, root, "line_changes")
    good = stored("line_changes").unionByName(changes.where("op = 'delete'"))
    merged = apply_changes(stored("shop_order_lines"), latest_changes(good), distinct=True)
    entries["shop_order_lines"] = releases.written(merged, root, "shop_order_lines")
    summary = monthly_category_sales(*[stored(n) for n in ("shop_order_lines", "shop_orders", "shop_products", "shop_categories")], sort=False)
    entries["monthly_summary"] = releases.written(summary, root, "monthly_summary")
    entries["quarantine"] = releases.written(quarantine.unionByName(refused), root, "quarantine")
    releases.make_current(spark, root, entries)
    return releases.read(spark, root, "monthly_summary")


def shop_nightly_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_load(spark, folder, job_dir(spark, "shop_nightly_load", folder))


# ------------------------------------------------------- reference SQL (DuckDB dialect)

SHOP_NIGHTLY_LOAD_SQL = ACCEPTED_SQL + """
, ch AS (SELECT * FROM line_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY
  batch_id NULLS FIRST, changed_at NULLS FIRST, op NULLS FIRST, line_id NULLS FIRST, order_id NULLS FIRST,
  line_no NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) = 1),
good AS (SELECT * FROM ch WHERE op = 'delete' OR (quantity IS NOT NULL AND unit_price IS NOT NULL
  AND order_id IN (SELECT order_id FROM ok_ords) AND product_id IN (SELECT product_id FROM ok_prods))),
w AS (SELECT * FROM good QUALIFY ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
  SELECT order_id, product_id, quantity, unit_price FROM lines
  WHERE line_id NOT IN (SELECT row_key FROM q_lines) AND line_id NOT IN (SELECT line_id FROM w)
  UNION ALL SELECT order_id, product_id, quantity, unit_price FROM w WHERE op <> 'delete')
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
       CAST(SUM(m.quantity * m.unit_price) AS DECIMAL(31,0)) AS total_sales, COUNT(DISTINCT m.order_id) AS order_count
FROM merged m JOIN ok_ords o ON o.order_id = m.order_id JOIN ok_prods p ON p.product_id = m.product_id
JOIN ok_cats c ON c.category_id = p.category_id GROUP BY 1, 2
"""

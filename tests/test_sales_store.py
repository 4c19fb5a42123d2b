"""The store of lines by month: its reports, what they read, and which months a change rewrites."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tablesmith.plans import sales_store, shop
from tablesmith.plans.summaries import line_changes_apply_job
from tablesmith.sources.tables import read_tables


def test_reports_equal_those_from_lines_and_read_few_files(spark, small):
    store = sales_store.sales_lines_store_job(spark, small)
    orders, products, categories = read_tables(spark, small, "shop_orders", "shop_products", "shop_categories")
    lines = line_changes_apply_job(spark, small)
    period = ("2024-04-01", "2024-06-15")
    report = sales_store.period_sales(store, products, categories, *period)
    expected = shop.period_category_sales(lines, orders, products, categories, *period)
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in expected.collect()]
    plan = report._jdf.queryExecution().executedPlan().toString()
    partition_filter = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)[1]
    assert "2024-04" in partition_filter and "2024-06" in partition_filter
    # inside a month, most files lie wholly above or below any one member
    spans = store.where("year_month = '2024-05'").groupBy("_metadata.file_path").agg(F.min("member_id"), F.max("member_id")).collect()
    middle = sorted(r[1] for r in spans)[len(spans) // 2]
    assert len(spans) >= 4 and sum(r[1] <= middle <= r[2] for r in spans) <= len(spans) / 2


def test_rows_are_joined_once_for_their_layout(spark, small, scratch_dir):
    """The layout counts, measures and writes the rows; each would join lines and orders again."""
    rows = sales_store.placed(*read_tables(spark, small, "shop_order_lines", "shop_orders"))
    laid = sales_store.laid_out(rows, scratch_dir, 3)
    assert "Join" in rows._jdf.queryExecution().executedPlan().toString() and "Join" not in laid._jdf.queryExecution().executedPlan().toString()

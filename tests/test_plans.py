"""What row comparisons cannot see: pruned columns, pushed filters, shuffle-free
bucket joins, partition pruning and file skipping."""

from pyspark.sql import functions as F

from tablesmith.operators.profile import value_counts
from tablesmith.plans import categories, layouts, shop
from tablesmith.sources.tables import read_table


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_report_reads_only_needed_columns(spark, small):
    plan = _plan(shop.monthly_category_sales_job(spark, small))
    assert "ReadSchema: struct<line_id:bigint,order_id:bigint,product_id:bigint,quantity:int,unit_price" in plan
    assert "line_no" not in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan


def test_search_filters_reach_the_scan(spark, small):
    plan = _plan(shop.product_search_job(spark, small))
    assert "EqualTo(category_id,3)" in plan and "EqualTo(is_published,true)" in plan
    plan = _plan(shop.orders_or_filter_job(spark, small))
    assert "PushedFilters: [Or(" in plan


def test_bucketed_join_has_no_exchange(spark, small):
    df = layouts.layout_bucket_job(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "Exchange" not in final


def test_month_filter_reads_one_folder(spark, small):
    df = layouts.layout_partition_job(spark, small).where(F.col("year_month") == "2024-03")
    assert "PartitionFilters: [isnotnull(year_month" in _plan(df)
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("year_month=2024-03" in f for f in files)


def test_member_lookup_skips_files(spark, small):
    df = layouts.layout_cluster_job(spark, small)
    total = len(df.inputFiles())
    member = df.select("member_id").first()[0]
    touched = df.where(F.col("member_id") == member).select(F.input_file_name()).distinct().count()
    assert total > 1 and touched <= 2
    assert sorted(tuple(r) for r in df.collect()) == sorted(
        tuple(r) for r in spark.read.parquet(f"{small}/shop_orders.parquet").collect())


def _below_exchange(plan: str, column: str) -> str:
    """What feeds the exchange by ``column``, to the end of the plan; the plan is printed from the result down to the scans."""
    return plan[plan.index(f"Exchange hashpartitioning({column}#"):]


def test_values_that_mostly_differ_are_dealt_before_they_are_counted(spark, small):
    lines = read_table(spark, small, "shop_order_lines")
    assert "REPARTITION_BY_COL" in _plan(value_counts(lines, ["line_id"]))
    assert "REPARTITION_BY_COL" not in _plan(value_counts(lines, ["quantity"]))


def test_orders_are_not_shuffled_for_each_ancestor(spark, small):
    plan = _plan(categories.category_rollup_sales_job(spark, small))
    assert "hashpartitioning(order_id#" in plan and "hashpartitioning(ancestor#" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(ancestor#" in line and "order_id#" in line]

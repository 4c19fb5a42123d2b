"""Layout jobs for the orders and lines tables: clustering by member, a composite
(member, date) order, buckets on order id and folders per month."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import year_month
from tablesmith.operators.layout import TARGET_FILE_BYTES, bucket, cluster, input_bytes, partition
from tablesmith.session import job_dir
from tablesmith.sources.tables import SPECS, read_table

ORDER_COLUMNS = SPECS["shop_orders"].column_names


def layout_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_orders")
    path = cluster(orders, ["member_id"], f"{job_dir(spark, 'layout_cluster', folder)}/shop_orders", bloom="member_id")
    return spark.read.schema(orders.schema).parquet(path)


def layout_composite_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_orders")
    path = cluster(orders, ["member_id", "order_date"], f"{job_dir(spark, 'layout_composite', folder)}/shop_orders")
    return spark.read.schema(orders.schema).parquet(path)


def layout_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_orders").withColumn("year_month", year_month("order_date"))
    path = partition(orders, "year_month", f"{job_dir(spark, 'layout_partition', folder)}/shop_orders")
    return spark.read.schema(orders.schema).parquet(path).select(*ORDER_COLUMNS, "year_month")


def bucketed_order_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Orders and lines (exact copies once) saved bucketed alike on ``order_id``.

    The bucket count follows the larger table's size, so buckets stay near the target
    file size as the data grows.
    """
    out = job_dir(spark, "layout_bucket", folder)
    tag = out.rsplit("/", 2)[-2]
    lines = read_table(spark, folder, "shop_order_lines").dropDuplicates()
    orders = read_table(spark, folder, "shop_orders").dropDuplicates()
    size = input_bytes(spark, lines.inputFiles())
    n = max(math.ceil(size / TARGET_FILE_BYTES), spark.sparkContext.defaultParallelism)
    o = bucket(orders, "order_id", n, f"orders_by_order_{tag}", f"{out}/orders")
    ln = bucket(lines, "order_id", n, f"lines_by_order_{tag}", f"{out}/lines")
    return o, ln


def layout_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join lines to orders from the bucketed tables.

    The merge-join hint keeps the bucket-by-bucket sort-merge join at every size; a
    broadcast would re-send the orders table to every task instead.
    """
    orders, lines = bucketed_order_tables(spark, folder)
    o = orders.select("order_id", "member_id", "order_date").hint("merge")
    return lines.select("line_id", "order_id").join(o, "order_id").select("line_id", "order_id", "member_id", "order_date")


# ------------------------------------------------------- reference SQL (DuckDB dialect)

LAYOUT_CLUSTER_SQL = "SELECT * FROM shop_orders"
LAYOUT_COMPOSITE_SQL = "SELECT * FROM shop_orders"
LAYOUT_PARTITION_SQL = "SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM shop_orders"
LAYOUT_BUCKET_SQL = """
SELECT l.line_id, l.order_id, o.member_id, o.order_date
FROM (SELECT DISTINCT * FROM shop_order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = l.order_id
"""

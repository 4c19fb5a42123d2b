"""Tables that jobs write are read back whole."""

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.profile import list_columns, selectivity, statistics_estimate
from tablesmith.plans import categories, streams
from tablesmith.session import job_dir
from tablesmith.sources import store
from tablesmith.sources.tables import read_table


@pytest.mark.parametrize("name", ["tree_delete_reparent", "tree_delete_subtree", "tree_move_subtree"])
def test_category_edits_keep_all_columns(spark, small, name):
    getattr(categories, f"{name}_job")(spark, small)
    written = store.read_current(spark, f"{job_dir(spark, name, small)}/categories")
    before = read_table(spark, small, "shop_categories")
    assert set(written.columns) == set(before.columns)
    untouched = [c for c in before.columns if c != "parent_id"]
    assert written.count() > 0 and written.select(untouched).subtract(before.select(untouched)).isEmpty()


def test_orders_are_streamed_from_a_folder_of_files(spark, small, tmp_path):
    orders = read_table(spark, small, "shop_orders")
    orders.repartition(3).write.parquet(f"{tmp_path}/shop_orders.parquet")
    assert streams.orders_stream_ingest_job(spark, str(tmp_path)).count() == orders.select("order_id").distinct().count()


def test_statistics_of_empty_tables_and_columns_without_values(spark):
    rows = spark.createDataFrame([(None,)], "a string")
    assert list_columns(rows, "t", ["a"]).first().list_share is None
    assert statistics_estimate(rows).first().approx_distinct == 0
    assert selectivity(rows.where("false").withColumn("p", F.lit(True)), ["p"]).first().fraction is None

"""Order ingest as a stream, on small order files built here and delivered in parts."""

import datetime as dt
from decimal import Decimal

from oracle import assert_matches
from tablesmith.plans.streams import COURSE_SUMMARY_STREAM_SQL, stream_course_summaries
from tablesmith.sources import store
from tablesmith.sources.tables import SPECS, read_tables
from tablesmith.streaming.orders_ingest import ingest_orders


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SPECS["shop_orders"].schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_keeps_each_order_once_across_restarts(spark, scratch_dir):
    feed, target, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/orders", f"{scratch_dir}/ckpt"
    d, t = dt.date, dt.datetime
    first = [(1, 7, d(2024, 1, 5), "paid", Decimal(100), t(2024, 1, 5, 9)),
             (1, 7, d(2024, 1, 5), "paid", Decimal(100), t(2024, 1, 5, 9)),   # copy in the same file
             (2, 8, d(2024, 2, 1), None, None, t(2024, 2, 1, 10))]
    _deliver(spark, feed, first)
    ingest_orders(spark, feed, target, ckpt).awaitTermination()
    # stop; a later file repeats order 2 and brings a row created 300 days after its date
    second = [(2, 8, d(2024, 2, 1), None, None, t(2024, 2, 1, 10)),
              (3, 9, d(2023, 3, 1), "pending", Decimal(50), t(2023, 12, 26, 8))]
    _deliver(spark, feed, second)
    ingest_orders(spark, feed, target, ckpt).awaitTermination()
    ingest_orders(spark, feed, target, ckpt).awaitTermination()   # nothing new: nothing added
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    assert rows[1][3] is None and rows[2][5] == t(2023, 12, 26, 8)


def test_number_of_batches_does_not_follow_the_number_of_files(spark, odd, scratch_dir):
    courses, enrollments, reviews = read_tables(spark, odd, "courses", "enrollments", "course_reviews")
    enrollments.repartition(5).write.parquet(f"{scratch_dir}/enrollments")
    reviews.repartition(5).write.parquet(f"{scratch_dir}/reviews")
    result = stream_course_summaries(spark, courses, f"{scratch_dir}/enrollments", f"{scratch_dir}/reviews", f"{scratch_dir}/out")
    assert_matches(result, odd, COURSE_SUMMARY_STREAM_SQL)
    assert [store.committed_versions(spark, f"{scratch_dir}/out/{t}_totals") for t in ("enrollments", "course_reviews")] == [[1], [1]]


def test_files_that_wait_are_ingested_in_one_batch(spark, odd, scratch_dir):
    orders = read_tables(spark, odd, "shop_orders")[0]
    orders.repartition(5).write.parquet(f"{scratch_dir}/feed")
    query = ingest_orders(spark, f"{scratch_dir}/feed", f"{scratch_dir}/orders", f"{scratch_dir}/ckpt")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [orders.count()]
    assert spark.read.parquet(f"{scratch_dir}/orders").count() == orders.select("order_id").distinct().count()

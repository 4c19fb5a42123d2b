"""The monthly summary kept by differences: deliveries in any order, repeats, restarts, replays and unknown prices."""

import datetime as dt
from decimal import Decimal

from oracle import assert_matches
from tablesmith.operators.summary import add_up, shares, summary_report
from tablesmith.plans.streams import stream_summary
from tablesmith.plans.summaries import MONTHLY_SUMMARY_REFRESH_SQL, refreshed_totals
from tablesmith.sources import store
from tablesmith.sources.tables import SPECS, read_table
from tablesmith.streaming.summary_stream import summary_batch_handler


def deliver(changes, feed, batches):
    changes.where(changes.batch_id.isin(batches)).coalesce(1).write.mode("append").parquet(feed)


def test_stream_in_parts_equals_the_whole_feed(spark, small, scratch_dir):
    changes, feed = read_table(spark, small, "line_changes"), f"{scratch_dir}/feed"
    # later batches first, and one of them twice
    for batches in ([6, 7, 8, 9, 10], [7], [1, 2, 3, 4, 5]):
        deliver(changes, feed, batches)
        result = stream_summary(spark, small, feed, f"{scratch_dir}/out")
    versions = store.committed_versions(spark, f"{scratch_dir}/out/state/totals")
    assert versions == [1, 2, 3, 4]
    assert_matches(result, small, MONTHLY_SUMMARY_REFRESH_SQL)
    # a start without news changes nothing
    stream_summary(spark, small, feed, f"{scratch_dir}/out")
    assert store.committed_versions(spark, f"{scratch_dir}/out/state/totals") == versions


def test_feed_in_many_files_is_one_batch(spark, small, scratch_dir):
    read_table(spark, small, "line_changes").repartition(5).write.parquet(f"{scratch_dir}/feed")
    result = stream_summary(spark, small, f"{scratch_dir}/feed", f"{scratch_dir}/out")
    assert_matches(result, small, MONTHLY_SUMMARY_REFRESH_SQL)
    assert store.committed_versions(spark, f"{scratch_dir}/out/state/totals") == [1, 2]


def test_batch_replayed_after_a_failure_counts_once(spark, scratch_dir):
    """The first attempt of a batch fails after its changes are stored and before its summary is."""
    parents = tuple(spark.createDataFrame(rows, SPECS[name].schema) for name, rows in (
        ("shop_orders", [(1, 1, dt.date(2024, 5, 1), None, None, None)]),
        ("shop_products", [(1, "p", "p", 1, None, 0, None, None, None)]), ("shop_categories", [(1, "c", "c", None)])))
    lines = spark.createDataFrame([(1, 1, 1, 1, 2, Decimal(10))], SPECS["shop_order_lines"].schema)
    from tablesmith.plans.shop import order_partials
    store.publish(shares(order_partials(lines, *parents)), f"{scratch_dir}/totals", version=1)
    fail = [True]

    def refresh(totals, before, after, ids):
        if fail.pop():
            raise OSError("made up for the test")
        return refreshed_totals(totals, lines, before, after, ids, parents)

    at = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame([(1, 1, at, "insert", 2, 1, 2, 1, 1, Decimal(5)), (2, 1, at, "update", 1, 1, 1, 1, 2, None)], SPECS["line_changes"].schema)
    handle = summary_batch_handler(scratch_dir, refresh)
    try:
        handle(batch, 0)
    except OSError:
        fail.append(False)
    handle(batch, 0)
    handle(batch, 0)
    result = summary_report(store.read_current(spark, f"{scratch_dir}/totals"))
    assert [tuple(r) for r in result.collect()] == [("2024-05", "c", Decimal(5), 1)]


def test_total_becomes_unknown_again_and_empty_groups_go(spark):
    rows = "year_month string, category_name string, order_id long, amount decimal(31,0)"
    stored = shares(spark.createDataFrame([("2024-01", "a", 1, Decimal(5)), ("2024-01", "a", 2, None), ("2024-01", "b", 1, Decimal(3))], rows))
    gone = shares(spark.createDataFrame([("2024-01", "a", 1, Decimal(5)), ("2024-01", "b", 1, Decimal(3))], rows), -1)
    assert [tuple(r) for r in summary_report(add_up(stored, gone)).collect()] == [("2024-01", "a", None, 1)]

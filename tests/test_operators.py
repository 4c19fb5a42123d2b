"""Operators on small rows built here, including odd ones: NULL keys, repeats,
orphans, uneven lists, cycles, a forest, a chain deeper than 100 and 29 February."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablesmith.functions.expressions import completed_years, in_month, unicode_trim
from tablesmith.operators import hierarchy as H
from tablesmith.operators.normalize import to_1nf
from tablesmith.operators.reshape import columns_to_rows, rows_to_columns
from tablesmith.operators.summary import apply_changes, latest_changes


def test_completed_years_on_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
                                (dt.date(2026, 5, 1), dt.date(2026, 4, 1))], "hire date, as_of date")
    got = [r[0] for r in df.select(completed_years("as_of", "hire")).collect()]
    assert got == [0, 1, -1]


def test_in_month_is_half_open_and_pushed_down(spark, small):
    df = spark.read.parquet(f"{small}/shop_orders.parquet").where(in_month("order_date", "2024-12"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2024-12-01)" in plan and "LessThan(order_date,2025-01-01)" in plan
    dates = [r[0] for r in df.select("order_date").collect()]
    assert dates and all(dt.date(2024, 12, 1) <= d < dt.date(2025, 1, 1) for d in dates)


def test_unicode_trim_removes_full_width_space(spark):
    df = spark.createDataFrame([("　 a b 　",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(unicode_trim("s")).collect()] == ["a b", "", None]


def _adj(spark, rows):
    return spark.createDataFrame(rows, "id long, parent_id long")


def test_closure_of_forest_with_cycle_and_orphan(spark):
    adj = _adj(spark, [(1, None), (2, 1), (3, 2), (10, None), (11, 10), (20, 21), (21, 20), (22, 20), (30, 99), (31, 30)])
    clo, excluded = H.closure(adj)
    pairs = {tuple(r) for r in clo.collect()}
    assert (1, 3, 2) in pairs and (3, 3, 0) in pairs and (30, 31, 1) in pairs and (30, 30, 0) in pairs
    assert not any(20 in (a, d) or 22 in (a, d) for a, d, _ in pairs)
    assert {r[0] for r in excluded.collect()} == {20, 21, 22}
    problems = {tuple(r) for r in H.validate(adj, excluded, clo).collect()}
    assert problems == {(20, "cycle"), (21, "cycle"), (22, "unreachable"), (30, "missing_parent"), (31, "unreachable")}
    depths = dict(tuple(r) for r in H.depths_from_roots(adj, clo).collect())
    assert depths[3] == 2 and depths[31] is None and depths[22] is None


def test_deep_chain(spark):
    n = 150
    adj = _adj(spark, [(1, None)] + [(i, i - 1) for i in range(2, n + 1)])
    clo, _ = H.closure(adj)
    assert clo.count() == n * (n + 1) // 2
    assert clo.where((F.col("ancestor") == 1) & (F.col("descendant") == n)).first()["depth"] == n - 1
    down = H.reach_down(adj, spark.createDataFrame([(100,)], "id long"))
    assert down.count() == n - 99


def test_descendants_stop_on_cycle(spark):
    adj = _adj(spark, [(1, 3), (2, 1), (3, 2), (4, 3)])
    got = {(r["node"], r["depth"]) for r in H.reach_down(adj, spark.createDataFrame([(1,)], "id long")).collect()}
    assert got == {(1, 0), (2, 1), (3, 2), (4, 3)}


def test_closure_edits_equal_rebuilds(spark):
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 2), (6, 5), (7, 3)]
    clo, _ = H.closure(_adj(spark, rows))

    def rebuilt(new_rows):
        return {tuple(r) for r in H.closure(_adj(spark, new_rows))[0].collect()}

    leaf = spark.createDataFrame([(8, 5)], "id long, parent_id long")
    assert {tuple(r) for r in H.closure_insert_leaves(clo, leaf).collect()} == rebuilt(rows + [(8, 5)])
    spliced = [(i, 1 if p == 2 else p) for i, p in rows if i != 2]
    assert {tuple(r) for r in H.closure_splice(clo, 2).collect()} == rebuilt(spliced)
    assert {tuple(r) for r in H.delete_reparent(_adj(spark, rows), spark.createDataFrame([(2,)], "id long"))
            .collect()} == set(spliced)
    moved, ok = H.closure_move(clo, 2, 7)
    assert ok and {tuple(r) for r in moved.collect()} == rebuilt([(i, 7 if i == 2 else p) for i, p in rows])
    _, ok = H.closure_move(clo, 2, 6)
    assert not ok
    remaining, removed = H.delete_subtree(_adj(spark, rows), spark.createDataFrame([(2,)], "id long"))
    assert {r[0] for r in removed.collect()} == {2, 4, 5, 6}
    assert {tuple(r) for r in H.closure_remove_subtree(clo, removed).collect()} == rebuilt(
        [(i, p) for i, p in rows if i not in (2, 4, 5, 6)])


def test_parallel_lists_pad_uneven(spark):
    raw = spark.createDataFrame([("o1", "a, b,c", "1,2"), ("o2", "", None), ("o3", None, "5")],
                                "order_no string, ids string, prices string")
    items, uneven = to_1nf(raw, "order_no", {"ids": "id", "prices": "price"})
    got = {tuple(r) for r in items.collect()}
    assert got == {("o1", 1, "a", "1"), ("o1", 2, "b", "2"), ("o1", 3, "c", None), ("o3", 1, None, "5")}
    assert {r[0] for r in uneven.collect()} == {"o1", "o3"}


def test_choice_round_trip(spark):
    df = spark.createDataFrame([("e1", "D01", None, "D03"), ("e2", None, None, None), ("e3", "D02", "D02", None)],
                               "emp string, c1 string, c2 string, c3 string")
    rows = columns_to_rows(df, "emp", ["c1", "c2", "c3"], "priority", "dept")
    assert {tuple(r) for r in rows.collect()} == {("e1", 1, "D01"), ("e1", 3, "D03"), ("e3", 1, "D02"), ("e3", 2, "D02")}
    back = rows_to_columns(rows, "emp", "priority", "dept", ["c1", "c2", "c3"])
    assert {tuple(r) for r in back.collect()} == {("e1", "D01", None, "D03"), ("e3", "D02", "D02", None)}


def test_latest_change_wins_whatever_the_order(spark):
    D = Decimal
    lines = spark.createDataFrame([(1, 10, 1, 5, 1, D(100)), (2, 10, 2, 6, 1, D(200))],
                                  "line_id long, order_id long, line_no int, product_id long, quantity int, "
                                  "unit_price decimal(10,0)")
    schema = ("change_id long, batch_id int, changed_at timestamp_ntz, op string, line_id long, order_id long, "
              "line_no int, product_id long, quantity int, unit_price decimal(10,0)")
    t = dt.datetime
    changes = spark.createDataFrame([
        (1, 1, t(2026, 1, 5), "update", 1, 10, 1, 5, 3, D(100)),
        (2, 2, t(2026, 1, 1), "delete", 1, 10, None, None, None, None),   # late and older: loses
        (3, 1, t(2026, 1, 2), "delete", 2, 10, None, None, None, None),
        (3, 2, t(2026, 1, 2), "delete", 2, 10, None, None, None, None),   # delivered again
        (4, 1, t(2026, 1, 3), "insert", 3, 11, 1, 7, 2, D(50)),
    ], schema)
    got = {tuple(r)[:5] for r in apply_changes(lines, latest_changes(changes)).collect()}
    assert got == {(1, 10, 1, 5, 3), (3, 11, 1, 7, 2)}

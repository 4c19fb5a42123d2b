"""Jobs whose result is not stated by SQL, checked by brute force, laws and round trips."""

from itertools import combinations

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.plans import bookshop, categories, courses, profiling
from tablesmith.sources.tables import table_path


def _pandas(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{table_path(folder, name)}')").df()


def _frozen(df: pd.DataFrame, cols):
    # NULL equals NULL when comparing values
    return df[list(cols)].astype(object).where(df[list(cols)].notna(), "\0null").apply(tuple, axis=1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fd_discover_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _pandas(folder, "book_orders_raw")
    cols = bookshop.SCALARS

    def holds(lhs, rhs):
        keys = _frozen(raw, lhs)
        return (pd.DataFrame({"k": keys, "v": _frozen(raw, [rhs])}).groupby("k")["v"].nunique() <= 1).all()

    expected = set()
    for rhs in cols:
        others = sorted(c for c in cols if c != rhs)
        for k in (1, 2):
            for lhs in combinations(others, k):
                if holds(lhs, rhs) and not any(holds(sub, rhs) for j in range(1, k) for sub in combinations(lhs, j)):
                    expected.add((tuple(sorted(lhs)), rhs))
    got = {(tuple(r["lhs"]), r["rhs"]) for r in bookshop.fd_discover_job(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_key_discover_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _pandas(folder, "book_orders_raw").drop_duplicates()
    n = len(raw)
    unique = []
    for k in (1, 2, 3):
        for s in combinations(sorted(bookshop.SCALARS), k):
            if _frozen(raw, s).nunique() == n and not any(set(u) < set(s) for u in unique):
                unique.append(s)
    got = {tuple(r["columns"]) for r in bookshop.key_discover_job(spark, folder).collect()}
    assert got == set(unique)


def test_widen_rejoins_consistent_items(spark, small):
    """Widening the six tables gives back every item row whose keys never disagree."""
    wide = bookshop.book_orders_widen_job(spark, small)
    items, _ = bookshop.sheet_items(spark.read.parquet(table_path(small, "book_orders_raw")))
    items = items.where(F.col("book_id").isNotNull())
    cols = wide.columns
    lost = items.select(*cols).dropDuplicates().exceptAll(wide)
    # anything not returned as stored belongs to a key the sheet contradicts
    assert wide.where("book_id is not null").count() == items.select("order_no", "book_id").distinct().count()
    raw = spark.read.parquet(table_path(small, "book_orders_raw"))
    assert wide.select("order_no").distinct().count() == raw.select("order_no").distinct().count()
    conflicts = bookshop.normalize_3nf(raw.dropDuplicates(), items)
    contradicted = None
    for name, (_, c) in conflicts.items():
        keys = c.drop("variants")
        part = lost.join(keys, keys.columns, "left_semi").select("order_no", "book_id")
        contradicted = part if contradicted is None else contradicted.unionByName(part)
    assert lost.select("order_no", "book_id").exceptAll(contradicted).count() == 0


def test_tree_validate_brute_force(spark, small, odd):
    for folder in (small, odd):
        cats = _pandas(folder, "shop_categories")
        parent = dict(zip(cats.category_id, cats.parent_id))
        expected = {}
        for node, p in parent.items():
            if pd.notna(p) and p not in parent:
                expected[node] = "missing_parent"
                continue
            seen, cur, cycle = set(), node, False
            while True:
                p = parent.get(cur)
                if p is None or pd.isna(p) or p not in parent:
                    break
                if p == node:
                    cycle = True
                    break
                if p in seen:
                    break
                seen.add(p)
                cur = p
            if cycle:
                expected[node] = "cycle"
            elif not (pd.isna(parent.get(cur)) if cur in parent else False):
                expected[node] = "unreachable"
        got = {r["category_id"]: r["problem"] for r in categories.tree_validate_job(spark, folder).collect()}
        assert got == expected


def test_move_subtree_equals_rebuild(spark, small):
    moved = {tuple(r) for r in categories.tree_move_subtree_job(spark, small).collect()}
    cats = spark.read.parquet(table_path(small, "shop_categories")).withColumn(
        "parent_id", F.when(F.col("category_id") == 3, F.lit(1).cast("bigint")).otherwise(F.col("parent_id")))
    from tablesmith.operators import hierarchy as H
    clo, _ = H.closure(categories.category_adjacency(cats))
    assert moved == {tuple(r) for r in clo.collect()}


def test_rekey_instructors_law(spark, small):
    rows = courses.rekey_instructors_job(spark, small).collect()
    assert rows
    by_name = {}
    for r in rows:
        assert r["instructor_code"].startswith("INST") and len(r["instructor_code"]) >= 8
        by_name.setdefault(r["instructor_name"], set()).add(r["instructor_code"])
    assert all(len(v) == 1 for v in by_name.values())
    codes = [next(iter(v)) for v in by_name.values()]
    assert len(codes) == len(set(codes))


def test_course_surrogate_key_is_stable(spark, small):
    first = {r["course_id"]: r["course_key"] for r in courses.course_surrogate_key_job(spark, small).collect()}
    again = {r["course_id"]: r["course_key"] for r in courses.course_surrogate_key_job(spark, small).collect()}
    assert first == again
    assert len(set(first.values())) == len(first) and min(first.values()) > 0


def test_profile_columns_brute_force(spark, odd):
    df = _pandas(odd, "shop_orders")
    got = {r["column_name"]: r for r in profiling.profile_columns_job(spark, odd).collect()}
    for c in df.columns:
        s = df[c]
        r = got[c]
        assert r["row_count"] == len(s)
        assert r["null_count"] == int(s.isna().sum())
        assert r["distinct_count"] == s.dropna().nunique()
        top = s.dropna().value_counts().max() if s.notna().any() else 0
        assert r["top_share"] == pytest.approx(top / len(s))


def test_column_statistics_estimate_bounds(spark, odd):
    df = _pandas(odd, "shop_order_lines")
    got = {r["column_name"]: r for r in profiling.column_statistics_estimate_job(spark, odd).collect()}
    for c in df.columns:
        s = df[c].dropna()
        exact = s.nunique()
        r = got[c]
        assert r["null_count"] == int(df[c].isna().sum())
        if exact < 1000:
            assert r["approx_distinct"] == exact
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
        counts = dict(duckdb.connect().execute(
            f"SELECT CAST({c} AS VARCHAR), COUNT(*) FROM read_parquet('{table_path(odd, 'shop_order_lines')}') "
            f"WHERE {c} IS NOT NULL GROUP BY 1").fetchall())
        assert counts.get(r["top_value"], 0) >= 0.9 * max(counts.values())

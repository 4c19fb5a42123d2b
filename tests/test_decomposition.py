"""Normal forms derived from dependencies, pruned search, and masters merged in any order."""

import random
from itertools import combinations

import duckdb
import pytest

from tablesmith.operators import dependencies
from tablesmith.plans import bookshop


def test_bookshop_tables_follow_from_the_dependencies():
    assert {name: (key, sorted(own)) for name, (key, own) in bookshop.TABLES_3NF.items()} == {
        "orders": (["order_no"], ["customer_no", "order_date"]),
        "lines": (["order_no", "book_id"], []),
        "customers": (["customer_no"], ["customer_email", "customer_name", "pref_code"]),
        "prefectures": (["pref_code"], ["pref_name"]),
        "books": (["book_id"], ["book_price", "book_title", "publisher_code"]),
        "publishers": (["publisher_code"], ["publisher_name"]),
    }


def test_search_counts_nothing_beyond_a_key(spark, monkeypatch):
    """Twenty columns, of which the first is a key and the last two together are another."""
    rng = random.Random(3)
    rows = [(i, *[rng.randrange(3) for _ in range(17)], i // 30, i % 30) for i in range(900)]
    df = spark.createDataFrame(rows, ", ".join(f"c{i:02d} int" for i in range(20)))
    counted = []
    count = dependencies.distinct_counts
    monkeypatch.setattr(dependencies, "distinct_counts", lambda d, sets: counted.extend(sets) or count(d, sets))
    assert dependencies.discover_keys(df, df.columns, 2) == [["c00"], ["c18", "c19"]]
    assert counted == [("c00",), ("c18", "c19")]
    found = dependencies.discover_fds(df, df.columns, 2)
    assert {tuple(lhs) for lhs, _ in found} == {("c00",), ("c18", "c19")} and len(found) == 19 + 18

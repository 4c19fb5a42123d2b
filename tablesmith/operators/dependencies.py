"""Functional dependencies and keys, measured by aggregation.

X -> A holds exactly when the number of distinct X values equals the number of
distinct (X, A) values. Columns are wrapped in a struct so that NULL counts as an
ordinary value (NULL equals NULL). The search goes from small column sets to large ones. A
few thousand rows refute most candidates; only the others are counted on all rows, those
of one size in one aggregation, and nothing beyond a known key or determinant is looked at.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fd_violations(df: DataFrame, fds: list[tuple[str, str]]) -> DataFrame:
    """``(fd, lhs_value, value_count)``: determinant values with two or more dependent values.

    Every dependency is checked in the same pass: each row emits one (fd, lhs, rhs)
    triple per dependency, triples are de-duplicated (combined map-side) and counted per
    (fd, lhs). Values are compared as text; NULL is a value.
    """
    triples = F.explode(F.array(*[
        F.struct(F.lit(f"{lhs}->{rhs}").alias("fd"), F.col(lhs).cast("string").alias("lhs_value"),
                 F.col(rhs).cast("string").alias("rhs_value"))
        for lhs, rhs in fds
    ])).alias("t")
    return (
        df.select(triples).select("t.*").dropDuplicates()
        .groupBy("fd", "lhs_value").agg(F.count(F.lit(1)).alias("value_count"))
        .where(F.col("value_count") > 1)
    )


def distinct_counts(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Exact distinct counts of each column set, in one grouping-sets aggregation.

    Every row is grouped under every set at once (``GROUPING SETS``); the groups of a set
    are its distinct values, NULL included, told apart from the other sets by
    ``grouping_id``. The result is one number per set (metadata-sized), collected to plan
    the search.
    """
    cols = sorted({c for s in sets for c in s})
    base = df.select(*cols).dropDuplicates()
    width = len(cols)

    def gid(s: tuple[str, ...]) -> int:
        return sum(1 << (width - 1 - i) for i, c in enumerate(cols) if c not in s)

    groups = base.groupingSets([list(s) for s in sets], *cols).agg(F.grouping_id().alias("_gid"))
    counts = {r["_gid"]: r["n"] for r in groups.groupBy("_gid").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {s: counts.get(gid(s), 0) for s in sets}


class Sample:
    """Some rows of a table, to refute candidates that need not be counted on all rows."""

    def __init__(self, df: DataFrame, columns: list[str], rows: int = 5000):
        found = df.select(*columns).limit(rows).collect()
        self.rows = len(found)
        self.codes = {}
        for i, c in enumerate(columns):
            known: dict = {}
            self.codes[c] = np.array([known.setdefault(r[i], len(known)) for r in found], np.int64)

    def distinct(self, columns: tuple[str, ...]) -> int:
        """Distinct values of a column set among the rows; NULL is a value."""
        codes = np.zeros(self.rows, np.int64)
        for c in columns:
            codes = np.unique(codes * (self.rows + 1) + self.codes[c], return_inverse=True)[1]
        return int(codes.max()) + 1 if self.rows else 0


def discover_fds(df: DataFrame, columns: list[str], max_lhs: int = 2) -> list[tuple[list[str], str]]:
    """Minimal FDs X -> A with 1 <= |X| <= ``max_lhs`` that hold exactly in ``df``."""
    sample = Sample(df, columns)
    found: list[tuple[tuple[str, ...], str]] = []
    for k in range(1, max_lhs + 1):
        open_ = []
        for lhs in combinations(sorted(columns), k):
            own = sample.distinct(lhs)
            for rhs in columns:
                minimal = rhs not in lhs and not any(set(left) < set(lhs) for left, r in found if r == rhs)
                if minimal and own == sample.distinct((*lhs, rhs)):
                    open_.append((lhs, rhs))
        sets = {s for lhs, rhs in open_ for s in (lhs, tuple(sorted((*lhs, rhs))))}
        counts = distinct_counts(df, sorted(sets)) if sets else {}
        found += [(lhs, rhs) for lhs, rhs in open_ if counts[lhs] == counts[tuple(sorted((*lhs, rhs)))]]
    return [(list(lhs), rhs) for lhs, rhs in found]


def discover_keys(df: DataFrame, columns: list[str], max_size: int = 3) -> list[list[str]]:
    """Minimal column sets of up to ``max_size`` columns that identify every row of ``df``."""
    rows, sample = df.count(), Sample(df, columns)
    keys: list[tuple[str, ...]] = []
    for k in range(1, max_size + 1):
        open_ = [s for s in combinations(sorted(columns), k)
                 if not any(set(key) < set(s) for key in keys) and sample.distinct(s) == sample.rows]
        counts = distinct_counts(df, open_) if open_ else {}
        keys += [s for s in open_ if counts[s] == rows]
    return [list(key) for key in keys]


def audit_fds(df: DataFrame, key: list[str], determinants: list[str]) -> DataFrame:
    """``(fd, kind, repeated_rows)`` per determinant for a table with primary key ``key``.

    kind is 'full' when the determinant is the whole key, 'partial' when it is a proper
    part of it, 'transitive' when it holds no key column. repeated_rows is the row count
    minus the number of distinct determinant values (NULL is a value): the rows that
    repeat the dependent values.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_distinct(F.struct(*d.split(","))).alias(f"_d{i}") for i, d in enumerate(determinants)]
    counts = df.agg(*aggs)

    def kind(det: str) -> str:
        cols = set(det.split(","))
        if cols == set(key):
            return "full"
        if cols < set(key):
            return "partial"
        return "transitive" if not cols & set(key) else "partial"

    rows = F.explode(F.array(*[
        F.struct(F.lit(d).alias("fd"), F.lit(kind(d)).alias("kind"),
                 (F.col("_rows") - F.col(f"_d{i}")).alias("repeated_rows"))
        for i, d in enumerate(determinants)
    ])).alias("r")
    return counts.select(rows).select("r.*")

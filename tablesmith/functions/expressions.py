"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation
and, where they compare a raw column with literals, are pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: str | Column) -> Column:
    """A date as its 'YYYY-MM' month label."""
    return F.date_format(col_of(c), "yyyy-MM")


def month_bounds(month: str) -> tuple[_dt.date, _dt.date]:
    """First day of ``month`` ('YYYY-MM') and first day of the month after it."""
    year, mon = (int(p) for p in month.split("-"))
    first = _dt.date(year, mon, 1)
    following = _dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first, following


def in_month(c: str | Column, month: str) -> Column:
    """Rows of one calendar month as a half-open range on the raw column.

    Unlike ``date_format(c) = month``, a range on the column itself is pushed into the
    Parquet scan and can skip row groups and files by their min/max statistics.
    """
    first, following = month_bounds(month)
    column = col_of(c)
    return (column >= F.lit(first)) & (column < F.lit(following))


def in_range(c: str | Column, start: str, end: str) -> Column:
    """Inclusive date range ``start <= c <= end`` on the raw column."""
    return col_of(c).between(F.lit(_dt.date.fromisoformat(start)), F.lit(_dt.date.fromisoformat(end)))


def completed_years(as_of: str | Column, since: str | Column) -> Column:
    """Whole years from ``since`` to ``as_of``: the year difference, minus one when
    ``as_of``'s (month, day) comes before ``since``'s. 2020-02-29 to 2021-02-28 is 0."""
    a, b = col_of(as_of), col_of(since)
    before = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, the full-width space included."""
    return F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    trimmed = unicode_trim(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def amount(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity times unit price, exact: int x decimal(10,0) is decimal(21,0)."""
    return col_of(quantity) * col_of(price)


def exact_sum(c: str | Column, precision: int = 31) -> Column:
    """Sum kept at the report's declared precision (a sum of sums would widen it further)."""
    return F.sum(col_of(c)).cast(f"decimal({precision},0)")

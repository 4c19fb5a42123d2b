"""Bookshop jobs: the raw order sheet to first and third normal form, the lossless
rejoin, and the dependency and key measurements that justify the design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.decomposition import third_normal_form
from tablesmith.operators.dependencies import audit_fds, discover_fds, discover_keys, fd_violations
from tablesmith.operators.normalize import extract, to_1nf, widen
from tablesmith.session import job_dir
from tablesmith.sources.store import publish
from tablesmith.sources.tables import read_table

# list column -> item column, in sheet order
LISTS = {
    "book_ids": "book_id",
    "book_titles": "book_title",
    "book_prices": "book_price",
    "publisher_codes": "publisher_code",
    "publisher_names": "publisher_name",
}
SCALARS = ["order_no", "order_date", "customer_no", "customer_name", "customer_email", "pref_code", "pref_name"]
HEADER = ["order_date", "customer_no", "customer_name", "customer_email", "pref_code", "pref_name"]

# The intended dependencies of the sheet, as (determinant, dependent) pairs.
INTENDED_FDS = [
    ("order_no", "order_date"), ("order_no", "customer_no"),
    ("customer_no", "customer_name"), ("customer_no", "customer_email"), ("customer_no", "pref_code"),
    ("pref_code", "pref_name"),
]

# Those that hold among the items of an order.
ITEM_FDS = [
    ("book_id", "book_title"), ("book_id", "book_price"), ("book_id", "publisher_code"),
    ("publisher_code", "publisher_name"),
]

# What the table of each key is called.
TABLE_NAMES = {
    ("order_no",): "orders", ("order_no", "book_id"): "lines", ("customer_no",): "customers",
    ("pref_code",): "prefectures", ("book_id",): "books", ("publisher_code",): "publishers",
}

# The third-normal-form tables that follow from the dependencies: name -> (key, dependent columns).
TABLES_3NF = {
    TABLE_NAMES[key]: (list(key), own)
    for key, own in third_normal_form(["order_no", *HEADER, *LISTS.values()], [((a,), b) for a, b in INTENDED_FDS + ITEM_FDS]).items()
}

# Tables taken from the sheet itself, so that orders without books are kept; the others come from its items.
SHEET_TABLES = ("orders", "customers", "prefectures")

# Determinants of the item table's dependencies, for the normal-form audit.
AUDIT_DETERMINANTS = ["order_no", "customer_no", "pref_code", "book_id", "publisher_code"]


def whole_number(c: str):
    """The text read as an integer; NULL when it is not one."""
    return F.when(F.col(c).rlike(r"^[+-]?[0-9]+$"), F.col(c).try_cast(T.IntegerType()))


def sheet_items(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, uneven)``: one row per order and position with the header columns."""
    items, uneven = to_1nf(raw.dropDuplicates(), "order_no", LISTS, keep=HEADER)
    return items.withColumn("book_price", whole_number("book_price")), uneven


def normalize_3nf(sheet: DataFrame, items: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """The six tables and, for each, the keys whose dependent values disagree."""
    return {name: extract(sheet if name in SHEET_TABLES else items, key, deps) for name, (key, deps) in TABLES_3NF.items()}


def widen_3nf(t: dict[str, DataFrame]) -> DataFrame:
    """Rejoin the six tables into wide item rows; an order without books has one row, without a book."""
    return widen(t["orders"].select("order_no").join(t["lines"], "order_no", "left"), [
        (t["orders"], ["order_no"]), (t["customers"], ["customer_no"]), (t["prefectures"], ["pref_code"]),
        (t["books"], ["book_id"]), (t["publishers"], ["publisher_code"]),
    ]).select("order_no", "book_id", "order_date", "customer_no", "customer_name", "customer_email",
              "pref_code", "pref_name", "book_title", "book_price", "publisher_code", "publisher_name")


# ---------------------------------------------------------------- jobs over a folder

def _raw(spark, folder):
    return read_table(spark, folder, "book_orders_raw")


def book_orders_1nf_job(spark: SparkSession, folder: str) -> DataFrame:
    items, uneven = sheet_items(_raw(spark, folder))
    publish(uneven, f"{job_dir(spark, 'book_orders_1nf', folder)}/uneven_orders")
    return items.select("order_no", "position", *LISTS.values())


def _write_3nf(spark: SparkSession, folder: str, job: str) -> dict[str, DataFrame]:
    """Write the six tables, and one report of the keys whose dependent values disagree
    (``table_name``, the key as text, the number of distinct dependent combinations)."""
    raw = _raw(spark, folder)
    items, _ = sheet_items(raw)
    out = job_dir(spark, job, folder)
    written, report = {}, None
    for name, (table, conflicts) in normalize_3nf(raw.dropDuplicates(), items).items():
        written[name] = spark.read.parquet(publish(table, f"{out}/{name}"))
        key = TABLES_3NF[name][0]
        part = conflicts.select(F.lit(name).alias("table_name"),
                                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                                "variants")
        report = part if report is None else report.unionByName(part)
    publish(report, f"{out}/conflicting_keys")
    return written


def book_orders_3nf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six tables and their conflict reports; return each table's row count."""
    written = _write_3nf(spark, folder, "book_orders_3nf")
    out = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def book_orders_widen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejoin the written tables, and write the items of the sheet that the result does not return as they were."""
    wide = widen_3nf(_write_3nf(spark, folder, "book_orders_widen"))
    items, _ = sheet_items(_raw(spark, folder))
    lost = items.where("book_id is not null").select(*wide.columns).subtract(wide)
    publish(lost, f"{job_dir(spark, 'book_orders_widen', folder)}/items_not_returned")
    return wide


def fd_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return fd_violations(_raw(spark, folder), INTENDED_FDS)


def fd_discover_job(spark: SparkSession, folder: str) -> DataFrame:
    found = discover_fds(_raw(spark, folder), SCALARS, max_lhs=2)
    return spark.createDataFrame([(lhs, rhs) for lhs, rhs in found], "lhs array<string>, rhs string")


def key_discover_job(spark: SparkSession, folder: str) -> DataFrame:
    keys = discover_keys(_raw(spark, folder).dropDuplicates(), SCALARS, max_size=3)
    return spark.createDataFrame([(k,) for k in keys], "columns array<string>")


def normal_form_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    items, _ = sheet_items(_raw(spark, folder))
    return audit_fds(items, ["order_no", "position"], AUDIT_DETERMINANTS)


# ------------------------------------------------------- reference SQL (DuckDB dialect)

FD_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{lhs}->{rhs}' AS fd, CAST({lhs} AS VARCHAR) AS lhs_value, COUNT(DISTINCT struct_pack(v := {rhs})) AS value_count "
    f"FROM book_orders_raw GROUP BY {lhs} HAVING COUNT(DISTINCT struct_pack(v := {rhs})) > 1"
    for lhs, rhs in INTENDED_FDS
)

_TRIM = "regexp_replace({}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def items_sql() -> str:
    arrays = ", ".join(
        f"CASE WHEN {c} IS NULL OR {_TRIM.format(c)} = '' THEN []::VARCHAR[] "
        f"ELSE list_transform(string_split({c}, ','), lambda x: {_TRIM.format('x')}) END AS {i}"
        for c, i in LISTS.items())
    picks = ", ".join(f"{i}[p] AS {i}" for i in LISTS.values())
    lens = ", ".join(f"len({i})" for i in LISTS.values())
    return f"""
WITH r AS (SELECT DISTINCT * FROM book_orders_raw),
a AS (SELECT order_no, {', '.join(HEADER)}, {arrays} FROM r),
b AS (SELECT *, greatest({lens}) AS n FROM a),
c AS (SELECT *, unnest(range(1, n + 1)) AS p FROM b),
items AS (SELECT order_no, CAST(p AS INT) AS position, {picks}, {', '.join(HEADER)} FROM c)
"""


BOOK_ORDERS_1NF_SQL = items_sql() + """
SELECT order_no, position, book_id, book_title,
       CASE WHEN regexp_matches(book_price, '^[+-]?[0-9]+$') THEN TRY_CAST(book_price AS INT) END AS book_price,
       publisher_code, publisher_name FROM items
"""

BOOK_ORDERS_3NF_SQL = items_sql() + """
SELECT 'orders' AS table_name, COUNT(DISTINCT order_no) AS row_count FROM book_orders_raw
UNION ALL SELECT 'lines', COUNT(*) FROM (SELECT DISTINCT order_no, book_id FROM items WHERE book_id IS NOT NULL)
UNION ALL SELECT 'customers', COUNT(DISTINCT customer_no) FROM book_orders_raw
UNION ALL SELECT 'prefectures', COUNT(DISTINCT pref_code) FROM book_orders_raw
UNION ALL SELECT 'books', COUNT(DISTINCT book_id) FROM items
UNION ALL SELECT 'publishers', COUNT(DISTINCT publisher_code) FROM items
"""

NORMAL_FORM_AUDIT_SQL = items_sql() + """
SELECT 'order_no' AS fd, 'partial' AS kind, COUNT(*) - COUNT(DISTINCT struct_pack(v := order_no)) AS repeated_rows FROM items
UNION ALL SELECT 'customer_no', 'transitive', COUNT(*) - COUNT(DISTINCT struct_pack(v := customer_no)) FROM items
UNION ALL SELECT 'pref_code', 'transitive', COUNT(*) - COUNT(DISTINCT struct_pack(v := pref_code)) FROM items
UNION ALL SELECT 'book_id', 'transitive', COUNT(*) - COUNT(DISTINCT struct_pack(v := book_id)) FROM items
UNION ALL SELECT 'publisher_code', 'transitive', COUNT(*) - COUNT(DISTINCT struct_pack(v := publisher_code)) FROM items
"""

"""Online shop reports: sales by month and category, member histories, searches.

Every report de-duplicates exact copies of its inputs, joins
lines to their orders on ``order_id``, and lets Spark broadcast the product and category dimensions when their measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (a sort-merge join otherwise).
Filters stay on raw columns so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import amount, exact_sum, in_month, in_range, year_month
from tablesmith.operators.summary import first_delivery
from tablesmith.sources.tables import distinct_rows, read_table

LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "unit_price"]


def unique_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order lines, exact copies once.

    Rows sharing a ``line_id`` are copies, so de-duplicating the key plus the needed
    columns equals de-duplicating whole rows while reading fewer columns. ``columns`` include
    ``line_id``.
    """
    return distinct_rows(lines.select(*(columns or LINE_COLUMNS)), "line_id")


def unique_orders(orders: DataFrame, columns: list[str]) -> DataFrame:
    """Orders, exact copies once."""
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return distinct_rows(orders.select(*cols))


def lines_of_orders(lines: DataFrame, orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lines of a selective set of (de-duplicated) orders, exact copies of a line once.

    Copies of a line carry the same order_id, so de-duplicating after the join equals
    de-duplicating before it; a selective orders side (one member, one quarter, one
    prefecture) thus cuts the lines before any shuffle. For all orders,
    :func:`unique_lines` before the join is used.
    """
    joined = lines.select(*(columns or LINE_COLUMNS)).join(orders, "order_id")
    return distinct_rows(joined)


def sales_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    order_filter=None,
) -> DataFrame:
    """Lines joined to their order, product and the product's own category.

    Returns ``order_id, order_date, category_name, amount``; lines lacking any of the
    three parents drop out (inner joins). ``order_filter`` is applied to the order
    rows before the join, so it is pushed into the orders scan.
    """
    if order_filter is None:
        o = unique_orders(orders, ["order_date"])
        line_rows = unique_lines(lines).join(o, "order_id")
    else:
        o = unique_orders(orders.where(order_filter), ["order_date"])
        line_rows = lines_of_orders(lines, o)
    return in_categories(line_rows, products, categories)


def in_categories(line_rows: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines that carry their ``order_date``, with the name of their product's category and their amount."""
    prod = products.select("product_id", "category_id").where(F.col("category_id").isNotNull())
    cat = categories.select("category_id", "category_name")
    return (
        line_rows
        .join(prod, "product_id")
        .join(cat, "category_id")
        .select("order_id", "order_date", "category_name", amount().alias("amount"))
    )


def order_partials(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """``(year_month, category_name, order_id, amount)``: each order's sales per group.

    Grouping by order right after the order join needs no further shuffle (the rows are
    already partitioned by order); a summary of these rows counts distinct orders by
    counting rows, and a change to some orders only replaces their own rows.
    """
    return (
        sales_lines(lines, orders, products, categories)
        .groupBy(year_month("order_date").alias("year_month"), "category_name", "order_id")
        .agg(F.sum("amount").alias("amount"))
    )


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """Sales and distinct order count per (year_month, category_name) from order partials."""
    return partials.groupBy("year_month", "category_name").agg(
        exact_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count"))


def monthly_category_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, *, sort: bool = True
) -> DataFrame:
    """Sales and distinct order count per (order month, category name).

    Lines are first reduced to one row per (order, month, category) next to the order
    join, where the data is already partitioned by order; the final grouping then
    shuffles only those partial rows, and the distinct order count becomes a count.
    """
    out = summary_from_partials(order_partials(lines, orders, products, categories))
    if sort:
        out = out.orderBy("year_month", F.desc("total_sales"), "category_name")
    return out


def period_category_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, start: str, end: str
) -> DataFrame:
    """Sales and distinct order count per category name for orders dated in [start, end]."""
    return category_totals(sales_lines(lines, orders, products, categories, in_range("order_date", start, end)))


def category_totals(sales: DataFrame) -> DataFrame:
    """Sales and distinct order count per category name, highest sales first."""
    per_order = sales.groupBy("order_id", "category_name").agg(F.sum("amount").alias("amount"))
    return (
        per_order.groupBy("category_name")
        .agg(exact_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc("total_sales"), "category_name")
    )


def member_order_history(
    orders: DataFrame, lines: DataFrame, products: DataFrame, member_id: int, since: str
) -> DataFrame:
    """One member's order lines on or after ``since``, newest first."""
    o = unique_orders(
        orders.where((F.col("member_id") == member_id) & (F.col("order_date") >= F.lit(since).cast("date"))),
        ["order_date"],
    )
    prod = products.select("product_id", "product_name")
    return (
        lines_of_orders(lines, o)
        .join(prod, "product_id")
        .select(
            "order_id", "order_date", "product_name", "quantity", "unit_price",
            amount().alias("subtotal"),
        )
        .orderBy(F.desc("order_date"), "order_id")
    )


def prefecture_names(codes: DataFrame, code_value: str) -> DataFrame:
    """Names of one prefecture code in the shared code table."""
    return codes.where((F.col("code_type") == "prefecture") & (F.col("code_value") == code_value)).select(
        F.col("code_name").alias("prefecture")
    )


def regional_member_sales(
    members: DataFrame, orders: DataFrame, lines: DataFrame, codes: DataFrame, pref_code: str
) -> DataFrame:
    """Per member of one prefecture: joined line count and sales, highest sales first.

    ``order_count`` counts joined lines, not orders.
    Lines are reduced per order before the member join, so a member holding a large
    share of all orders does not concentrate line rows in one task.
    """
    region = members.join(prefecture_names(codes, pref_code), "prefecture", "left_semi").select(
        "member_id", "member_name"
    )
    member_orders = unique_orders(orders.join(region.select("member_id"), "member_id", "left_semi"), ["member_id"])
    per_order = (
        lines_of_orders(lines, member_orders, ["line_id", "order_id", "quantity", "unit_price"])
        .groupBy("order_id", "member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount()).alias("amount"))
    )
    return (
        per_order.groupBy("member_id")
        .agg(F.sum("n").alias("order_count"), exact_sum("amount").alias("total_sales"))
        .join(region, "member_id")
        .select("member_id", "member_name", "order_count", "total_sales")
        .orderBy(F.desc("total_sales"), "member_id")
    )


def order_total_drift(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines (NULL differs)."""
    totals = (
        unique_lines(lines, ["line_id", "order_id", "quantity", "unit_price"])
        .groupBy("order_id")
        .agg(F.sum(amount()).alias("line_total"))
    )
    o = unique_orders(orders, ["total_amount"])
    return (
        o.join(totals, "order_id", "left")
        .select(
            "order_id",
            F.col("total_amount").alias("stored_total"),
            F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(31,0)").alias("line_total"),
        )
        .where(~F.col("stored_total").eqNullSafe(F.col("line_total")))
    )


def product_search(
    products: DataFrame, category_id: int, published: bool, low: int, high: int
) -> DataFrame:
    """Products of one category and publication flag within a price band (ends included)."""
    return (
        products.where(
            (F.col("category_id") == category_id)
            & (F.col("is_published") == F.lit(published))
            & F.col("unit_price").between(low, high)
        )
        .select("product_id", "product_name", "unit_price")
        .orderBy("product_id")
    )


def member_recent_orders(orders: DataFrame, member_id: int) -> DataFrame:
    """One member's order headers, newest first."""
    return (
        distinct_rows(
            orders.where(F.col("member_id") == member_id).select("order_id", "order_date", "status", "total_amount")
        )
        .orderBy(F.desc("order_date"), F.desc("order_id"))
    )


def sales_by_period(orders: DataFrame, start: str, end: str, grain: str = "month") -> DataFrame:
    """Order count and stored totals per period (``day`` or ``month``) in [start, end]."""
    o = unique_orders(orders.where(in_range("order_date", start, end)), ["order_date", "total_amount"])
    period = F.to_date(F.date_trunc(grain, F.col("order_date"))) if grain != "day" else F.col("order_date")
    return (
        o.groupBy(period.alias("period_start"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_amount"))
        .orderBy("period_start")
    )


def low_stock_products(products: DataFrame, threshold: int) -> DataFrame:
    """Published products whose stock is at or below ``threshold``."""
    return (
        products.where((F.col("is_published") == F.lit(True)) & (F.col("stock_qty") <= threshold))
        .select("product_id", "product_name", "stock_qty")
        .orderBy("stock_qty", "product_id")
    )


def orders_in_month(orders: DataFrame, month: str) -> DataFrame:
    """Orders of one month ('YYYY-MM'), selected as a half-open range on order_date."""
    return distinct_rows(orders.where(in_month("order_date", month)).select("order_id", "member_id", "order_date"))


def orders_or_filter(orders: DataFrame, start: str, end: str, status: str) -> DataFrame:
    """Orders dated in [start, end] or having ``status`` exactly; each order once.

    One scan with a disjunctive filter (pushed down as an OR) replaces a UNION of two
    scans, and the de-duplication only touches the rows that pass.
    """
    return distinct_rows(
        orders.where(in_range("order_date", start, end) | (F.col("status") == status)).select(
            "order_id", "order_date", "status"
        )
    )


def email_case_insensitive_lookup(members: DataFrame, email: str) -> DataFrame:
    """Members whose e-mail equals ``email`` when both are upper-cased (spaces kept)."""
    return members.where(F.upper("email") == F.upper(F.lit(email))).select("member_id", "email")


def email_lookup_by_member(members: DataFrame, member_id: int) -> DataFrame:
    """Members sharing member ``member_id``'s e-mail when case is ignored.

    The parameter comes from the table itself, so it is joined in (one row, broadcast)
    rather than collected to the driver.
    """
    key = members.where(F.col("member_id") == member_id).select(F.upper("email").alias("_key"))
    return (
        members.join(F.broadcast(key), F.upper(members["email"]) == key["_key"])
        .select("member_id", "email")
    )


def product_name_contains(products: DataFrame, word: str, prefix: str) -> DataFrame:
    """Products whose name contains ``word`` or starts with ``prefix`` (case-sensitive)."""
    return (
        products.select(
            "product_id",
            F.col("product_name").contains(word).alias("contains_word"),
            F.col("product_name").startswith(prefix).alias("has_prefix"),
        )
        .where(F.col("contains_word") | F.col("has_prefix"))
    )


def price_snapshot(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Price inserted lines from the catalogue: copy the current product price onto each."""
    inserts = first_delivery(changes).where(F.col("op") == "insert").select(
        "change_id", "line_id", "product_id", "quantity")
    prices = products.where(F.col("unit_price").isNotNull()).select(
        "product_id", F.col("unit_price").alias("catalogue_price")
    )
    return inserts.join(prices, "product_id").select(
        "change_id", "line_id", "product_id", "quantity", "catalogue_price",
        amount("quantity", "catalogue_price").alias("amount"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table as stored, by name: one global count each."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in sorted(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


# ---------------------------------------------------------------- jobs over a folder

SHOP_TABLES = ["shop_categories", "shop_products", "shop_members", "shop_orders", "shop_order_lines"]


def _sales_inputs(spark: SparkSession, folder: str):
    return [read_table(spark, folder, n) for n in
            ("shop_order_lines", "shop_orders", "shop_products", "shop_categories")]


def monthly_category_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_category_sales(*_sales_inputs(spark, folder))


def period_category_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return period_category_sales(*_sales_inputs(spark, folder), "2025-04-01", "2025-06-30")


def member_order_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_order_history(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shop_order_lines"),
        read_table(spark, folder, "shop_products"), 1, "2025-01-01",
    )


def regional_member_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return regional_member_sales(
        read_table(spark, folder, "shop_members"), read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "shop_order_lines"), read_table(spark, folder, "code_values"), "01",
    )


def order_total_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_total_drift(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shop_order_lines"))


def product_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_search(read_table(spark, folder, "shop_products"), 3, True, 1000, 5000)


def member_recent_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_recent_orders(read_table(spark, folder, "shop_orders"), 1)


def sales_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_period(read_table(spark, folder, "shop_orders"), "2024-01-01", "2024-12-31", "month")


def low_stock_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return low_stock_products(read_table(spark, folder, "shop_products"), 5)


def orders_in_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders_in_month(read_table(spark, folder, "shop_orders"), "2024-03")


def orders_or_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders_or_filter(read_table(spark, folder, "shop_orders"), "2024-01-01", "2024-03-31", "pending")


def email_case_insensitive_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return email_lookup_by_member(read_table(spark, folder, "shop_members"), 1)


def product_name_contains_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_name_contains(read_table(spark, folder, "shop_products"), "kettle", "eco ")


def price_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_snapshot(read_table(spark, folder, "line_changes"), read_table(spark, folder, "shop_products"))


def shop_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts({n: read_table(spark, folder, n) for n in SHOP_TABLES})


# ------------------------------------------------------- reference SQL (DuckDB dialect)

MONTHLY_CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.category_name,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count
FROM l JOIN o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
ORDER BY year_month, total_sales DESC
"""

PERIOD_CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.category_name,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count
FROM l JOIN o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
WHERE o.order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
GROUP BY 1
ORDER BY total_sales DESC
"""

MEMBER_ORDER_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.order_id, o.order_date, p.product_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(21,0)) AS subtotal
FROM o JOIN l ON l.order_id = o.order_id JOIN shop_products p ON p.product_id = l.product_id
WHERE o.member_id = 1 AND o.order_date >= DATE '2025-01-01'
ORDER BY o.order_date DESC, o.order_id
"""

REGIONAL_MEMBER_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT m.member_id, m.member_name, COUNT(*) AS order_count,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales
FROM shop_members m JOIN o ON o.member_id = m.member_id JOIN l ON l.order_id = o.order_id
WHERE m.prefecture IN (SELECT code_name FROM code_values WHERE code_type = 'prefecture' AND code_value = '01')
GROUP BY m.member_id, m.member_name
ORDER BY total_sales DESC
"""

ORDER_TOTAL_DRIFT_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines), o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM l GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total,
       CAST(COALESCE(t.s, 0) AS DECIMAL(31,0)) AS line_total
FROM o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.total_amount IS DISTINCT FROM COALESCE(t.s, 0)
"""

PRODUCT_SEARCH_SQL = """
SELECT product_id, product_name, unit_price FROM shop_products
WHERE category_id = 3 AND is_published = true AND unit_price BETWEEN 1000 AND 5000
ORDER BY product_id
"""

MEMBER_RECENT_ORDERS_SQL = """
SELECT DISTINCT order_id, order_date, status, total_amount FROM shop_orders WHERE member_id = 1
ORDER BY order_date DESC, order_id DESC
"""

SALES_BY_PERIOD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, COUNT(*) AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(22,0)) AS total_amount
FROM o WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1 ORDER BY 1
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, product_name, stock_qty FROM shop_products
WHERE is_published = true AND stock_qty <= 5 ORDER BY stock_qty, product_id
"""

ORDERS_IN_MONTH_SQL = """
SELECT DISTINCT order_id, member_id, order_date FROM shop_orders
WHERE order_date >= DATE '2024-03-01' AND order_date < DATE '2024-04-01'
"""

ORDERS_OR_FILTER_SQL = """
SELECT DISTINCT order_id, order_date, status FROM shop_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' OR status = 'pending'
"""

EMAIL_CASE_INSENSITIVE_LOOKUP_SQL = """
SELECT member_id, email FROM shop_members
WHERE upper(email) = (SELECT upper(email) FROM shop_members WHERE member_id = 1)
"""

PRODUCT_NAME_CONTAINS_SQL = """
SELECT product_id, contains(product_name, 'kettle') AS contains_word,
       starts_with(product_name, 'eco ') AS has_prefix
FROM shop_products WHERE contains(product_name, 'kettle') OR starts_with(product_name, 'eco ')
"""

PRICE_SNAPSHOT_SQL = """
WITH ch AS (SELECT * FROM line_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY
  batch_id NULLS FIRST, changed_at NULLS FIRST, op NULLS FIRST, line_id NULLS FIRST, order_id NULLS FIRST,
  line_no NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) = 1),
i AS (SELECT change_id, line_id, product_id, quantity FROM ch WHERE op = 'insert')
SELECT i.change_id, i.line_id, i.product_id, i.quantity, p.unit_price AS catalogue_price,
       CAST(i.quantity * p.unit_price AS DECIMAL(21,0)) AS amount
FROM i JOIN shop_products p ON p.product_id = i.product_id WHERE p.unit_price IS NOT NULL
"""

SHOP_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'shop_categories' AS table_name, COUNT(*) AS row_count FROM shop_categories
  UNION ALL SELECT 'shop_members', COUNT(*) FROM shop_members
  UNION ALL SELECT 'shop_order_lines', COUNT(*) FROM shop_order_lines
  UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
  UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
) ORDER BY table_name
"""

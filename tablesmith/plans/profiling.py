"""Profiling jobs: column profiles, planner-style statistics, report selectivity and
list-column detection, used to choose layouts and to find schema problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.expressions import in_range
from tablesmith.operators.profile import list_columns, profile_columns, selectivity, statistics_estimate
from tablesmith.plans.shop import prefecture_names, unique_lines, unique_orders
from tablesmith.sources.tables import read_table

# The filters of the shop reports, as (name, predicate on an orders row with prefecture).
REPORT_PREDICATES = ["all", "member_1_since_2025", "q2_2025", "prefecture_01"]


def profile_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(read_table(spark, folder, "shop_orders"))


def column_statistics_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return statistics_estimate(read_table(spark, folder, "shop_order_lines"))


def profile_selectivity(orders: DataFrame, lines: DataFrame, members: DataFrame, codes: DataFrame) -> DataFrame:
    """Fraction of orders each report filter keeps and the lines those orders reach.

    Lines are counted per order (combined map-side) and joined once to the flagged
    orders; members of the prefecture are a semi-join flag, so orders are scanned once.
    """
    o = unique_orders(orders, ["member_id", "order_date"])
    region = members.join(prefecture_names(codes, "01"), "prefecture", "left_semi").select(
        "member_id").distinct().withColumn("_in_region", F.lit(True))
    per_order = unique_lines(lines, ["line_id", "order_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    flagged = (
        o.join(region, "member_id", "left").join(per_order, "order_id", "left")
        .select(
            F.lit(True).alias("all"),
            ((F.col("member_id") == 1) & (F.col("order_date") >= F.lit("2025-01-01").cast("date")))
            .alias("member_1_since_2025"),
            in_range("order_date", "2025-04-01", "2025-06-30").alias("q2_2025"),
            F.coalesce(F.col("_in_region"), F.lit(False)).alias("prefecture_01"),
            F.coalesce(F.col("_lines"), F.lit(0)).alias("_lines"),
        )
    )
    return selectivity(flagged, REPORT_PREDICATES, "_lines").select(
        "predicate", F.col("kept").alias("kept_orders"), F.col("total").alias("total_orders"), "fraction",
        F.col("reached").cast("bigint").alias("lines_reached"))


def profile_selectivity_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_selectivity(*[read_table(spark, folder, n) for n in
                                 ("shop_orders", "shop_order_lines", "shop_members", "code_values")])


def detect_multivalued_job(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table in ("book_orders_raw", "courses", "shop_products"):
        df = read_table(spark, folder, table)
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        part = list_columns(df, table, text)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- reference SQL (DuckDB dialect)

PROFILE_SELECTIVITY_SQL = """
WITH o AS (SELECT DISTINCT order_id, member_id, order_date FROM shop_orders),
l AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_order_lines) GROUP BY order_id),
r AS (SELECT DISTINCT member_id FROM shop_members WHERE prefecture IN
      (SELECT code_name FROM code_values WHERE code_type = 'prefecture' AND code_value = '01')),
f AS (SELECT o.*, COALESCE(l.n, 0) AS n, o.member_id IN (SELECT member_id FROM r) AS pref,
      o.member_id = 1 AND o.order_date >= DATE '2025-01-01' AS m1,
      o.order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AS q2
      FROM o LEFT JOIN l ON l.order_id = o.order_id)
SELECT 'all' AS predicate, COUNT(*) AS kept_orders, COUNT(*) AS total_orders, 1.0::DOUBLE AS fraction,
       CAST(SUM(n) AS BIGINT) AS lines_reached FROM f
UNION ALL SELECT 'member_1_since_2025', COUNT(*) FILTER (WHERE m1), COUNT(*), COUNT(*) FILTER (WHERE m1) / COUNT(*),
       CAST(COALESCE(SUM(n) FILTER (WHERE m1), 0) AS BIGINT) FROM f
UNION ALL SELECT 'q2_2025', COUNT(*) FILTER (WHERE q2), COUNT(*), COUNT(*) FILTER (WHERE q2) / COUNT(*),
       CAST(COALESCE(SUM(n) FILTER (WHERE q2), 0) AS BIGINT) FROM f
UNION ALL SELECT 'prefecture_01', COUNT(*) FILTER (WHERE pref), COUNT(*), COUNT(*) FILTER (WHERE pref) / COUNT(*),
       CAST(COALESCE(SUM(n) FILTER (WHERE pref), 0) AS BIGINT) FROM f
"""

_TEXT_COLUMNS = {
    "book_orders_raw": ["order_no", "customer_no", "customer_name", "customer_email", "pref_code", "pref_name",
                        "book_ids", "book_titles", "book_prices", "publisher_codes", "publisher_names"],
    "courses": ["course_id", "course_name", "instructor_name", "level_code", "category", "tags"],
    "shop_products": ["product_code", "product_name", "tags"],
}

DETECT_MULTIVALUED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) AS non_null, "
    f"COUNT(*) FILTER (WHERE contains({c}, ',')) / COUNT({c}) AS list_share, "
    f"CAST(MAX(len(string_split({c}, ','))) AS INT) AS max_items FROM {t}"
    for t, cols in _TEXT_COLUMNS.items() for c in cols)

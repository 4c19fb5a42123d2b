"""Streaming jobs over the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.summary import shares, summary_report
from tablesmith.plans.courses import category_summaries, valid_rating
from tablesmith.plans.shop import order_partials
from tablesmith.plans.summaries import MONTHLY_SUMMARY_REFRESH_SQL, refreshed_totals
from tablesmith.session import job_dir
from tablesmith.sources import releases, store
from tablesmith.sources.tables import read_table, read_tables, stream_table
from tablesmith.streaming.orders_ingest import ingest_orders
from tablesmith.streaming.running_totals import keep_totals
from tablesmith.streaming.summary_stream import maintain_summary


def as_stream(folder: str, table: str) -> str:
    """A pattern for the file of ``table``: a stream reads a folder or what a pattern matches, and the table can be either."""
    return f"{folder}/{table}.parque[t]"


def orders_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order file into a de-duplicated orders table and return the table."""
    out = job_dir(spark, "orders_stream_ingest", folder)
    ingest_orders(spark, as_stream(folder, "shop_orders"), f"{out}/orders", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/orders")


def stream_summary(spark: SparkSession, folder: str, feed: str, out: str) -> DataFrame:
    """Bring the monthly summary under ``out`` up to date with the change files in ``feed`` and return it.

    Called again after more files have arrived, it takes in only those. The raw lines in
    ``folder`` are those before any change and stay as they are.
    """
    lines, *parents = read_tables(spark, folder, "shop_order_lines", "shop_orders", "shop_products", "shop_categories")

    def refresh(totals, before, after, ids):
        return refreshed_totals(totals, lines, before, after, ids, tuple(parents))

    first = shares(order_partials(lines, *parents))
    maintain_summary(spark, feed, f"{out}/state", f"{out}/checkpoint", first, refresh).awaitTermination()
    return summary_report(store.read_current(spark, f"{out}/state/totals"))


def monthly_summary_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the line change feed as a stream and return the summary kept current by it."""
    return stream_summary(spark, folder, as_stream(folder, "line_changes"), job_dir(spark, "monthly_summary_stream", folder))


def stream_course_summaries(spark: SparkSession, courses: DataFrame, enrollments: str, reviews: str, out: str) -> DataFrame:
    """Take in the enrollments and reviews that have arrived (folders or patterns) and renew the summary columns under ``out``.

    Writes ``courses`` with ``enrollment_count`` and ``avg_rating``, and ``categories`` with ``enrollment_count`` and ``revenue``.
    Returns both as ``level``, ``name`` and their columns. The stream remembers which enrollments it has seen, so a copy counts once however late
    it comes. Called again after more files have arrived, it takes in only those.
    """

    def enrolled(batch: DataFrame) -> DataFrame:
        return batch.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollment_count"))

    def rated(batch: DataFrame) -> DataFrame:
        return batch.where(valid_rating()).groupBy("course_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))

    queries = [keep_totals(stream_table(spark, table, path).dropDuplicates(), f"{out}/{table}_totals", f"{out}/{table}_checkpoint", measure, "course_id")
               for table, path, measure in (("enrollments", enrollments, enrolled), ("course_reviews", reviews, rated))]
    for query in queries:
        query.awaitTermination()
    counts, ratings = (store.read_current(spark, f"{out}/{table}_totals") for table in ("enrollments", "course_reviews"))
    wide = courses.join(counts, "course_id", "left").join(ratings, "course_id", "left").select(
        *courses.columns, F.coalesce("enrollment_count", F.lit(0)).alias("enrollment_count"), (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))
    stored = releases.publish_together(f"{out}/tables", {"courses": wide, "categories": category_summaries(wide)})
    by_course = stored["courses"].select(F.lit("course").alias("level"), F.col("course_id").alias("name"), "enrollment_count",
                                         F.lit(None).cast("long").alias("revenue"), "avg_rating")
    return by_course.unionByName(stored["categories"].select(
        F.lit("category").alias("level"), F.col("category").alias("name"), "enrollment_count", "revenue", F.lit(None).cast("double").alias("avg_rating")))


def course_summary_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read enrollments and reviews as streams and return the summaries of courses and categories kept by them."""
    return stream_course_summaries(spark, read_table(spark, folder, "courses"), as_stream(folder, "enrollments"),
                                   as_stream(folder, "course_reviews"), job_dir(spark, "course_summary_stream", folder))


ORDERS_STREAM_INGEST_SQL = """
SELECT DISTINCT order_id, member_id, order_date, status, total_amount, created_at FROM shop_orders
"""

MONTHLY_SUMMARY_STREAM_SQL = MONTHLY_SUMMARY_REFRESH_SQL

COURSE_SUMMARY_STREAM_SQL = """
WITH e AS (SELECT course_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM enrollments) GROUP BY course_id),
r AS (SELECT course_id, AVG(rating) AS a FROM (SELECT DISTINCT * FROM course_reviews) WHERE rating BETWEEN 1 AND 5 GROUP BY course_id)
SELECT 'course' AS level, c.course_id AS name, COALESCE(e.n, 0) AS enrollment_count, CAST(NULL AS BIGINT) AS revenue, r.a AS avg_rating
FROM courses c LEFT JOIN e ON e.course_id = c.course_id LEFT JOIN r ON r.course_id = c.course_id
UNION ALL SELECT 'category', c.category, CAST(COALESCE(SUM(e.n), 0) AS BIGINT), CAST(COALESCE(SUM(e.n * c.price), 0) AS BIGINT), NULL
FROM courses c LEFT JOIN e ON e.course_id = c.course_id GROUP BY c.category
"""

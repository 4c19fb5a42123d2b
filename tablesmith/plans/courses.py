"""Course site jobs: listings with child aggregates, enrollment checks and appends,
repairs of the legacy schema (year shards, a score with two meanings, tag lists,
name keys) and stable keys.

Children (enrollments, reviews) are reduced to one row per course before they meet the
course table, so joining two children never multiplies rows, and each child moves
once, keyed by course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.constraints import code_violations, predicate_violations, unique_violations
from tablesmith.operators.keys import assign_serial, extend_key_map, fixed_width_codes
from tablesmith.operators.repair import list_to_bridge, merge_shards, split_column
from tablesmith.session import job_dir
from tablesmith.sources import releases, store
from tablesmith.sources.store import publish
from tablesmith.sources.tables import SPECS, read_table

ENROLLMENT_COLUMNS = SPECS["enrollments"].column_names


def valid_rating():
    """The review rule: a rating between 1 and 5."""
    return F.col("rating").between(1, 5)


def unique_enrollments(enrollments: DataFrame) -> DataFrame:
    """Enrollments, exact copies once."""
    return enrollments.dropDuplicates()


def enrollment_counts(enrollments: DataFrame) -> DataFrame:
    return unique_enrollments(enrollments).groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollment_count"))


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Number and mean of the valid ratings per course, exact copies of a review once.

    A hash stands for the columns that only tell copies apart, so comments are never shuffled.
    """
    valid = reviews.where(valid_rating()).select("course_id", "rating", "review_id", F.xxhash64(*reviews.columns).alias("_row")).distinct()
    return valid.groupBy("course_id").agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))


def with_child_summaries(courses: DataFrame, enrollments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Courses with enrollment count, valid review count and mean valid rating.

    Each child is aggregated per course first and then left-joined, so a course's rows
    never multiply; counts are 0 and the mean NULL when a child is absent. Children of
    unknown courses fall away in the left join.
    """
    return (
        courses.join(enrollment_counts(enrollments), "course_id", "left")
        .join(rating_stats(reviews), "course_id", "left")
        .withColumn("enrollment_count", F.coalesce("enrollment_count", F.lit(0)).cast("bigint"))
        .withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("bigint"))
    )


def category_summaries(courses: DataFrame) -> DataFrame:
    """``(category, enrollment_count, revenue)`` from courses that carry their ``enrollment_count``; revenue counts the price once per enrollment."""
    return courses.groupBy("category").agg(
        F.sum("enrollment_count").alias("enrollment_count"), F.coalesce(F.sum(F.col("enrollment_count") * F.col("price")), F.lit(0)).alias("revenue"))


def course_listing(courses: DataFrame, enrollments: DataFrame, reviews: DataFrame) -> DataFrame:
    return with_child_summaries(courses.select("course_id", "course_name"), enrollments, reviews).select(
        "course_id", "course_name", "enrollment_count", "avg_rating")


def user_course_history(enrollments: DataFrame, courses: DataFrame, user_name: str) -> DataFrame:
    mine = unique_enrollments(enrollments.where(F.col("user_name") == user_name))
    return mine.join(courses.select("course_id", "category", "course_name"), "course_id").select(
        "shard_year", "enrollment_id", "course_id", "category", "course_name", "progress_pct")


def course_category_revenue(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments and the sum of each enrollment's course price, per course category.

    Enrollments are counted per course first (map-side combined), so the join to the
    course catalogue sees one row per course rather than one per enrollment.
    """
    per_course = enrollment_counts(enrollments)
    return (
        per_course.join(courses.select("course_id", "category", "price"), "course_id")
        .groupBy("category")
        .agg(F.sum("enrollment_count").cast("bigint").alias("enrollment_count"),
             F.sum(F.col("enrollment_count") * F.col("price")).cast("bigint").alias("revenue"))
    )


def enrollment_batch_violations(batch: DataFrame, stored: DataFrame, courses: DataFrame) -> DataFrame:
    """``(shard_year, enrollment_id, reason)`` for each batch row breaking a constraint.

    Checks: required columns, the course reference, progress between 0 and 100, and the
    unique (user_name, course_id) pair against the other batch rows and the stored table.
    """
    key = ["shard_year", "enrollment_id"]
    pair = ["user_name", "course_id"]
    nulls = batch.select(*key, F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit("null_" + c)) for c in ("user_name", "course_id", "enrolled_at")
    ])).alias("reason")).where(F.col("reason").isNotNull())
    missing = (batch.where(F.col("course_id").isNotNull())
               .join(courses.select("course_id"), "course_id", "left_anti")
               .select(*key, F.lit("missing_course").alias("reason")))
    progress = predicate_violations(batch, F.col("progress_pct").between(0, 100), key).withColumn(
        "reason", F.lit("bad_progress"))
    in_batch = unique_violations(batch, pair, "_n").select(*pair)
    in_store = stored.select(*pair).dropna().dropDuplicates()
    dup_pairs = in_batch.unionByName(in_store).dropDuplicates()
    dups = batch.join(dup_pairs, pair, "left_semi").select(*key, F.lit("duplicate_pair").alias("reason"))
    return nulls.unionByName(missing).unionByName(progress).unionByName(dups)


# ---------------------------------------------------------------- jobs over a folder

def _read(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def course_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return course_listing(*_read(spark, folder, "courses", "enrollments", "course_reviews"))


def user_course_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_course_history(*_read(spark, folder, "enrollments", "courses"), "mifutsu_00000001")


def course_category_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return course_category_revenue(*_read(spark, folder, "enrollments", "courses"))


def course_summary_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the courses table widened by its child aggregates, and the categories with theirs; return the courses' new columns."""
    courses, enrollments, reviews = _read(spark, folder, "courses", "enrollments", "course_reviews")
    wide = with_child_summaries(courses, enrollments, reviews)
    stored = releases.publish_together(job_dir(spark, "course_summary_columns", folder), {"courses": wide, "categories": category_summaries(wide)})
    return stored["courses"].select("course_id", "enrollment_count", "review_count", "avg_rating")


def enrollment_validated_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the 2024 enrollments, then append the 2025 batch only if it passes every check.

    Returns the violations; when there are none the batch has been appended.
    """
    enrollments, courses = _read(spark, folder, "enrollments", "courses")
    root = job_dir(spark, "enrollment_validated_append", folder)
    releases.publish_together(root, {"enrollments": unique_enrollments(enrollments.where(F.col("shard_year") == 2024))})
    return append_if_valid(unique_enrollments(enrollments.where(F.col("shard_year") == 2025)), courses, root)


def append_if_valid(batch: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Add ``batch`` to the enrollments stored under ``root`` if it passes every check; return what it violates."""
    spark = batch.sparkSession
    violations = enrollment_batch_violations(batch, releases.read(spark, root, "enrollments"), courses)
    report = releases.publish_together(root, {"violations": violations})["violations"]
    if report.isEmpty():
        releases.make_current(spark, root, {"enrollments": releases.append(batch, root, "enrollments")})
    return report


def merge_enrollment_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    enrollments = read_table(spark, folder, "enrollments")
    shards = {year: enrollments.where(F.col("shard_year") == year).drop("shard_year") for year in (2024, 2025)}
    merged = merge_shards(shards, "shard_year").withColumn("shard_year", F.col("shard_year").cast("int"))
    merged = merged.select(*ENROLLMENT_COLUMNS).dropDuplicates()
    path = publish(merged, f"{job_dir(spark, 'merge_enrollment_shards', folder)}/enrollments")
    return spark.read.parquet(path)


def split_score_meaning_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = unique_enrollments(read_table(spark, folder, "enrollments"))
    split = split_column(rows, "score", {"mark": F.col("shard_year") == 2024,
                                         "satisfaction": F.col("shard_year") == 2025})
    return split.select("shard_year", "enrollment_id", "mark", "satisfaction")


def enrollment_serial_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = unique_enrollments(read_table(spark, folder, "enrollments")).select("enrolled_at", "shard_year", "enrollment_id")
    numbered = assign_serial(rows, ["enrolled_at", "shard_year", "enrollment_id"], "new_id")
    return numbered.select("new_id", "shard_year", "enrollment_id")


def course_tag_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    bridge = list_to_bridge(read_table(spark, folder, "courses"), "course_id", "tags", "tag")
    path = publish(bridge, f"{job_dir(spark, 'course_tag_bridge', folder)}/course_tags")
    return spark.read.parquet(path)


def rekey_instructors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the instructor name key by ``INST`` codes in an instructor table and courses."""
    courses = read_table(spark, folder, "courses")
    out = job_dir(spark, "rekey_instructors", folder)
    keys = assign_serial(courses.select("instructor_name").dropDuplicates(), ["instructor_name"], "_n")
    instructors = fixed_width_codes(keys, "_n", "INST", 4, "instructor_code").select("instructor_code", "instructor_name")
    instructors = spark.read.parquet(publish(instructors, f"{out}/instructors"))
    rekeyed = courses.join(instructors, "instructor_name")
    publish(rekeyed.drop("instructor_name"), f"{out}/courses")
    return rekeyed.select("course_id", "instructor_name", "instructor_code")


def course_surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored course key map with new course ids; existing keys never change."""
    table = f"{job_dir(spark, 'course_surrogate_key', folder)}/course_keys"
    existing = store.read_current(spark, table) if store.current_path(spark, table) else None
    key_map = extend_key_map(read_table(spark, folder, "courses"), ["course_id"], existing, "course_key")
    return spark.read.parquet(publish(key_map, table)).select("course_id", "course_key")


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = unique_enrollments(read_table(spark, folder, "enrollments"))
    return unique_violations(rows, ["user_name", "course_id"], "enrollment_count")


def check_predicate_job(spark: SparkSession, folder: str) -> DataFrame:
    return predicate_violations(read_table(spark, folder, "course_reviews"), valid_rating(), ["review_id", "rating"])


def check_code_reference_job(spark: SparkSession, folder: str) -> DataFrame:
    courses, codes = _read(spark, folder, "courses", "code_values")
    return code_violations(courses, "course_id", "level_code", codes, "level")


def detect_double_meaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Range of the score column per yearly shard."""
    rows = unique_enrollments(read_table(spark, folder, "enrollments"))
    return rows.groupBy("shard_year").agg(
        F.count("score").alias("scored_rows"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.count_distinct("score").alias("distinct_scores"))


# ------------------------------------------------------- reference SQL (DuckDB dialect)

COURSE_LISTING_SQL = """
WITH e AS (SELECT course_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM enrollments) GROUP BY course_id),
r AS (SELECT course_id, AVG(rating) AS a FROM (SELECT DISTINCT * FROM course_reviews)
      WHERE rating BETWEEN 1 AND 5 GROUP BY course_id)
SELECT c.course_id, c.course_name, COALESCE(e.n, 0) AS enrollment_count, r.a AS avg_rating
FROM courses c LEFT JOIN e ON e.course_id = c.course_id LEFT JOIN r ON r.course_id = c.course_id
"""

USER_COURSE_HISTORY_SQL = """
SELECT e.shard_year, e.enrollment_id, e.course_id, c.category, c.course_name, e.progress_pct
FROM (SELECT DISTINCT * FROM enrollments) e JOIN courses c ON c.course_id = e.course_id
WHERE e.user_name = 'mifutsu_00000001'
"""

COURSE_CATEGORY_REVENUE_SQL = """
SELECT c.category, COUNT(*) AS enrollment_count, CAST(SUM(c.price) AS BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM enrollments) e JOIN courses c ON c.course_id = e.course_id
GROUP BY c.category
"""

COURSE_SUMMARY_COLUMNS_SQL = """
WITH e AS (SELECT course_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM enrollments) GROUP BY course_id),
r AS (SELECT course_id, COUNT(*) AS k, AVG(rating) AS a FROM (SELECT DISTINCT * FROM course_reviews)
      WHERE rating BETWEEN 1 AND 5 GROUP BY course_id)
SELECT c.course_id, COALESCE(e.n, 0) AS enrollment_count, COALESCE(r.k, 0) AS review_count, r.a AS avg_rating
FROM courses c LEFT JOIN e ON e.course_id = c.course_id LEFT JOIN r ON r.course_id = c.course_id
"""

ENROLLMENT_VALIDATED_APPEND_SQL = """
WITH b AS (SELECT DISTINCT * FROM enrollments WHERE shard_year = 2025),
s AS (SELECT DISTINCT * FROM enrollments WHERE shard_year = 2024),
pairs AS (SELECT user_name, course_id FROM b GROUP BY ALL HAVING COUNT(*) > 1
          UNION SELECT user_name, course_id FROM s)
SELECT shard_year, enrollment_id, 'null_user_name' AS reason FROM b WHERE user_name IS NULL
UNION ALL SELECT shard_year, enrollment_id, 'null_course_id' FROM b WHERE course_id IS NULL
UNION ALL SELECT shard_year, enrollment_id, 'null_enrolled_at' FROM b WHERE enrolled_at IS NULL
UNION ALL SELECT shard_year, enrollment_id, 'missing_course' FROM b
          WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
UNION ALL SELECT shard_year, enrollment_id, 'bad_progress' FROM b WHERE progress_pct NOT BETWEEN 0 AND 100
UNION ALL SELECT shard_year, enrollment_id, 'duplicate_pair' FROM b
          WHERE (user_name, course_id) IN (SELECT (user_name, course_id) FROM pairs)
"""

MERGE_ENROLLMENT_SHARDS_SQL = """
SELECT DISTINCT shard_year, enrollment_id, user_name, course_id, enrolled_at, progress_pct, score
FROM enrollments WHERE shard_year IN (2024, 2025)
"""

SPLIT_SCORE_MEANING_SQL = """
SELECT shard_year, enrollment_id, CASE WHEN shard_year = 2024 THEN score END AS mark,
       CASE WHEN shard_year = 2025 THEN score END AS satisfaction
FROM (SELECT DISTINCT * FROM enrollments)
"""

ENROLLMENT_SERIAL_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY enrolled_at, shard_year, enrollment_id) AS new_id, shard_year, enrollment_id
FROM (SELECT DISTINCT * FROM enrollments)
"""

COURSE_TAG_BRIDGE_SQL = """
SELECT DISTINCT course_id, tag FROM (
  SELECT course_id, regexp_replace(unnest(string_split(tags, ',')), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS tag
  FROM courses WHERE tags IS NOT NULL) WHERE tag <> ''
"""

CHECK_UNIQUE_SQL = """
SELECT user_name, course_id, COUNT(*) AS enrollment_count FROM (SELECT DISTINCT * FROM enrollments)
WHERE user_name IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
"""

CHECK_PREDICATE_SQL = "SELECT review_id, rating FROM course_reviews WHERE rating NOT BETWEEN 1 AND 5"

CHECK_CODE_REFERENCE_SQL = """
SELECT course_id, level_code FROM courses WHERE level_code IS NOT NULL
AND level_code NOT IN (SELECT code_value FROM code_values WHERE code_type = 'level')
"""

DETECT_DOUBLE_MEANING_SQL = """
SELECT shard_year, COUNT(score) AS scored_rows, MIN(score) AS min_score, MAX(score) AS max_score,
       COUNT(DISTINCT score) AS distinct_scores
FROM (SELECT DISTINCT * FROM enrollments) GROUP BY shard_year
"""

"""Legacy schemas moved into their repaired form in one run each.

All new tables of a run become current together. Rows that the new schema has no place for are kept beside them, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import unicode_trim
from tablesmith.operators.keys import assign_serial, extend_key_map, fixed_width_codes
from tablesmith.operators.repair import list_to_bridge, split_column
from tablesmith.operators.reshape import columns_to_rows
from tablesmith.plans.staff import CHOICES, division_of
from tablesmith.session import job_dir
from tablesmith.sources import releases
from tablesmith.sources.tables import read_tables


def _codes(codes: DataFrame, code_type: str, column: str) -> DataFrame:
    """The codes of one type, each once with its first name."""
    return codes.where(F.col("code_type") == code_type).groupBy(F.col("code_value").alias(column)).agg(F.min("code_name").alias("name"))


def migrate_course_site(courses: DataFrame, enrollments: DataFrame, codes: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write instructors, levels, course tags, courses and enrollments, which refer to each other by code.

    A course whose level is unknown keeps its place without one (``lost_levels``); enrollments of unknown courses go
    to ``rejected_enrollments``.
    """
    courses, rows = courses.dropDuplicates(), enrollments.dropDuplicates()
    names = assign_serial(courses.select("instructor_name").distinct(), ["instructor_name"], "_number")
    instructors = fixed_width_codes(names, "_number", "INST", 4, "instructor_code").drop("_number")
    levels = _codes(codes, "level", "level_code")
    resolved = courses.join(levels.select(F.col("level_code").alias("_level")), F.col("level_code") == F.col("_level"), "left")
    ids = courses.select("course_id")
    numbered = assign_serial(rows.join(ids, "course_id", "left_semi"), ["enrolled_at", "shard_year", "enrollment_id"], "new_id")
    return releases.publish_together(root, {
        "instructors": instructors,
        "levels": levels,
        "course_tags": list_to_bridge(courses, "course_id", "tags", "tag"),
        "courses": resolved.join(instructors, "instructor_name").select(
            "course_id", "course_name", "instructor_code", F.col("_level").alias("level_code"), "category", "price", "created_at"),
        "enrollments": split_column(numbered, "score", {
            "mark": F.col("shard_year") == 2024, "satisfaction": F.col("shard_year") == 2025}).drop("score"),
        "lost_levels": resolved.where("level_code is not null and _level is null").select("course_id", "level_code"),
        "rejected_enrollments": rows.join(ids, "course_id", "left_anti"),
    })


def course_site_migrate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the course site and join the new tables back, one row per migrated enrollment."""
    t = migrate_course_site(*read_tables(spark, folder, "courses", "enrollments", "code_values"), job_dir(spark, "course_site_migrate", folder))
    tags = t["course_tags"].groupBy("course_id").agg(F.count(F.lit(1)).alias("tag_count"))
    courses = t["courses"].join(t["instructors"], "instructor_code").join(tags, "course_id", "left")
    return t["enrollments"].join(courses, "course_id").select(
        "shard_year", "enrollment_id", "user_name", "course_id", "instructor_name", "level_code",
        F.coalesce("tag_count", F.lit(0)).alias("tag_count"), "mark", "satisfaction")


def migrate_staff_register(staff: DataFrame, codes: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write divisions, departments, employees and transfer choices, which refer to departments by a numeric key.

    A department keeps the key that an earlier run gave it. ``rejected`` lists employees without a department, all
    choices of theirs, choices that name none, and the rest of a request whose first choice is missing, as ``emp_code``,
    ``priority`` (NULL for the employee), ``value`` and ``reason``. A manager who was not migrated is lost (``lost_managers``).
    """
    spark = staff.sparkSession
    divisions, names = _codes(codes, "division", "division_code"), _codes(codes, "dept", "dept_code")
    existing = releases.read(spark, root, "departments") if releases.exists(spark, root, "departments") else None
    keys = extend_key_map(names, ["dept_code"], existing, "dept_key")
    known = divisions.select(F.col("division_code").alias("_division"))
    departments = names.join(keys, "dept_code").join(known, division_of("dept_code") == F.col("_division"), "left").select(
        "dept_key", "dept_code", F.col("_division").alias("division_code"), "name")
    dept = keys.select("dept_key", F.col("dept_code").alias("_dept"))

    clean = staff.dropDuplicates().withColumns({c: F.upper(unicode_trim(c)) for c in ("dept_code", *CHOICES)})
    placed = clean.join(dept, F.col("dept_code") == F.col("_dept"), "left").drop("_dept")
    migrated = placed.where("dept_key is not null")
    managers = migrated.select(F.col("emp_code").alias("_manager"))
    employees = migrated.join(managers, F.col("manager_code") == F.col("_manager"), "left")

    choices = columns_to_rows(clean, "emp_code", CHOICES, "priority", "value").join(dept, F.col("value") == F.col("_dept"), "left")
    first = choices.where("priority = 1 and dept_key is not null").select("emp_code", F.lit(True).alias("_first"))
    judged = choices.join(first, "emp_code", "left").join(migrated.select("emp_code", F.lit(True).alias("_migrated")), "emp_code", "left")
    reason = F.when(F.col("_migrated").isNull(), "employee_rejected").when(F.col("dept_key").isNull(), "unknown_department").when(F.col("_first").isNull(), "missing_first_choice")
    judged = judged.withColumn("reason", reason)
    homeless = placed.where("dept_key is null").select("emp_code", F.lit(None).cast("int").alias("priority"), F.col("dept_code").alias("value"), F.lit("unknown_department").alias("reason"))
    return releases.publish_together(root, {
        "divisions": divisions,
        "departments": departments,
        "employees": employees.select("emp_code", "emp_name", "dept_key", F.col("_manager").alias("manager_code"), "hire_date", "salary"),
        "transfer_choices": judged.where("reason is null").select("emp_code", "priority", "dept_key"),
        "rejected": homeless.unionByName(judged.where("reason is not null").select("emp_code", "priority", "value", "reason")),
        "lost_managers": employees.where("manager_code is not null and _manager is null").select("emp_code", "manager_code"),
    })


def staff_register_migrate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the staff register and join the new tables back, one row per migrated employee."""
    t = migrate_staff_register(*read_tables(spark, folder, "staff", "code_values"), job_dir(spark, "staff_register_migrate", folder))
    dept = t["departments"].select("dept_key", "dept_code", "division_code")
    choices = t["transfer_choices"].join(dept, "dept_key").groupBy("emp_code").agg(
        F.max(F.when(F.col("priority") == 1, F.col("dept_code"))).alias("first_choice"), F.count(F.lit(1)).alias("choice_count"))
    return t["employees"].join(dept, "dept_key").join(choices, "emp_code", "left").select(
        "emp_code", "dept_code", "division_code", "manager_code", "first_choice", F.coalesce("choice_count", F.lit(0)).alias("choice_count"))


# ------------------------------------------------------- reference SQL (DuckDB dialect)

COURSE_SITE_MIGRATE_SQL = """
WITH t AS (SELECT course_id, COUNT(DISTINCT tag) AS tag_count FROM (
  SELECT course_id, lower(regexp_replace(unnest(string_split(tags, ',')), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS tag FROM courses)
  WHERE tag <> '' GROUP BY course_id)
SELECT e.shard_year, e.enrollment_id, e.user_name, e.course_id, c.instructor_name,
       CASE WHEN c.level_code IN (SELECT code_value FROM code_values WHERE code_type = 'level') THEN c.level_code END AS level_code,
       COALESCE(t.tag_count, 0) AS tag_count,
       CASE WHEN e.shard_year = 2024 THEN e.score END AS mark, CASE WHEN e.shard_year = 2025 THEN e.score END AS satisfaction
FROM (SELECT DISTINCT * FROM enrollments) e JOIN (SELECT DISTINCT * FROM courses) c ON c.course_id = e.course_id
LEFT JOIN t ON t.course_id = e.course_id
"""

STAFF_REGISTER_MIGRATE_SQL = """
WITH d AS (SELECT DISTINCT code_value AS code FROM code_values WHERE code_type = 'dept'),
s AS (SELECT DISTINCT emp_code, manager_code, upper(regexp_replace(dept_code, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS dept_code,
  upper(regexp_replace(choice_1, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS c1,
  upper(regexp_replace(choice_2, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS c2,
  upper(regexp_replace(choice_3, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS c3 FROM staff),
m AS (SELECT * FROM s WHERE dept_code IN (SELECT code FROM d))
SELECT emp_code, dept_code,
  (SELECT MIN(code_value) FROM code_values WHERE code_type = 'division'
    AND code_value = 'V' || CAST(ceil(TRY_CAST(substr(dept_code, 2) AS INT) / 6.0) AS INT)) AS division_code,
  CASE WHEN manager_code IN (SELECT emp_code FROM m) THEN manager_code END AS manager_code,
  CASE WHEN c1 IN (SELECT code FROM d) THEN c1 END AS first_choice,
  CASE WHEN c1 IN (SELECT code FROM d) THEN 1 + CAST(COALESCE(c2 IN (SELECT code FROM d), false) AS INT)
    + CAST(COALESCE(c3 IN (SELECT code FROM d), false) AS INT) ELSE 0 END AS choice_count
FROM m
"""

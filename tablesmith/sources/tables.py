"""Declared schemas of the raw input tables and typed reads.

Each raw table arrives as one Parquet file ``<folder>/<name>.parquet``. Reading with a
declared schema (instead of inferring one) pins the column types a load expects, and
keeps the scan's ``ReadSchema`` down to the columns a job actually selects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
    "bool": T.BooleanType(),
    "money10": T.DecimalType(10, 0),
    "money12": T.DecimalType(12, 0),
}


@dataclass(frozen=True)
class TableSpec:
    """Columns, required columns, key, references and text limits of one table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "shop_categories",
            (("category_id", "long"), ("category_code", "string"), ("category_name", "string"),
             ("parent_id", "long")),
            key=("category_id",),
            references=(("parent_id", "shop_categories", "category_id"),),
            max_length={"category_name": 50},
        ),
        TableSpec(
            "shop_products",
            (("product_id", "long"), ("product_code", "string"), ("product_name", "string"),
             ("category_id", "long"), ("unit_price", "money10"), ("stock_qty", "int"),
             ("is_published", "bool"), ("tags", "string"), ("created_at", "ts")),
            key=("product_id",),
            required=("category_id", "unit_price"),
            references=(("category_id", "shop_categories", "category_id"),),
            max_length={"product_name": 200},
        ),
        TableSpec(
            "shop_members",
            (("member_id", "long"), ("member_name", "string"), ("email", "string"),
             ("prefecture", "string"), ("created_at", "ts")),
            key=("member_id",),
            max_length={"member_name": 100, "email": 200},
        ),
        TableSpec(
            "shop_orders",
            (("order_id", "long"), ("member_id", "long"), ("order_date", "date"),
             ("status", "string"), ("total_amount", "money12"), ("created_at", "ts")),
            key=("order_id",),
            required=("member_id", "order_date"),
            references=(("member_id", "shop_members", "member_id"),),
        ),
        TableSpec(
            "shop_order_lines",
            (("line_id", "long"), ("order_id", "long"), ("line_no", "int"),
             ("product_id", "long"), ("quantity", "int"), ("unit_price", "money10")),
            key=("line_id",),
            required=("order_id", "product_id", "quantity", "unit_price"),
            references=(("order_id", "shop_orders", "order_id"),
                        ("product_id", "shop_products", "product_id")),
        ),
        TableSpec(
            "line_changes",
            (("change_id", "long"), ("batch_id", "int"), ("changed_at", "ts"), ("op", "string"),
             ("line_id", "long"), ("order_id", "long"), ("line_no", "int"),
             ("product_id", "long"), ("quantity", "int"), ("unit_price", "money10")),
            key=("change_id",),
        ),
        TableSpec(
            "book_orders_raw",
            (("order_no", "string"), ("order_date", "date"), ("customer_no", "string"),
             ("customer_name", "string"), ("customer_email", "string"), ("pref_code", "string"),
             ("pref_name", "string"), ("book_ids", "string"), ("book_titles", "string"),
             ("book_prices", "string"), ("publisher_codes", "string"),
             ("publisher_names", "string")),
        ),
        TableSpec(
            "courses",
            (("course_id", "string"), ("course_name", "string"), ("instructor_name", "string"),
             ("level_code", "string"), ("category", "string"), ("tags", "string"),
             ("price", "int"), ("created_at", "ts")),
            key=("course_id",),
            max_length={"course_name": 200, "instructor_name": 100, "tags": 500},
        ),
        TableSpec(
            "enrollments",
            (("shard_year", "int"), ("enrollment_id", "long"), ("user_name", "string"),
             ("course_id", "string"), ("enrolled_at", "ts"), ("progress_pct", "int"),
             ("score", "int")),
            key=("shard_year", "enrollment_id"),
            required=("user_name", "course_id", "enrolled_at"),
            references=(("course_id", "courses", "course_id"),),
        ),
        TableSpec(
            "course_reviews",
            (("review_id", "long"), ("user_name", "string"), ("course_id", "string"),
             ("rating", "int"), ("comment", "string"), ("created_at", "ts")),
            key=("review_id",),
        ),
        TableSpec(
            "staff",
            (("emp_code", "string"), ("emp_name", "string"), ("dept_code", "string"),
             ("manager_code", "string"), ("hire_date", "date"), ("salary", "int"),
             ("choice_1", "string"), ("choice_2", "string"), ("choice_3", "string")),
            key=("emp_code",),
        ),
        TableSpec(
            "code_values",
            (("code_type", "string"), ("code_value", "string"), ("code_name", "string")),
            key=("code_type", "code_value"),
        ),
    ]
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def stream_table(spark: SparkSession, name: str, path: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The rows of raw table ``name`` as they arrive in ``path`` (a folder or a pattern).

    A batch takes the waiting files up to ``bytes_per_batch``, at least one. Every batch has a fixed cost, so their number follows
    the amount of data and not the number of files it came in.
    """
    return spark.readStream.schema(SPECS[name].schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Exact copies once.

    Copies are first collapsed inside each task (partial aggregation) and only then
    shuffled, so even a row copied into a third of the table moves once per task.

    Name the ``key`` of a large table: nearly all of its rows differ, so a task that reads a
    large part of it would hold them all without finding copies. Rows are then dealt by ``key``
    first, and a task holds its share of the keys.
    """
    return (df.repartition(key) if key else df).dropDuplicates()

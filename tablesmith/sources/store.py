"""Versioned Parquet tables.

Parquet folders cannot be updated in place, and overwriting a folder while a job reads
it empties it. A table here is a folder of versions ``v00000001``, ``v00000002`` ...;
a write always goes to a new version, and Spark writes ``_SUCCESS`` into it only when
the job commits. Readers take the newest committed version, so they never see a
half-written one, and a failed write leaves the previous version current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return fs.exists(jpath)


def _versions(spark: SparkSession, table: str, committed: bool) -> list[int]:
    fs, jpath = filesystem(spark, table)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if not committed or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed versions of ``table``, oldest first."""
    return _versions(spark, table, committed=True)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:08d}"


def current_path(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return version_path(table, versions[-1]) if versions else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    path = current_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)


def publish(
    df: DataFrame,
    table: str,
    *,
    version: int | None = None,
    partition_by: list[str] | None = None,
    writer: Callable | None = None,
) -> str:
    """Write ``df`` as a new version of ``table`` and return its path.

    ``version`` pins the number (a stream names versions by batch id so that a replayed
    batch rewrites its own version instead of adding one); by default it is one past
    the newest existing version. ``writer`` may shape the ``DataFrameWriter`` (sort
    order, options) before it writes.
    """
    spark = df.sparkSession
    mode = "overwrite"
    if version is None:
        # past every folder, committed or not: a failed write is never overwritten
        existing = _versions(spark, table, committed=False)
        version = (existing[-1] if existing else 0) + 1
        mode = "errorifexists"
    path = version_path(table, version)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if writer is not None:
        w = writer(w)
    w.parquet(path)
    return path

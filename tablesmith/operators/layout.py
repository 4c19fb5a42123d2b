"""Data layouts that let Spark skip data: the columnar counterpart of indexes.

A layout rewrites a table without changing its rows. Range clustering writes files
whose key ranges do not overlap and sorts inside each, so Parquet min/max statistics
let a lookup skip whole files and row groups; bucketing co-locates two tables on a
join key so the join reads them without a shuffle; partitioning gives each value its
own folder for partition pruning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources import store

TARGET_FILE_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the input files: the ``binaryFile`` source lists them (in
    parallel when there are many) and only their ``length`` is summed, no content read."""
    if not paths:
        return 0
    files = spark.read.format("binaryFile").load(paths).select("length")
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def file_count(spark: SparkSession, df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files to write for ``df``: its input size over the target file size, and at least
    the cluster's default parallelism so every core writes."""
    size = input_bytes(spark, df.inputFiles())
    return max(math.ceil(size / target_bytes), spark.sparkContext.defaultParallelism, 1)


def cluster(df: DataFrame, columns: list[str], table: str, files: int | None = None,
            bloom: str | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``columns`` as a new version of ``table``.

    ``bloom`` names a column that also gets a Parquet Bloom filter, which helps equality
    lookups of values that fall inside a file's min/max range without being present.
    """
    spark = df.sparkSession
    n = files or file_count(spark, df)
    laid = df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)

    def options(w):
        return w.option(f"parquet.bloom.filter.enabled#{bloom}", "true") if bloom else w

    return store.publish(laid, table, writer=options)


def partition(df: DataFrame, column: str, table: str) -> str:
    """Write ``df`` with one folder per value of ``column`` (a new version of ``table``).

    Rows are first shuffled by the partition value so each folder gets few files; adaptive execution
    divides a large one among several tasks.
    """
    return store.publish(df.hint("rebalance", column), table, partition_by=[column])


def bucket(df: DataFrame, key: str, buckets: int, name: str, path: str) -> DataFrame:
    """Save ``df`` as catalog table ``name`` at ``path``, bucketed and sorted by ``key``.

    Two tables bucketed alike on the same key are joined bucket by bucket, without an
    exchange of data. Rows are first shuffled by bucket, which gives one file for each.
    """
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)

"""Reading the text tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import shared_dir
from tablesmith.sources.store import filesystem

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    The plan behind it is cut, and a lost executor costs no recomputation of it.
    """
    return stored_at(df, new_folder(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as a struct ``doc``, with a number of its own in ``row``.

    Rows read from Parquet files are numbered by file and place, which costs no copy of them; others are stored first.
    """
    try:
        placed = df.select(F.struct(*df.columns).alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return numbered(stored(df, "numbered"))
    # one row for each file
    files = placed.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("number"))
    return placed.join(F.broadcast(files), "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row"))


#: Most marks that :func:`likely_in` hands to every task, 64 to a row of 16 bytes.
MOST_MARKS = 1 << 24


def likely_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` (a long) is in ``chosen``, and a few others: those whose key has the same mark as a chosen one.

    A join with ``chosen`` after it gives the same rows as without it, but need not shuffle the texts of all others.
    """
    marks = min(MOST_MARKS, 64 * (1 + chosen.count() // 4))
    mark = F.pmod(F.xxhash64(key), F.lit(marks))
    place, bit = F.shiftright(mark, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    marked = chosen.select(place.alias("_place"), bit.alias("_bit")).groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(marked), (place == F.col("_place")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


_made: list[str] = []


def new_folder(spark: SparkSession, name: str, lasting: bool = False) -> str:
    """A path for a folder of its own under the shared folder; a ``lasting`` one outlives :func:`intermediates_removed`."""
    path = f"{shared_dir(spark)}/tablesmith-llm/{name}-{uuid.uuid4().hex}"
    if not lasting:
        _made.append(path)
    return path


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove at the end the folders that :func:`new_folder` named meanwhile."""
    before = len(_made)
    yield
    for path in _made[before:]:
        fs, folder = filesystem(spark, path)
        fs.delete(folder, True)
    del _made[before:]


def in_fold(doc_id: str, folds: int, remainder: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id as text.

    A missing id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == remainder

"""Labelled training texts for classifiers, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(``doc_id``, ``text``, ``label`` 0 or 1) of the documents that ``labels`` marks.

    NULL ids and labels are left out; an id marked more than once counts with its lower label.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    marks = marks.groupBy(F.col("doc_id").alias("_id")).agg(F.min(label).cast("int").alias("label"))
    return docs.select("doc_id", "text").join(marks, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def about(rows: DataFrame, most: int) -> DataFrame:
    """All of ``rows``, or about ``most`` of them chosen by a hash of ``doc_id``, the same in each run."""
    share = most / max(rows.select("doc_id").count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

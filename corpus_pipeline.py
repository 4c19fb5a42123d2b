"""From raw documents to token records for training, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; the last
returns the index of the records. ``folder`` has the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import decontamination, mixing, neardup, quality, records, tables


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, learned from the labelled ones.

    Each row is judged by its text alone; an empty or NULL text gets the score of the model's bias.
    """
    return quality.accepted(docs, quality.train(docs, tables.read(spark, folder, "labels"), "quality"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the row with the smallest id; a missing id counts as smallest.

    Repeated rows are near-duplicates of each other. A row with an empty or NULL text is like no other and stays.
    """
    rows = tables.numbered(docs)
    groups = neardup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    least = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("kept"))
    return rows.join(least.select("kept.row"), "row", "left_semi").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a benchmark item; a row with an empty or NULL text has none."""
    return decontamination.clean(docs, tables.read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, as often as their source's target asks for.

    Rows are placed one by one, whether or not they share an id; a NULL source is a source, and a text without words may be placed or left out.
    """
    rows = tables.numbered(docs)
    placed = mixing.document_positions(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), kept=("row",))
    copies = placed.select("row", F.explode("positions").alias("position"))
    return rows.join(copies, "row").orderBy("position", "doc.doc_id", "row").select("doc.*")


def token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token records of the documents in the order of their files, with the checksum of each as read back."""
    out = tables.new_folder(spark, "corpus", lasting=True)
    ordered = docs.select("doc_id", "text", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"))
    records.write_tokens(ordered, records.vocabulary_file(), out, order=("file", "row"))
    return records.read_checksums(spark, out)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token records", token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result of each is written before the next reads it.

    What a stage wrote on its way is removed as soon as its result is stored.
    """
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        result = tables.new_folder(spark, name.replace(" ", "-"), lasting=True)
        with tables.intermediates_removed(spark):
            docs = tables.stored_at(stage(spark, docs, folder), result)
    return docs

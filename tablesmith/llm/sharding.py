"""Shards of near-equal size by sampled splitters and range partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import tables
from tablesmith.llm.ranges import LOWEST, range_of, splitters

BYTES_LAW = "bytes"


def range_shards(rows: DataFrame, shards: int, ranges_per_shard: int = 8) -> DataFrame:
    """Place ``rows`` (``key`` long, ``size`` positive long, any further columns) into contiguous shards.

    Splitters drawn in proportion to size cut the keys into ranges; a range that came out
    at more than twice its fair size (one key on very many rows, or an unlucky draw) is
    subdivided by a hash of the whole row. The exact totals of the ranges then say where each shard begins,
    so shard sizes differ from an equal share by one record at most. Adds ``shard`` and ``slot`` (0, 1, 2...
    within the shard). A NULL key sorts first; equal rows are interchangeable; an empty
    table gives no rows. Columns named like the added ones are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(*own, F.coalesce("key", F.lit(LOWEST)).alias("_key"), F.xxhash64(*own).alias("_row"))
    ranges = shards * ranges_per_shard
    ranged = keyed.withColumn("_range", range_of(F.col("_key"), splitters(keyed, "_key", "size", ranges)))
    totals = ranged.groupBy("_range").agg(F.sum("size").alias("range_size"))
    total = totals.agg(F.sum("range_size")).first()[0] or 1
    fair = total / ranges
    # at most 2 * ranges parts in all, as each further part stands for a fair share of the bytes
    parts = totals.select(
        "_range", F.when(F.col("range_size") > 2 * fair, F.ceil(F.col("range_size") / fair)).otherwise(1).alias("_parts")
    )
    split = ranged.join(F.broadcast(parts), "_range").withColumn("_part", F.pmod(F.col("_row"), F.col("_parts")))
    cells = split.groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        "_range",
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
    )
    inside = Window.partitionBy("_range", "_part").orderBy("_key", "_row")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        split.join(F.broadcast(starts), ["_range", "_part"])
        .withColumn("_middle", F.col("_start") + F.sum("size").over(running) - F.col("size") / 2)
        .withColumn("_index", F.col("_first") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.least(F.floor(F.col("_middle") * shards / total), F.lit(shards - 1)).cast("int"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_shard_first"))
    return placed.join(F.broadcast(firsts), "shard").select(*own, "shard", (F.col("_index") - F.col("_shard_first")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write whole documents (``doc_id``, ``text`` and any other columns) as one folder per shard, sorted by slot."""
    sized = docs.withColumns({"key": F.col("doc_id").cast("long"), "size": text_bytes()})
    placed = range_shards(sized, shards)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def text_bytes():
    """UTF-8 bytes of the text and one for its end, so that empty documents count too."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each with its place in the shard."""
    docs = tables.read(spark, folder, "documents")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("key"),
        text_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = range_shards(tables.stored(rows, "sizes"), 16)
    return placed.select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit(BYTES_LAW).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

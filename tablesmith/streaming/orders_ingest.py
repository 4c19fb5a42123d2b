"""Ingest the order feed as a stream into a de-duplicated orders table.

The stream drops copies with ``dropDuplicates(["order_id"])``, whose state store keeps
the order ids already written, so each micro-batch costs lookups for its own rows
rather than a scan of the table. There is no watermark: late rows (created long after
their order date) are ordinary rows and are kept, and a copy is recognised however late
it comes. The Parquet file sink is exactly-once: it records committed files in its
metadata log, which readers of the table follow, and Spark's checkpoint records the
files read and the state, so a restart resumes without losing or duplicating rows.

For large id sets, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so the state lives on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablesmith.sources.tables import stream_table


def ingest_orders(spark: SparkSession, source_dir: str, target: str, checkpoint: str, available_now: bool = True):
    """Start the stream from the order files in ``source_dir`` (a folder or a pattern) into ``target``.

    With ``available_now`` the query processes what is there and stops; the caller awaits it.
    """
    stream = stream_table(spark, "shop_orders", source_dir).dropDuplicates(["order_id"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

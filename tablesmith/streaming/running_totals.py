"""Totals by key that grow with a stream.

Each batch is reduced to one row per key and added to the totals before it, so a batch writes one small table however
long the stream has run. Versions are numbered by batch: one that Spark replays after a failure writes the same again, or
finds its version committed and does nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.sources import store


def added(totals: DataFrame, more: DataFrame, key: str) -> DataFrame:
    """Both sets of totals as one row per key."""
    return totals.unionByName(more).groupBy(key).agg(*[F.sum(c).alias(c) for c in totals.columns if c != key])


def keep_totals(stream: DataFrame, table: str, checkpoint: str, measure: Callable[[DataFrame], DataFrame], key: str, available_now: bool = True):
    """Start adding ``measure(batch)``, one row per ``key`` with columns that add up, to ``table``; returns the running query."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        done = store.committed_versions(spark, table)
        if epoch + 1 in done:
            return
        own = measure(batch)
        earlier = [v for v in done if v <= epoch]
        if earlier:
            own = added(spark.read.schema(own.schema).parquet(store.version_path(table, earlier[-1])), own, key)
        store.publish(own, table, version=epoch + 1)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

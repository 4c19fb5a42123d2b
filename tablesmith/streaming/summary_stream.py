"""Keep a summary current as line changes arrive as a stream.

The state is two tables, and a batch writes only what it brings:

- ``changes``: the changes of each batch as delivered, one version per batch;
- ``totals``: the summary, small, one version per batch.

The winning change of a line follows from all changes so far whatever their order, so a
late change that wins updates its month, one that loses changes nothing, and a change
delivered again counts once. A batch compares the winners before and after it and passes
the lines that may differ to ``refresh``, which adds the difference to the summary.

Versions are numbered by batch. Batch ``e`` reads those before it and writes its own, so a
batch that Spark replays after a failure writes the same again, or finds its summary
committed and does nothing. Spark's checkpoint records which files each batch read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.summary import latest_changes
from tablesmith.sources import store
from tablesmith.sources.tables import stream_table

#: (totals, winning changes before, after, ids of the lines that may differ) -> totals
Refresh = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]


def summary_batch_handler(state: str, refresh: Refresh) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that updates the state under ``state``."""
    changes, totals = f"{state}/changes", f"{state}/totals"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epoch + 2 in store.committed_versions(spark, totals):
            return
        fresh = spark.read.parquet(store.publish(batch, changes, version=epoch + 1))
        earlier = [store.version_path(changes, v) for v in store.committed_versions(spark, changes) if v <= epoch]
        before = spark.read.parquet(*earlier) if earlier else fresh.limit(0)
        both = before.unionByName(fresh)
        # a change delivered again may name another line than at first
        ids = both.join(fresh.select("change_id"), "change_id", "left_semi").select("line_id").distinct()
        current = spark.read.parquet(store.version_path(totals, epoch + 1))
        store.publish(refresh(current, latest_changes(before), latest_changes(both), ids), totals, version=epoch + 2)

    return handle


def maintain_summary(
    spark: SparkSession,
    feed: str,
    state: str,
    checkpoint: str,
    first_totals: DataFrame,
    refresh: Refresh,
    available_now: bool = True,
):
    """Start the stream of change files in ``feed`` (a folder or a pattern); returns the running query.

    ``first_totals``, the summary before any change, is stored at the first start; a restart finds it and goes on.
    """
    if not store.committed_versions(spark, f"{state}/totals"):
        store.publish(first_totals, f"{state}/totals", version=1)
    writer = stream_table(spark, "line_changes", feed).writeStream.foreachBatch(summary_batch_handler(state, refresh)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

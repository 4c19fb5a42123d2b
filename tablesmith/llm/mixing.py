"""Mixing sources to target weights along a training run whose weights change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import tables

#: Relative weight of a source in four equal phases of the run, by its place in the order of sources.
EARLY, STEADY, LATE = (4.0, 3.0, 2.0, 1.0), (1.0, 1.0, 1.0, 1.0), (1.0, 2.0, 3.0, 4.0)
MOST_REPEATS = 3


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``weight`` > 0): shares of the total by weight.

    No target exceeds ``most_repeats`` times the source's size; what is cut there goes to
    the other sources by weight. The level (words for each unit of weight) is raised until
    nothing more is cut, with one small aggregation a round.
    """
    cap = F.col("source_size") * most_repeats
    level = 0.0
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(capped, cap)), F.lit(0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weight or float(left) / float(weight) <= level:
            break
        level = float(left) / float(weight)
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def curriculum(docs: DataFrame, sources: DataFrame, rows_per_cell: int = 20_000, kept: tuple[str, ...] = ()) -> DataFrame:
    """Training positions for ``docs`` (``doc_id``, ``source``, ``size``), by source schedules.

    ``sources`` holds ``source``, ``source_size``, ``source_rows``, ``target`` and
    ``phases`` (the relative weight in equal phases of the run). Each source is read in a
    fixed random order, again from its start if the target asks for more than it has, until its
    target is met to within half a document. The words read before a copy are the demand at which it
    is due; inverting the integral of the source's schedule at that demand gives the copy's position,
    from 0 to 1. Returns one row per document with the columns ``kept`` and ``positions``, an ascending array that
    is empty where the mix leaves the document out. NULL is a source like any other; documents
    without words take none of the demand and appear as often as their neighbours in the order.
    A large source is cut into cells of about ``rows_per_cell`` documents whose totals
    are added up first, so no source is ordered by a single task.
    """
    rows = docs.select("doc_id", "source", "size", *kept, F.xxhash64("doc_id", "size", "source").alias("_order"))
    known = sources.select(F.col("source").alias("_source"), "source_size", "source_rows", "target", "phases")
    cut = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    cut = cut.withColumn("_cell", F.pmod(F.shiftright("_order", 8), F.ceil(F.col("source_rows") / rows_per_cell)))
    cells = cut.groupBy("source", "_cell").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        F.col("source").alias("_source"), F.col("_cell").alias("_at"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start")
    )
    placed = cut.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_at")))
    inside = Window.partitionBy("source", "_cell").orderBy("_order", "doc_id", *kept).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_start") + F.sum("size").over(inside) - F.col("size") / 2
    due = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda turn: F.col("_middle") + turn * F.col("source_size")),
        lambda words: words < F.col("target"),
    )
    return placed.withColumn("_middle", middle).select(
        "doc_id", "source", "size", *kept, "source_size", "target", F.transform(due, lambda words: _when_due(words / F.col("target"))).alias("positions")
    )


def _when_due(demand):
    """The time at which the integral of ``phases`` reaches the share ``demand`` of its whole."""
    whole = F.aggregate("phases", F.lit(0.0), lambda a, w: a + w)
    start = F.struct(F.lit(0.0).alias("time"), (demand * whole).alias("left"))

    def pass_phase(at, weight):
        spent = F.least(at["left"], weight)
        return F.struct((at["time"] + F.when(weight > 0, spent / weight).otherwise(F.lit(1.0))).alias("time"), (at["left"] - spent).alias("left"))

    return F.aggregate("phases", start, pass_phase, lambda at: at["time"] / F.size("phases"))


def word_count():
    return F.coalesce(F.regexp_count("text", F.lit(tables.WORD)), F.lit(0)).cast("long")


def rotating_sources(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources of ``docs`` (``source``, ``size``) by code point, NULL last.

    The lightest sources are read early in the run, the heaviest late.
    """
    sums = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    weighed = sums.withColumn("_place", place)
    phases = F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in (EARLY, STEADY, LATE)]), F.col("_place") + 1)
    return weighed.select("source", "source_size", "source_rows", (F.col("_place") + 1).alias("weight"), phases.alias("phases"))


def document_positions(docs: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``) under :func:`rotating_sources`, with the columns ``kept``."""
    sized = tables.stored(docs.select("doc_id", "source", *kept, word_count().alias("size")), "word-counts")
    sources = tables.stored(rotating_sources(sized), "sources")
    return curriculum(sized, source_targets(sources), kept=kept)


def document_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document, in the order in which training first meets them."""
    placed = document_positions(tables.read(spark, folder, "documents"))
    first = F.get("positions", F.lit(0))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("positions") * F.col("size")).alias("taken"),
        "source",
        first.alias("first_position"),
        F.size("positions").alias("copies"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")

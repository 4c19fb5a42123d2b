"""Change feeds merged into order lines, and summaries kept current by differences.

A summary counts each order once in a group, so it adds up over orders though not over
lines. For the orders that a change touches, their old share of every group is
subtracted and their new share added; no other order is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.expressions import exact_sum
from tablesmith.sources.tables import distinct_rows

LINE_COLUMNS = ["line_id", "order_id", "line_no", "product_id", "quantity", "unit_price"]
CHANGE_VALUES = ["op", "order_id", "line_no", "product_id", "quantity", "unit_price"]


FEED_ORDER = ["batch_id", "changed_at", "op", "line_id", "order_id", "line_no", "product_id", "quantity", "unit_price"]


def first_delivery(changes: DataFrame) -> DataFrame:
    """One row per change_id: a change delivered again counts once, as first delivered
    (lowest batch_id; among copies in one batch, the smallest row)."""
    packed = F.struct(*FEED_ORDER)
    return changes.groupBy("change_id").agg(F.min(packed).alias("_c")).select("change_id", "_c.*")


def _winners(changes: DataFrame) -> DataFrame:
    packed = F.struct("changed_at", "change_id", *CHANGE_VALUES)
    return (
        changes.groupBy("line_id").agg(F.max(packed).alias("_w"))
        .select("line_id", "_w.changed_at", "_w.change_id", *[f"_w.{c}" for c in CHANGE_VALUES])
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per line_id: the change with the greatest changed_at, then change_id.

    Changes sharing a change_id are one change (:func:`first_delivery`). The winner is
    the maximum of a struct led by (changed_at, change_id), so the choice is one
    aggregation that is combined map-side, whatever the arrival order or batches.
    """
    return _winners(first_delivery(changes))


def apply_changes(lines: DataFrame, winners: DataFrame, distinct: bool = False) -> DataFrame:
    """Lines after the winning changes: deletes remove, inserts and updates upsert.

    ``distinct`` says the lines hold no exact copies already, which saves a shuffle.
    """
    base = lines.select(*LINE_COLUMNS)
    if not distinct:
        base = distinct_rows(base, "line_id")
    kept = base.join(winners.select("line_id"), "line_id", "left_anti")
    upserts = winners.where(F.col("op") != "delete").select(*LINE_COLUMNS)
    return kept.unionByName(upserts)


# ------------------------------------------------------------- upkeep by differences

GROUP = ["year_month", "category_name"]


def orders_of_lines(ids: DataFrame, lines: DataFrame, *winners: DataFrame) -> DataFrame:
    """Orders (``order_id``) that hold one of the lines ``ids`` in ``lines`` or by one of the winning changes."""
    found = [rows.join(ids, "line_id", "left_semi").select("order_id") for rows in (lines, *winners)]
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out.distinct()


def lines_of_orders_after(orders: DataFrame, lines: DataFrame, winners: DataFrame) -> DataFrame:
    """The lines of ``orders`` as they stand after ``winners``; lines of other orders are dropped before any shuffle."""
    own = lines.select(*LINE_COLUMNS).join(orders, "order_id", "left_semi")
    return apply_changes(own, winners).join(orders, "order_id", "left_semi").select(*LINE_COLUMNS)


def shares(partials: DataFrame, sign: int = 1) -> DataFrame:
    """What orders (``GROUP``, ``order_id``, ``amount``) add to each group, or take away with ``sign`` -1.

    ``priced_orders`` counts the orders with a known amount, so that a total can become unknown again.
    """
    return partials.groupBy(*GROUP).agg(
        exact_sum(F.coalesce("amount", F.lit(0)) * sign).alias("sales"),
        (F.count(F.lit(1)) * sign).alias("order_count"),
        (F.count("amount") * sign).alias("priced_orders"),
    )


def add_up(*parts: DataFrame) -> DataFrame:
    """One row per group from several sets of :func:`shares`; a group left without orders disappears."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    totals = [exact_sum("sales").alias("sales"), *[F.sum(c).alias(c) for c in ("order_count", "priced_orders")]]
    return rows.groupBy(*GROUP).agg(*totals).where("order_count <> 0")


def summary_report(totals: DataFrame) -> DataFrame:
    """The summary that readers see; sales are NULL where no order of the group has a known amount."""
    return totals.select(*GROUP, F.when(F.col("priced_orders") > 0, F.col("sales")).alias("total_sales"), "order_count")


def drift(stored: DataFrame, current: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows whose stored values disagree with current ones, NULL-safely, including rows
    present on one side only: ``keys``, then ``stored_<v>`` and ``current_<v>`` per value.

    One full outer join on the keys; the sides are summaries, one row per key.
    """
    s = stored.select(*keys, *[F.col(v).alias(f"stored_{v}") for v in values])
    c = current.select(*keys, *[F.col(v).alias(f"current_{v}") for v in values])
    same = None
    for v in values:
        eq = F.col(f"stored_{v}").eqNullSafe(F.col(f"current_{v}"))
        same = eq if same is None else same & eq
    return s.join(c, keys, "full").where(~same).select(
        *keys, *[F.col(f"{side}_{v}") for v in values for side in ("stored", "current")])

"""Trees as ranges of numbers: everyone below a node lies in one range, and its size is a subtraction.

Walk around a tree, entering each node before its children and leaving it after them. The step that follows each
step is known from the node's first child, next sibling and parent alone, so all steps form one chain, and the
number of entries up to each is found by doubling: every round, a step learns what lies behind the step it points to and
points twice as far. The rounds grow with the logarithm of the number of nodes, not with the depth; a chain of nodes costs
no more than a flat tree. Each step points to a step of its own, so no round has a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.keys import assign_serial
from tablesmith.session import shared_dir


def _steps(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with their number in the order of ``id``, and the steps around all trees.

    Node ``k`` is entered in step 2k and left in step 2k + 1; ``next`` is NULL after the last step.
    """
    nodes = assign_serial(adj, ["id"], "k", start=0)
    parents = nodes.select(F.col("id").alias("parent_id"), F.col("k").alias("parent"))
    placed = nodes.select("k", "parent_id").join(parents, "parent_id", "left").select("k", F.coalesce("parent", F.lit(-1)).alias("parent"))
    family = assign_serial(placed, ["parent", "k"], "place")
    following = family.select((F.col("place") - 1).alias("place"), F.col("parent").alias("next_parent"), F.col("k").alias("sibling"))
    children = family.where("parent >= 0").groupBy(F.col("parent").alias("k")).agg(F.min("k").alias("child"))
    known = family.join(following, "place", "left").join(children, "k", "left")
    enter = F.struct((F.col("k") * 2).alias("step"), F.coalesce(F.col("child") * 2, F.col("k") * 2 + 1).alias("next"), F.lit(1).alias("entries"), F.lit(1).alias("level"))
    after = F.when(F.col("next_parent") == F.col("parent"), F.col("sibling") * 2).when(F.col("parent") >= 0, F.col("parent") * 2 + 1)
    leave = F.struct((F.col("k") * 2 + 1).alias("step"), after.alias("next"), F.lit(0).alias("entries"), F.lit(-1).alias("level"))
    steps = known.select(F.explode(F.array(enter, leave)).alias("s")).select("s.*")
    return nodes, steps.withColumns({c: F.col(c).cast("long") for c in ("entries", "level")})


def tree_ranges(adj: DataFrame) -> DataFrame:
    """``(id, first_no, last_no, level)`` of ``adj`` (``id`` unique, ``parent_id``), numbered from 1 without gaps.

    A node comes before everyone below it, these before anybody else, and siblings and tops in the order of ``id``. A node whose
    parent is NULL or unknown is a top, at level 0. Nodes on a cycle or below one have no row: their steps run in circles.
    """
    shared_dir(adj.sparkSession)
    nodes, steps = _steps(adj)
    steps = steps.checkpoint()
    for _ in range(steps.count().bit_length()):
        ahead = steps.select(F.col("step").alias("next"), F.col("next").alias("_next"), F.col("entries").alias("_entries"), F.col("level").alias("_level"))
        steps = steps.join(ahead, "next", "left").select(
            "step", F.col("_next").alias("next"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("entries", "level")]).checkpoint()
    # entries and level now hold the sums from each step to the end
    ended = steps.where("next is null")
    total = ended.agg(F.coalesce(F.max("entries"), F.lit(0))).first()[0]
    enter = ended.where("step % 2 = 0").select((F.col("step") / 2).cast("long").alias("k"), (total + 1 - F.col("entries")).alias("first_no"), (-F.col("level")).cast("int").alias("level"))
    leave = ended.where("step % 2 = 1").select(((F.col("step") - 1) / 2).cast("long").alias("k"), (total - F.col("entries")).alias("last_no"))
    return nodes.select("id", "k").join(enter, "k").join(leave, "k").select("id", "first_no", "last_no", "level")


def cycles(adj: DataFrame) -> DataFrame:
    """``(id, cycle)`` of the nodes on a cycle among ``adj``, in which every chain of parents runs into one; ``cycle`` is its smallest id.

    After as many steps upward as there are nodes, only nodes on cycles are left to stand on.
    """
    jumps = adj.select("id", F.col("parent_id").alias("up"), F.col("id").alias("cycle")).checkpoint()
    for _ in range(jumps.count().bit_length()):
        ahead = jumps.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("cycle").alias("_cycle"))
        jumps = jumps.join(ahead, "up").select("id", F.col("_up").alias("up"), F.least("cycle", "_cycle").alias("cycle")).checkpoint()
    return jumps.join(jumps.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "cycle")


def counts_below(adj: DataFrame) -> DataFrame:
    """``(id, below)``: how many other nodes are reached from each by following child links, cycles included."""
    ranges = tree_ranges(adj).select("id", (F.col("last_no") - F.col("first_no")).alias("below"))
    circling = adj.join(ranges, "id", "left_anti").checkpoint()
    if circling.isEmpty():
        return ranges
    # cut open, a cycle is a row of trees; from each of its members all of them are reached
    members = cycles(circling)
    cut = circling.join(members, "id", "left").select("id", F.when(F.col("cycle").isNull(), F.col("parent_id")).alias("parent_id"), "cycle")
    sizes = tree_ranges(cut.select("id", "parent_id")).select("id", (F.col("last_no") - F.col("first_no")).alias("below"))
    sizes = sizes.join(members, "id", "left")
    whole = sizes.where("cycle is not null").groupBy("cycle").agg((F.sum(F.col("below") + 1) - 1).alias("_whole"))
    return ranges.unionByName(sizes.join(whole, "cycle", "left").select("id", F.coalesce("_whole", "below").alias("below")))

"""Hierarchies in adjacency form ``(id, parent_id)`` and closure form ``(ancestor, descendant, depth)``.

The closure is built by doubling path lengths, so a tree n levels deep takes about log2(n) rounds.
Questions about few start nodes are answered by a frontier loop: each round joins the rows found in
the previous round to their children, so the work of round k is the number of pairs at
distance k, and the total work is the size of the answer. Every round's frontier is
checkpointed (written to the session's checkpoint folder), so the lineage of round k
does not hold all earlier rounds. A walk can only revisit a node by coming back to its
own start (each node has one parent), so rows that return to their start are dropped,
which makes cycles terminate; the number of nodes bounds the rounds in any case.

Operators take a DataFrame of start nodes, so one job serves many nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import shared_dir


def adjacency(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """The ``(id, parent_id)`` pairs of a table, one row per id."""
    return df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent_id")).dropDuplicates(["id"])


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _consolidated(levels: list[DataFrame]) -> DataFrame:
    """The union of the rounds as one checkpoint with one partition per core.

    Each round is a small checkpoint of its own; later joins would otherwise scan
    every round's partitions separately.
    """
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return _checkpointed(out.coalesce(max(1, out.sparkSession.sparkContext.defaultParallelism)))


def reach_down(adj: DataFrame, starts: DataFrame, include_self: bool = True) -> DataFrame:
    """``(start, node, depth)`` for every node reachable from a start by child links.

    ``starts`` has one column ``id``. Each node appears once per start, at its distance
    below it; a start reached again through a cycle is not repeated.
    """
    children = _checkpointed(adj.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_p"), F.col("id").alias("_c")
    ))
    frontier = _checkpointed(
        starts.select(F.col("id").alias("start")).distinct()
        .select("start", F.col("start").alias("node"), F.lit(0).alias("depth"))
    )
    levels = [frontier] if include_self else []
    bound = adj.count() + 1
    for _ in range(bound):
        nxt = (
            frontier.join(children, frontier["node"] == children["_p"])
            .select("start", F.col("_c").alias("node"), (F.col("depth") + 1).alias("depth"))
            .where(F.col("node") != F.col("start"))
        )
        frontier = _checkpointed(nxt)
        if frontier.isEmpty():
            break
        levels.append(frontier)
    if not levels:
        return frontier
    return _consolidated(levels)


def missing_parents(adj: DataFrame) -> DataFrame:
    """Nodes whose non-NULL parent names no node."""
    ids = adj.select(F.col("id").alias("_pid"))
    return adj.where(F.col("parent_id").isNotNull()).join(ids, F.col("parent_id") == F.col("_pid"), "left_anti").select(
        "id", "parent_id"
    )


def cycle_members(adj: DataFrame, unterminated: DataFrame) -> DataFrame:
    """Nodes that lie on a cycle, among ``unterminated`` (nodes whose chain never ends).

    Nodes that are nobody's parent within the set are peeled off round by round; in a
    graph where each node has one parent, what survives the peeling is exactly the cycles.
    """
    live = _checkpointed(adj.join(unterminated.select("id"), "id", "left_semi"))
    while True:
        parents = live.select(F.col("parent_id").alias("id")).distinct()
        kept = _checkpointed(live.join(parents, "id", "left_semi"))
        if kept.count() == live.count():
            return kept.select("id")
        live = kept


def closure(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reflexive transitive closure and the nodes left out of it.

    A node's chain is itself, its parent, that parent's parent and so on, stopping at a
    NULL or missing parent. Returns ``(clo, excluded)``: ``clo`` holds
    ``(ancestor, descendant, depth)`` for every node whose chain ends and every node on
    that chain; ``excluded`` lists the nodes whose chain runs into a cycle.

    Each round doubles the length of the known paths: a longest path is continued by every
    path that begins where it ends. Chains of up to 2**k links thus take k rounds. Nodes on or
    below a cycle are set aside first, as their paths would never end.
    """
    adj = _checkpointed(adj)
    ids = adj.select(F.col("id").alias("_pid"))
    links = _checkpointed(adj.join(ids, F.col("parent_id") == F.col("_pid"), "left_semi").select("id", "parent_id"))
    excluded = _never_ending(links)
    links = links.join(excluded, "id", "left_anti")
    longest = _checkpointed(links.select(F.col("parent_id").alias("ancestor"), F.col("id").alias("descendant"), F.lit(1).alias("depth")))
    own = adj.join(excluded, "id", "left_anti").select(F.col("id").alias("ancestor"), F.col("id").alias("descendant"), F.lit(0).alias("depth"))
    parts, known, length = [own, longest], longest, 1
    while not longest.isEmpty():
        above = known.toDF("_top", "_middle", "_more")
        found = _checkpointed(longest.join(above, F.col("ancestor") == F.col("_middle")).select(
            F.col("_top").alias("ancestor"), "descendant", (F.col("depth") + F.col("_more")).alias("depth")))
        length *= 2
        parts.append(found)
        known, longest = known.unionByName(found), found.where(F.col("depth") == length)
    return _consolidated(parts), excluded


def _never_ending(links: DataFrame) -> DataFrame:
    """The nodes (``id``) of ``links`` (``id``, ``parent_id``) whose way up runs into a cycle.

    Each round replaces a node's link by the link of the node it leads to, so the distance doubles; a way
    that is longer than there are nodes never ends.
    """
    jumps = links.toDF("id", "_to")
    for _ in range(links.count().bit_length()):
        jumps = _checkpointed(jumps.join(jumps.toDF("_at", "_next"), F.col("_to") == F.col("_at")).select("id", F.col("_next").alias("_to")))
        if jumps.isEmpty():
            break
    return jumps.select("id")


def depths_from_roots(adj: DataFrame, clo: DataFrame) -> DataFrame:
    """``(id, depth)`` for every node: links up to a root, NULL when no root is reached."""
    roots = adj.where(F.col("parent_id").isNull()).select(F.col("id").alias("ancestor"))
    to_root = clo.join(roots, "ancestor", "left_semi").select(F.col("descendant").alias("id"), "depth")
    return adj.select("id").join(to_root, "id", "left")


def closure_depths(clo: DataFrame) -> DataFrame:
    """``(id, depth, rows)``: the greatest distance to an ancestor and the row count."""
    return clo.groupBy(F.col("descendant").alias("id")).agg(
        F.max("depth").alias("depth"), F.count(F.lit(1)).alias("rows")
    )


def validate(adj: DataFrame, clo_excluded: DataFrame, clo: DataFrame) -> DataFrame:
    """``(id, problem)``: 'missing_parent', else 'cycle', else 'unreachable' (no root above)."""
    missing = missing_parents(adj).select("id", F.lit("missing_parent").alias("problem"))
    cycles = cycle_members(adj, clo_excluded).select("id", F.lit("cycle").alias("problem"))
    roots = adj.where(F.col("parent_id").isNull()).select(F.col("id").alias("ancestor"))
    rooted = clo.join(roots, "ancestor", "left_semi").select(F.col("descendant").alias("id"))
    flagged = missing.unionByName(cycles)
    unreachable = (
        adj.select("id").join(rooted, "id", "left_anti").join(flagged.select("id"), "id", "left_anti")
        .select("id", F.lit("unreachable").alias("problem"))
    )
    return flagged.unionByName(unreachable)


# ------------------------------------------------------------------ adjacency edits

def children_of(adj: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(parent_id, id)`` of the direct children of ``nodes``."""
    return adj.join(nodes.select(F.col("id").alias("parent_id")), "parent_id", "left_semi").select("parent_id", "id")


def delete_restrict(adj: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(blockers, remaining)``: children that block the delete, and the tree without
    ``nodes``; the caller keeps the old tree when blockers exist."""
    blockers = children_of(adj, nodes)
    remaining = adj.join(nodes.select("id"), "id", "left_anti")
    return blockers, remaining


def delete_reparent(adj: DataFrame, nodes: DataFrame) -> DataFrame:
    """Delete ``nodes``, handing each one's children to its nearest surviving ancestor.

    Chains of deleted nodes are resolved by replacing an up-link that is itself deleted with
    that node's own, which doubles the distance covered in each round. Where the way up only
    circles among deleted nodes, the children become roots.
    """
    doomed = _checkpointed(adj.join(nodes.select("id"), "id", "left_semi").select(
        F.col("id").alias("_d"), F.col("parent_id").alias("_up")
    ))
    for _ in range(doomed.count().bit_length() + 1):
        above = doomed.toDF("_node", "_next")
        step = _checkpointed(doomed.join(above, F.col("_up") == F.col("_node"), "left"))
        if step.where(F.col("_node").isNotNull()).isEmpty():
            break
        doomed = step.select("_d", F.when(F.col("_node").isNotNull(), F.col("_next")).otherwise(F.col("_up")).alias("_up"))
    circling = doomed.select(F.col("_d").alias("_node"))
    doomed = doomed.join(circling, F.col("_up") == F.col("_node"), "left").select(
        "_d", F.when(F.col("_node").isNull(), F.col("_up")).alias("_up"))
    kept = adj.join(doomed.select(F.col("_d").alias("id")), "id", "left_anti")
    joined = kept.join(doomed, kept["parent_id"] == doomed["_d"], "left")
    return joined.select(
        "id", F.when(F.col("_d").isNotNull(), F.col("_up")).otherwise(F.col("parent_id")).alias("parent_id")
    )


def delete_subtree(adj: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(remaining, removed)``: the tree without ``nodes`` and everything under them."""
    removed = reach_down(adj, nodes.select("id")).select(F.col("node").alias("id")).distinct()
    return adj.join(removed, "id", "left_anti"), removed


# ------------------------------------------------------------------- closure edits

def closure_insert_leaves(clo: DataFrame, edges: DataFrame) -> DataFrame:
    """Add new leaves ``edges(id, parent_id)``: each parent's ancestor rows one link
    longer, plus the leaf's self pair."""
    inherited = clo.join(edges.select(F.col("parent_id").alias("descendant"), F.col("id").alias("_new")),
                         "descendant").select("ancestor", F.col("_new").alias("descendant"),
                                              (F.col("depth") + 1).alias("depth"))
    own = edges.select(F.col("id").alias("ancestor"), F.col("id").alias("descendant"), F.lit(0).alias("depth"))
    return clo.unionByName(inherited).unionByName(own).select("ancestor", "descendant", F.col("depth").cast("int"))


def closure_splice(clo: DataFrame, node) -> DataFrame:
    """Remove ``node``, its children moving to its parent: rows through it get one link shorter."""
    above = clo.where((F.col("descendant") == node) & (F.col("ancestor") != node)).select(
        F.col("ancestor").alias("_a")).withColumn("_above", F.lit(True))
    below = clo.where((F.col("ancestor") == node) & (F.col("descendant") != node)).select(
        F.col("descendant").alias("_d")).withColumn("_below", F.lit(True))
    rest = clo.where((F.col("ancestor") != node) & (F.col("descendant") != node))
    marked = rest.join(above, rest["ancestor"] == above["_a"], "left").join(below, rest["descendant"] == below["_d"], "left")
    through = F.coalesce(F.col("_above"), F.lit(False)) & F.coalesce(F.col("_below"), F.lit(False))
    return marked.select(
        "ancestor", "descendant",
        F.when(through, F.col("depth") - 1).otherwise(F.col("depth")).cast("int").alias("depth"),
    )


def closure_remove_subtree(clo: DataFrame, removed: DataFrame) -> DataFrame:
    """Closure rows left after deleting the nodes in ``removed(id)`` and their pairs."""
    gone = removed.select(F.col("id").alias("descendant"))
    return clo.join(gone, "descendant", "left_anti").select(*clo.columns)


def closure_move(clo: DataFrame, node, new_parent) -> tuple[DataFrame, bool]:
    """Give ``node``'s subtree the parent ``new_parent``; returns ``(closure, accepted)``.

    A new parent inside the subtree would create a cycle, so that move is rejected and
    the closure is returned unchanged. Rows linking an outside ancestor to a subtree
    node go; every ancestor of the new parent (at depth i) gains each subtree node (at
    depth j below ``node``) at depth i + j + 1, found by two equi-joins through the
    one-row move table.
    """
    spark = clo.sparkSession
    key_type = clo.schema["ancestor"].dataType.simpleString()
    move = spark.createDataFrame([(node, new_parent)], f"_root {key_type}, _new_parent {key_type}")
    subtree = clo.join(move, clo["ancestor"] == move["_root"]).select(
        F.col("descendant").alias("_s"), F.col("depth").alias("_j"), "_new_parent")
    if not subtree.where(F.col("_s") == F.col("_new_parent")).isEmpty():
        return clo, False
    sub_ids = subtree.select(F.col("_s").alias("descendant"))
    sub_anc = subtree.select(F.col("_s").alias("ancestor"))
    # rows inside the subtree stay; rows from an outside ancestor into it go
    in_sub = clo.join(sub_ids, "descendant", "left_semi")
    kept_inside = in_sub.join(sub_anc, "ancestor", "left_semi")
    outside = clo.join(sub_ids, "descendant", "left_anti")
    chain = clo.select(F.col("ancestor").alias("_a"), F.col("descendant").alias("_d"), F.col("depth").alias("_i"))
    moved = subtree.join(chain, subtree["_new_parent"] == chain["_d"]).select(
        F.col("_a").alias("ancestor"), F.col("_s").alias("descendant"),
        (F.col("_i") + F.col("_j") + 1).alias("depth"))
    out = outside.unionByName(kept_inside).unionByName(moved)
    return out.select("ancestor", "descendant", F.col("depth").cast("int")), True

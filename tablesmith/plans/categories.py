"""Category tree jobs: navigation, validation, the closure table and its edits, roll-ups.

The shop's categories arrive in adjacency form (``category_id``, ``parent_id``). The
closure table is built once in checkpointed rounds and then answers subtree,
ancestor and depth questions with one filter or join, without recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.expressions import amount, exact_sum
from tablesmith.operators import hierarchy as H
from tablesmith.plans.shop import unique_lines
from tablesmith.session import job_dir
from tablesmith.sources.store import publish
from tablesmith.sources.tables import read_table

NEW_LEAF = 9000000
RETIRED = (3, 4, 6, 9, 11)


def category_adjacency(categories: DataFrame) -> DataFrame:
    return H.adjacency(categories, "category_id", "parent_id")


def _categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_categories")


def _nodes(spark: SparkSession, *ids: int) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _closure(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    adj = category_adjacency(_categories(spark, folder))
    clo, excluded = H.closure(adj)
    return adj, clo, excluded


def _as_closure(clo: DataFrame) -> DataFrame:
    return clo.select("ancestor", "descendant", F.col("depth").cast("int"))


def _as_tree(adj: DataFrame) -> DataFrame:
    return adj.select(F.col("id").alias("category_id"), "parent_id")


def _with_parents(spark: SparkSession, folder: str, adj: DataFrame) -> DataFrame:
    """The whole category rows of the nodes in ``adj``, with the parents that they have there."""
    rows = _categories(spark, folder).drop("parent_id").dropDuplicates(["category_id"])
    return rows.join(_as_tree(adj), "category_id")


def category_parent(categories: DataFrame) -> DataFrame:
    """Direct parent of every category whose parent exists, with the parent's name."""
    parents = categories.select(F.col("category_id").alias("parent_id"), F.col("category_name").alias("parent_name"))
    return categories.select("category_id", "parent_id").join(parents, "parent_id").select(
        "category_id", "parent_id", "parent_name")


def category_children(categories: DataFrame, nodes: DataFrame) -> DataFrame:
    """Direct children of ``nodes(id)``."""
    return categories.join(nodes.select(F.col("id").alias("parent_id")), "parent_id", "left_semi").select(
        "parent_id", "category_id", "category_name")


def category_parent_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_parent(_categories(spark, folder))


def category_children_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_children(_categories(spark, folder), _nodes(spark, 1, 2))


def tree_descendants_job(spark: SparkSession, folder: str) -> DataFrame:
    adj = category_adjacency(_categories(spark, folder))
    return H.reach_down(adj, _nodes(spark, 3)).select(F.col("node").alias("category_id"), F.col("depth").cast("int"))


def tree_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    adj, clo, _ = _closure(spark, folder)
    return H.depths_from_roots(adj, clo).select(F.col("id").alias("category_id"), F.col("depth").cast("int"))


def tree_validate_job(spark: SparkSession, folder: str) -> DataFrame:
    adj, clo, excluded = _closure(spark, folder)
    return H.validate(adj, excluded, clo).select(F.col("id").alias("category_id"), "problem")


def closure_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the closure table and the report of cycle members left out; return the closure."""
    adj, clo, excluded = _closure(spark, folder)
    out = job_dir(spark, "closure_build", folder)
    path = publish(_as_closure(clo), f"{out}/closure")
    publish(H.cycle_members(adj, excluded).select(F.col("id").alias("category_id")), f"{out}/left_out_cycles")
    return spark.read.parquet(path)


def closure_descendants_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    return clo.where(F.col("ancestor") == 3).select("descendant", "depth")


def closure_ancestors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chain above the largest category id that reaches a root.

    The node is found by a join and an aggregate, not by collecting ids to the driver.
    """
    adj, clo, _ = _closure(spark, folder)
    rooted = H.depths_from_roots(adj, clo).where(F.col("depth").isNotNull())
    target = rooted.agg(F.max("id").alias("descendant"))
    return clo.join(target, "descendant").select("ancestor", "depth")


def closure_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    return H.closure_depths(clo).select(F.col("id").alias("category_id"), F.col("depth").cast("int"))


def category_subtree_products(clo: DataFrame, products: DataFrame, nodes: DataFrame) -> DataFrame:
    """Products whose category is one of ``nodes`` or lies under it, with its depth below."""
    sub = clo.join(nodes.select(F.col("id").alias("ancestor")), "ancestor", "left_semi").select(
        F.col("descendant").alias("category_id"), "depth")
    return products.select("product_id", "category_id").join(sub, "category_id").select(
        "product_id", "category_id", "depth")


def category_subtree_products_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    return category_subtree_products(clo, read_table(spark, folder, "shop_products"), _nodes(spark, 3))


#: A closure of so many pairs is sent to every task.
SMALL_CLOSURE = 1_000_000


def category_rollup_sales(clo: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales and distinct orders of every category including everything beneath it.

    Sales add up, so they are summed by category before the closure join. Orders do not: an order counts once in each
    category above its lines. These are found where the order's lines are together, so the pairs of order and ancestor,
    many times the lines, are neither shuffled nor held.
    """
    prod = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    up = clo.select(F.col("descendant").alias("category_id"), "ancestor")
    small = up.count() <= SMALL_CLOSURE
    sales = unique_lines(lines).join(prod, "product_id").groupBy("category_id").agg(F.sum(amount()).alias("amount"))
    totals = sales.join(up, "category_id").groupBy("ancestor").agg(exact_sum("amount").alias("total_sales"))
    above = up.groupBy("category_id").agg(F.collect_list("ancestor").alias("above"))
    held = lines.select("order_id", "product_id").join(prod, "product_id").join(F.broadcast(above) if small else above, "category_id")
    orders = (
        held.repartition("order_id").groupBy("order_id").agg(F.collect_set("above").alias("above"))
        .select(F.explode(F.array_distinct(F.flatten("above"))).alias("ancestor"))
        .groupBy("ancestor").agg(F.count(F.lit(1)).alias("order_count"))
    )
    return totals.join(orders, "ancestor").select(F.col("ancestor").alias("category_id"), "total_sales", "order_count")


def category_rollup_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    return category_rollup_sales(clo, read_table(spark, folder, "shop_products"),
                                 read_table(spark, folder, "shop_order_lines"))


def tree_delete_restrict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report children blocking the delete of node 3; remove it only when none block."""
    adj = category_adjacency(_categories(spark, folder))
    blockers, remaining = H.delete_restrict(adj, _nodes(spark, 3))
    blockers = blockers.select(F.col("parent_id").alias("category_id"), F.col("id").alias("child_id"))
    if blockers.isEmpty():
        publish(_with_parents(spark, folder, remaining), f"{job_dir(spark, 'tree_delete_restrict', folder)}/categories")
    return blockers


def tree_delete_reparent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete node 3, moving its children to its parent; write the tree and its closure."""
    adj, clo, _ = _closure(spark, folder)
    out = job_dir(spark, "tree_delete_reparent", folder)
    tree = publish(_with_parents(spark, folder, H.delete_reparent(adj, _nodes(spark, 3))), f"{out}/categories")
    publish(H.closure_splice(clo, 3), f"{out}/closure")
    return spark.read.parquet(tree).select("category_id", "parent_id")


def tree_delete_reparent_nested_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the retired nodes at once, some under others; write the tree and its closure."""
    adj = category_adjacency(_categories(spark, folder))
    out = job_dir(spark, "tree_delete_reparent_nested", folder)
    path = publish(_with_parents(spark, folder, H.delete_reparent(adj, _nodes(spark, *RETIRED))), f"{out}/categories")
    tree = spark.read.parquet(path)
    publish(H.closure(category_adjacency(tree))[0], f"{out}/closure")
    return tree.select("category_id", "parent_id")


def tree_delete_subtree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete node 3 and its subtree; write the tree, the closure and orphaned products."""
    adj, clo, _ = _closure(spark, folder)
    out = job_dir(spark, "tree_delete_subtree", folder)
    remaining, removed = H.delete_subtree(adj, _nodes(spark, 3))
    tree = publish(_with_parents(spark, folder, remaining), f"{out}/categories")
    publish(H.closure_remove_subtree(clo, removed), f"{out}/closure")
    products = read_table(spark, folder, "shop_products")
    publish(products.join(removed.select(F.col("id").alias("category_id")), "category_id", "left_semi")
            .select("product_id", "category_id"), f"{out}/products_in_removed_categories")
    return spark.read.parquet(tree).select("category_id", "parent_id")


def closure_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    edges = spark.createDataFrame([(NEW_LEAF, 3)], "id bigint, parent_id bigint")
    path = publish(H.closure_insert_leaves(clo, edges), f"{job_dir(spark, 'closure_insert', folder)}/closure")
    return spark.read.parquet(path)


def closure_delete_job(spark: SparkSession, folder: str) -> DataFrame:
    _, clo, _ = _closure(spark, folder)
    path = publish(H.closure_splice(clo, 3), f"{job_dir(spark, 'closure_delete', folder)}/closure")
    return spark.read.parquet(path)


def tree_move_subtree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Move node 3 under node 1, writing the new tree and closure; a cycle is rejected."""
    adj, clo, _ = _closure(spark, folder)
    moved, accepted = H.closure_move(clo, 3, 1)
    if not accepted:
        return clo
    out = job_dir(spark, "tree_move_subtree", folder)
    tree = adj.select("id", F.when(F.col("id") == 3, F.lit(1).cast("bigint")).otherwise(F.col("parent_id"))
                      .alias("parent_id"))
    publish(_with_parents(spark, folder, tree), f"{out}/categories")
    path = publish(moved, f"{out}/closure")
    return spark.read.parquet(path)


# ------------------------------------------------------- reference SQL (DuckDB dialect)

_UP = """
WITH RECURSIVE bound AS (SELECT COUNT(*) AS n FROM shop_categories),
up(descendant, ancestor, depth) AS (
  SELECT category_id, category_id, 0 FROM shop_categories
  UNION ALL
  SELECT u.descendant, c.parent_id, u.depth + 1
  FROM up u JOIN shop_categories c ON c.category_id = u.ancestor
  JOIN shop_categories p ON p.category_id = c.parent_id
  WHERE u.depth < (SELECT n FROM bound)
),
clo AS (SELECT ancestor, descendant, CAST(depth AS INT) AS depth FROM up
        WHERE descendant NOT IN (SELECT descendant FROM up WHERE depth >= (SELECT n FROM bound)))
"""

CLOSURE_BUILD_SQL = _UP + "SELECT ancestor, descendant, depth FROM clo"

CLOSURE_DESCENDANTS_SQL = _UP + "SELECT descendant, depth FROM clo WHERE ancestor = 3"

CLOSURE_DEPTH_SQL = _UP + "SELECT descendant AS category_id, MAX(depth) AS depth FROM clo GROUP BY descendant"

TREE_DEPTH_SQL = _UP + """
SELECT c.category_id, r.depth FROM shop_categories c LEFT JOIN
  (SELECT descendant, depth FROM clo WHERE ancestor IN
     (SELECT category_id FROM shop_categories WHERE parent_id IS NULL)) r ON r.descendant = c.category_id
"""

CLOSURE_ANCESTORS_SQL = _UP + """
SELECT ancestor, depth FROM clo WHERE descendant = (
  SELECT MAX(descendant) FROM clo WHERE ancestor IN
    (SELECT category_id FROM shop_categories WHERE parent_id IS NULL))
"""

CATEGORY_SUBTREE_PRODUCTS_SQL = _UP + """
SELECT p.product_id, p.category_id, clo.depth FROM shop_products p
JOIN clo ON clo.descendant = p.category_id WHERE clo.ancestor = 3
"""

CATEGORY_ROLLUP_SALES_SQL = _UP + """
, l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT clo.ancestor AS category_id,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,0)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count
FROM l JOIN shop_products p ON p.product_id = l.product_id
JOIN clo ON clo.descendant = p.category_id
GROUP BY clo.ancestor
"""

CLOSURE_INSERT_SQL = _UP + """
SELECT ancestor, descendant, depth FROM clo
UNION ALL SELECT ancestor, 9000000, depth + 1 FROM clo WHERE descendant = 3
UNION ALL SELECT 9000000, 9000000, 0
"""

CLOSURE_DELETE_SQL = _UP + """
SELECT ancestor, descendant,
       CAST(CASE WHEN ancestor IN (SELECT ancestor FROM clo WHERE descendant = 3 AND ancestor <> 3)
                  AND descendant IN (SELECT descendant FROM clo WHERE ancestor = 3 AND descendant <> 3)
            THEN depth - 1 ELSE depth END AS INT) AS depth
FROM clo WHERE ancestor <> 3 AND descendant <> 3
"""

TREE_DESCENDANTS_SQL = """
WITH RECURSIVE down(category_id, depth) AS (
  SELECT 3::BIGINT, 0
  UNION
  SELECT c.category_id, d.depth + 1 FROM down d JOIN shop_categories c ON c.parent_id = d.category_id
  WHERE c.category_id <> 3 AND d.depth < (SELECT COUNT(*) FROM shop_categories)
)
SELECT category_id, CAST(MIN(depth) AS INT) AS depth FROM down GROUP BY category_id
"""

CATEGORY_PARENT_SQL = """
SELECT c.category_id, c.parent_id, p.category_name AS parent_name
FROM shop_categories c JOIN shop_categories p ON p.category_id = c.parent_id
"""

CATEGORY_CHILDREN_SQL = """
SELECT parent_id, category_id, category_name FROM shop_categories WHERE parent_id IN (1, 2)
"""

TREE_DELETE_RESTRICT_SQL = """
SELECT parent_id AS category_id, category_id AS child_id FROM shop_categories WHERE parent_id = 3
"""

TREE_DELETE_REPARENT_SQL = """
SELECT category_id,
       CASE WHEN parent_id = 3 THEN (SELECT parent_id FROM shop_categories WHERE category_id = 3)
            ELSE parent_id END AS parent_id
FROM shop_categories WHERE category_id <> 3
"""

TREE_DELETE_SUBTREE_SQL = """
WITH RECURSIVE down(category_id, depth) AS (
  SELECT 3::BIGINT, 0
  UNION
  SELECT c.category_id, d.depth + 1 FROM down d JOIN shop_categories c ON c.parent_id = d.category_id
  WHERE c.category_id <> 3 AND d.depth < (SELECT COUNT(*) FROM shop_categories)
)
SELECT category_id, parent_id FROM shop_categories WHERE category_id NOT IN (SELECT category_id FROM down)
"""

TREE_DELETE_REPARENT_NESTED_SQL = f"""
WITH RECURSIVE gone AS (SELECT category_id, parent_id FROM shop_categories WHERE category_id IN {RETIRED}),
up(category_id, parent_id, steps) AS (
  SELECT category_id, parent_id, 0 FROM shop_categories WHERE category_id NOT IN {RETIRED}
  UNION
  SELECT u.category_id, g.parent_id, u.steps + 1 FROM up u JOIN gone g ON g.category_id = u.parent_id
  WHERE u.steps < {len(RETIRED)}
)
SELECT category_id, CASE WHEN parent_id IN {RETIRED} THEN NULL ELSE parent_id END AS parent_id
FROM up QUALIFY ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY steps DESC) = 1
"""

"""Edits of the stored shop tables: laws over the written tables, and small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tablesmith.operators import hierarchy as H


def test_children_of_nested_deleted_nodes_find_a_surviving_ancestor(spark):
    # 1 <- 2 <- 3 <- 4 <- 5 with 2 to 4 deleted; 7 and 8 are each other's parent; 10 names a missing node
    links = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 7), (7, 8), (8, 7), (9, 10), (10, 99)]
    adj = spark.createDataFrame(links, "id long, parent_id long")
    nodes = spark.createDataFrame([(i,) for i in (2, 3, 4, 7, 8, 10)], "id long")
    got = {r["id"]: r["parent_id"] for r in H.delete_reparent(adj, nodes).select("id", F.col("parent_id")).collect()}
    assert got == {1: None, 5: 1, 6: None, 9: 99}

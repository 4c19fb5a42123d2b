"""Versioned tables: a write adds a version, readers take the newest committed one."""

import os

from tablesmith.session import job_dir, shared_dir
from tablesmith.sources import store


def test_versions_and_readers(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    first = store.publish(spark.range(3), table)
    second = store.publish(spark.range(5), table)
    assert first.endswith("v00000001") and second.endswith("v00000002")
    assert store.read_current(spark, table).count() == 5
    # a folder without a commit marker (a write that failed) is neither read nor reused
    os.makedirs(os.path.join(table, "v00000003"))
    assert store.current_path(spark, table) == second
    third = store.publish(spark.range(7), table)
    assert third.endswith("v00000004") and store.read_current(spark, table).count() == 7
    # a pinned version is rewritten in place, as a replayed stream batch does
    store.publish(spark.range(2), table, version=4)
    assert store.read_current(spark, table).count() == 2
    assert store.committed_versions(spark, table) == [1, 2, 4]


def test_job_folders_live_under_the_checkpoint_folder(spark):
    a = job_dir(spark, "some_job", "/data/a")
    assert a.startswith(shared_dir(spark)) and a == job_dir(spark, "some_job", "/data/a/")
    assert a != job_dir(spark, "some_job", "/data/b")

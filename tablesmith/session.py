"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tablesmith", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the session zone pinned to UTC."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs write their tables and cut long lineages there. When the setting is absent
    on a local-mode session (a laptop or a test), a fresh folder under the system
    temporary directory is taken and registered as the checkpoint folder; on a
    cluster the setting is required, because a machine-local folder is not shared.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tablesmith-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one input folder, under :func:`shared_dir`.

    The same job over the same input reuses its folder, so a rerun replaces its
    tables; different inputs never share one.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:12]
    return f"{shared_dir(spark)}/tablesmith/{tag}/{job}"

"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less times are read as UTC wall clock,
# adaptive execution re-plans joins and partition counts at run time, and
# skewed shuffle partitions are split. Checkpoint files go once nothing refers
# to them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may
    run without one; it then gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    # Setting a folder makes Spark create a new one inside it, so one that is
    # already set is used as it stands.
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep state need a "
                "shared folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; ``fresh`` adds a unique leaf."""
    root = checkpoint_root(spark)
    leaf = list(parts)
    if fresh:
        leaf.append(uuid.uuid4().hex[:12])
    return os.path.join(root, *leaf) if "://" not in root else "/".join([root.rstrip("/"), *leaf])

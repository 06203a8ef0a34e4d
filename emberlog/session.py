"""Session settings the log jobs rely on, and the shared work folder.

All log times are UTC, so jobs pin the session time zone to UTC before they
parse or render timestamps.  Streaming checkpoints, sinks and staging tables
live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local disk; a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (log times are UTC throughout)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    local-mode session without one, a new temporary folder is created and
    registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get(_LOCAL_DIR_CONF, None) or sc.getConf().get(_LOCAL_DIR_CONF, None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state and staging")
        found = tempfile.mkdtemp(prefix="emberlog-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "emberlog-runs", f"{job}-{uuid.uuid4().hex[:12]}")

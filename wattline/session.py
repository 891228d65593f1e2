"""Session settings and the shared folder for lineage cuts.

Jobs never pick a machine-local temporary folder: anything they must write
between steps goes under the cluster's ``spark.checkpoint.dir`` (read from the
session), or under a folder the caller passes in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    On a cluster the setting must name a folder every executor can reach; the
    jobs refuse to run without it.  A local-mode session (one machine, so any
    folder is shared) without it gets a fresh temporary checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lineage cuts")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-checkpoints-"))
        root = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's intermediate table."""
    return f"{checkpoint_root(spark)}/wattline-{name}-{uuid.uuid4().hex[:12]}"

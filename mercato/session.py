"""Session settings and the shared work area.

Jobs that write tables put them under the shared folder the cluster names
in ``spark.checkpoint.dir``; a machine-local temporary folder would vanish
with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the retail jobs are designed for.  AQE re-plans joins with the
# measured sizes of their sides, splits skewed partitions (a hot member
# card, the null member key) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` or the context.

    Only a local-mode session (one machine, so every task sees its disk) with
    no folder configured gets a fresh temporary one; on a cluster the setting
    is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a location every executor can reach"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/mercato/{purpose}-{uuid.uuid4().hex[:12]}"

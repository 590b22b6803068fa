"""Session construction and the shared work folder.

Jobs that write intermediate or report tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so
written tables and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans shuffles from
# runtime statistics, splits skewed partitions and coalesces tiny ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keep up to 4096 groups' sketches (at most 16 KB each) in a task's hash
    # map before sorting; beyond that the aggregation spills to sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.ui.enabled": "false",
    # Remove reliable checkpoints once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "adlytics", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder, set on the session; a cluster session
    without it is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="adlytics-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

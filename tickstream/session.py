"""Session settings and the shared working folder the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# All timestamps the jobs produce are UTC instants; day, hour and minute
# buckets are UTC buckets.  Jobs that format or truncate timestamps need the
# session to agree.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every tickstream job expects and return the session."""
    for key, value in SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; on a
    cluster the setting is required, because executors must all see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tickstream-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"

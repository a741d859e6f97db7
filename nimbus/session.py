"""Session settings every job relies on, and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: date keys, hours and texts are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Jobs that write tables or cut lineage put their files under it, so every executor
    sees them and they outlive a lost executor. A machine-local temporary folder is never
    used in its place.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder, unique to one run of a job."""
    return f"{checkpoint_dir(spark)}/nimbus/{purpose}-{uuid.uuid4().hex[:12]}"

"""Session settings and shared storage locations used by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event days, zoneless CSV timestamps and the fixed-width timestamp text used in
    tie-break keys are all defined in UTC, so every job calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialize intermediate tables or write their outputs write
    below this folder, which on a cluster is shared storage visible to every
    executor. It is read from the session and never invented here.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example an HDFS or object-store path) before running jobs that write"
            )
        # A single-process local session has no other machine to share with.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-local-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh, unique folder for one run of ``job_name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventlake/{job_name}/{uuid.uuid4().hex}"

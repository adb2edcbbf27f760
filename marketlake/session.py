"""Spark session settings and the shared work folder.

Jobs that write (landing files, RAW appends, staging upserts, streaming
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes committed output with it.  The library reads the
setting; only a single-machine session without it gets a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every marketlake job relies on: UTC, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marketlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Scratch folder per single-machine application that names no checkpoint folder.
_LOCAL_SCRATCH: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would lose
    output when an executor goes away.  A single-machine session (``local``
    master) that names none gets one scratch folder, shared by the later
    jobs of the same application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="marketlake-")
        return _LOCAL_SCRATCH[key]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors before running jobs that write"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared root."""
    return f"{checkpoint_root(spark)}/marketlake/{job}/{uuid.uuid4().hex}"

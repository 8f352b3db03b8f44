"""Session helpers: time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive re-planning with
# skew splitting for hot keys, and ANSI-safe parsing via try_* functions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "qalens",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests; ``checkpoint_dir`` is the shared work folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, state, checkpoints and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. On a cluster, jobs that
    keep state refuse to run without it rather than fall back to a
    machine-local path; a local-mode session without one gets a fresh
    temporary folder, as in development and tests.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="qalens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")

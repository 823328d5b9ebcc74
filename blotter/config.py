"""Session-level settings shared by the jobs.

Jobs that write intermediate tables (stored datasets, audit tables, saved
models) place them under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so it
is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

WORK_SUBDIR = "blotter"


def raise_unless_missing(error: AnalysisException) -> None:
    """Let every read failure through except that nothing exists at the path yet."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a path every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'store', 'clean')``."""
    return "/".join([shared_dir(spark), WORK_SUBDIR, *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")

"""Session settings and the shared work area that loads write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Stored times are UTC wall-clock values, so the session zone is UTC. Adaptive execution
    re-plans joins and shuffle sizes at runtime and splits skewed join partitions. Shuffle
    files go as soon as their query ends, since jobs read each other's written tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names that folder; it is only invented here when it is unset and the
    session runs in local mode, where a local folder is shared by every task.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="hirewright-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new path for one run of a job, under the shared checkpoint folder.

    The folder's scheme and authority are kept, and nothing is created here: Spark's
    writers make the folder in the file system that the path names.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/hirewright-runs/{name}-{uuid.uuid4().hex[:12]}"


def finished_write(spark: SparkSession, pattern: str) -> str | None:
    """The folder of a write that has run to its end among those that ``pattern`` (a path or glob) names."""
    jvm = spark._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return found[0].getPath().getParent().toString() if found else None

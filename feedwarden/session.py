"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Contract datetimes are wall-clock times read as UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Folders are listed by this many tasks. By default each of up to 10,000 gets a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def use_job_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; returns the same session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and then gets a new temporary folder; on
    a cluster that would not be shared, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="feedwarden-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(root: str, name: str) -> str:
    """A new, unique sub-folder path under a root (not created here)."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later steps start there.

    They run in the session ``spark``, by default that of ``df``.
    """
    path = fresh_folder(checkpoint_root(df.sparkSession), name)
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)

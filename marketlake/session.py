"""Spark session and shared working folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting) and zone-free timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

def build_session(master: str | None = None, app_name: str = "marketlake", conf: dict | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (overridable by ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and stream state below it, so it must be a
    folder that the driver and all executors reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that a job named anew and wrote in the same run. Only the job that made it may call this."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder under the shared folder that is the same for the same ``key``.

    Used where a rerun must replace the earlier output (published tables).
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(key) if "://" not in key else key).hex[:12]
    return f"{shared_dir(spark)}/{name}-{digest}"

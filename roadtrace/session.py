"""Spark session settings used by the jobs, and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive re-planning (partition coalescing and
# skew-join splitting), and Arrow between Spark and Python. Points take about ten times as much memory
# as they do in a shuffle, so small partitions are joined up to 16 MB only: a task can sort that without
# spilling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "roadtrace",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied.

    On a cluster leave ``master`` unset and configure ``spark.checkpoint.dir`` to a shared
    folder; locally ``master`` may be ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Checkpoints go there. When the setting is absent in a local session, a fresh local folder is
    created and recorded in the session, so later calls agree. On a cluster that is an error:
    executors would each write to a disk of their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="roadtrace-shared-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.removeprefix("file:")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for the tables one job run writes."""
    path = os.path.join(shared_dir(spark), "roadtrace-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df, name: str):
    """Writes ``df`` once as Parquet under a new folder of the shared folder and reads it back.

    This cuts the lineage like a checkpoint, but computes the plan a single time (an eager RDD
    checkpoint runs it once to count and again to save), and a lost executor costs a re-read,
    not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)

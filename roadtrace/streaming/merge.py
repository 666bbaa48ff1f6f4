"""Keyed, idempotent merges of arriving batches into Parquet tables.

A target table is partitioned by a hash bucket of its key. Merging a batch inserts the rows
whose key is new and leaves known keys as they are, so re-applying a batch (after a restart,
or a reupload) changes nothing, and the result does not depend on batch boundaries. The
anti-join reads only the key columns of the target.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BUCKETS = 64
# Conditions of a missing folder, and of one to which only empty batches were written.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def with_new_keys(batch: DataFrame, target: str, key: str = "point_id",
                  buckets: int = KEY_BUCKETS) -> DataFrame:
    """One row for each ``key`` of ``batch`` that is not yet in ``target``, with ``key_bucket``."""
    rows = batch.dropDuplicates([key]).withColumn(
        "key_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    existing = read_if_exists(batch.sparkSession, target)
    if existing is None:
        return rows
    return rows.join(existing.select("key_bucket", key), ["key_bucket", key], "left_anti")


def append_rows(rows: DataFrame, target: str) -> None:
    """Adds rows of :func:`with_new_keys` to ``target``."""
    rows.write.mode("append").option("compression", "zstd").partitionBy("key_bucket").parquet(target)


def insert_new_keys(batch: DataFrame, target: str, key: str = "point_id",
                    buckets: int = KEY_BUCKETS) -> None:
    """Appends the rows of ``batch`` whose ``key`` is not yet in ``target``."""
    append_rows(with_new_keys(batch, target, key, buckets), target)


def read_merged(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The merged table without its bucket column; while nothing has arrived, no rows with the
    columns of ``schema``."""
    df = read_if_exists(spark, target)
    return spark.createDataFrame([], schema) if df is None else df.drop("key_bucket")

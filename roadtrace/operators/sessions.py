"""Gap-based sessions per vehicle, robust to a vehicle that holds a large share of all fixes.

A window over a whole vehicle would send every fix of a busy vehicle to one task. Instead
fixes are cut into time buckets per vehicle; the gap before each fix is taken inside its
bucket, and the first fix of a bucket looks back to the last fix of the vehicle's previous
non-empty bucket through a small per-bucket table (one row per vehicle and bucket). Session
numbers are likewise a running count inside the bucket plus the count of session starts in
earlier buckets. Only the per-bucket tables are ordered per vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(points: DataFrame, key: str = "entity_id", gap_s: float = 600.0,
               bucket_s: int = 3600) -> DataFrame:
    """Adds ``session_no`` (0-based per ``key``, in time order): a new session starts where
    the time since the key's previous fix exceeds ``gap_s``; equal times stay together."""
    us = F.unix_micros("time")
    pts = points.withColumns({"_us": us, "_bucket": F.floor(us / (bucket_s * 1_000_000))})
    last_in_bucket = pts.groupBy(key, "_bucket").agg(F.max("_us").alias("_last"))
    prev_bucket_last = last_in_bucket.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))) \
        .select(key, "_bucket", "_prev_last")
    w = Window.partitionBy(key, "_bucket").orderBy("_us")
    prev = F.coalesce(F.lag("_us").over(w), F.col("_prev_last"))
    flagged = pts.join(prev_bucket_last, [key, "_bucket"]).withColumn(
        "_start", (prev.isNull() | ((F.col("_us") - prev) > F.lit(gap_s * 1_000_000)))
        .cast("int"))
    starts = flagged.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n_starts"))
    offsets = starts.withColumn("_offset", F.coalesce(F.sum("_n_starts").over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).select(key, "_bucket", "_offset")
    # A range frame counts every row of an equal time together, so fixes that share a time
    # share a session whatever order the sort left them in. Only the first of them can start one.
    running = F.sum("_start").over(w.rangeBetween(Window.unboundedPreceding, 0))
    return flagged.join(offsets, [key, "_bucket"]) \
        .withColumn("session_no", (F.col("_offset") + running - 1).cast("long")) \
        .drop("_us", "_bucket", "_prev_last", "_start", "_offset")


def session_summary(sessions: DataFrame, key: str = "entity_id",
                    trip: str = "trajectory_id") -> DataFrame:
    """One row per session: first and last time, fix count and distinct trips."""
    return sessions.groupBy(key, "session_no").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("n_points"), F.countDistinct(trip).alias("n_trajectories")) \
        .drop("session_no")

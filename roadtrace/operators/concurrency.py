"""How many intervals of a key run at the same time.

Starts and ends become steps up and down, whose running sum is the number under way. A key may hold
a large share of all intervals, so the sum runs within time buckets; a small table with one row per
key and bucket brings what was under way before, and the time of the next step after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concurrent_intervals(intervals: DataFrame, key: str, bucket_s: int = 3600) -> DataFrame:
    """``key``, ``n_intervals``, ``max_concurrent`` and ``overlap_s``, the seconds during which two
    or more are under way.

    ``intervals`` has ``key`` and the times ``start`` and ``end``, the end not included. An interval
    without length only counts in ``n_intervals``.
    """
    steps = intervals.select(key, F.inline(F.array(
        F.struct(F.unix_micros("start").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("n")),
        F.struct(F.unix_micros("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("n"))))) \
        .groupBy(key, "at").agg(F.sum("step").alias("step"), F.sum("n").alias("n")) \
        .withColumn("bucket", F.floor(F.col("at") / (bucket_s * 1_000_000)))
    in_order = Window.partitionBy(key).orderBy("bucket")
    buckets = steps.groupBy(key, "bucket").agg(F.sum("step").alias("steps"), F.min("at").alias("at")) \
        .select(key, "bucket", (F.sum("steps").over(in_order) - F.col("steps")).alias("before"),
                F.lead("at").over(in_order).alias("next_bucket_at"))
    in_bucket = Window.partitionBy(key, "bucket").orderBy("at")
    under_way = steps.select(key, "bucket", "at", "n", F.sum("step").over(in_bucket).alias("steps"),
                             F.lead("at").over(in_bucket).alias("next")) \
        .join(buckets, [key, "bucket"]) \
        .select(key, "n", (F.col("before") + F.col("steps")).alias("running"),
                (F.coalesce("next", "next_bucket_at") - F.col("at")).alias("lasts"))
    return under_way.groupBy(key).agg(
        F.sum("n").alias("n_intervals"), F.max("running").alias("max_concurrent"),
        (F.sum(F.when(F.col("running") > 1, F.col("lasts")).otherwise(0)) / 1e6).alias("overlap_s"))

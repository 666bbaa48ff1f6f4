"""Ingestion jobs: typed, de-duplicated point tables with quarantine, and data-quality reports.

Jobs that persist tables take an optional ``out_dir``; without it they write under a new
folder in the cluster's shared folder (``spark.checkpoint.dir``). The returned DataFrame reads
the written table back, so the work is done once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtrace.functions.timeparse import parse_instant
from roadtrace.operators.points import (POINT_KEY, TRIP_KEY, assign_dense_ids, coordinate_forms,
                                        distinct_points, order_points, quarantined_points,
                                        strict_points, to_wgs84, tolerant_points, typed_points,
                                        with_lonlat)
from roadtrace.operators.spatial import decode_roads
from roadtrace.operators.timeseries import dedup_timestamps as keep_first_per_time
from roadtrace.operators.timeseries import duplicate_timestamps as repeated_times
from roadtrace.plans import common
from roadtrace.session import run_dir
from roadtrace.sources.tables import write_table


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


def ingest_history_points(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Writes the typed history table (``points``) and the quarantine of unreadable rows
    (``quarantine``: point_id, trajectory_id, raw coordinates, form); returns the points."""
    out = _out(spark, "ingest_history_points", out_dir)
    raw = common.raw_history(spark, data_dir)
    points = typed_points(raw).select(POINT_KEY, TRIP_KEY, "entity_id", "time", "lon", "lat")
    write_table(points, os.path.join(out, "points"))
    write_table(quarantined_points(raw), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "points"))


def eta_route_points(raw: DataFrame) -> DataFrame:
    """Valid distinct request points with ``seq`` (rank of point_id among the trip's kept rows)
    and ``start_time`` (time of the trip's lowest point_id among all its rows)."""
    first_time = raw.select(TRIP_KEY, POINT_KEY, "time") \
        .groupBy(TRIP_KEY).agg(F.min_by("time", POINT_KEY).alias("_start_text"))
    pts = typed_points(raw, keep=("entity_id", "type", "coordinates"))
    pts = order_points(pts, order_by="point_id")
    return pts.join(first_time, TRIP_KEY, "left") \
        .withColumn("start_time", parse_instant(F.col("_start_text"))).drop("_start_text")


def ingest_eta_requests(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Writes typed route points of arrival-time requests and their quarantine."""
    out = _out(spark, "ingest_eta_requests", out_dir)
    raw = common.raw_eta(spark, data_dir)
    routes = eta_route_points(raw).select(POINT_KEY, TRIP_KEY, "entity_id", "lon", "lat",
                                          "seq", "start_time")
    write_table(routes, os.path.join(out, "route_points"))
    write_table(quarantined_points(raw), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "route_points"))


def jump_requests(raw: DataFrame) -> DataFrame:
    """Distinct request rows with ``is_target`` (the trip's highest point_id) and parsed
    ``time``, ``lon``, ``lat`` (null on targets)."""
    rows = distinct_points(raw)
    w = Window.partitionBy(TRIP_KEY)
    rows = rows.withColumn("is_target", F.col(POINT_KEY) == F.max(POINT_KEY).over(w))
    rows = with_lonlat(rows).withColumn("time", parse_instant(F.col("time")))
    return rows.withColumns({
        "lon": F.when(~F.col("is_target"), F.col("lon")),
        "lat": F.when(~F.col("is_target"), F.col("lat")),
    })


def ingest_jump_requests(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Writes the known fixes and the asked-for targets of next-road requests; returns both,
    marked by ``is_target``. Non-target rows with unreadable coordinates are dropped."""
    out = _out(spark, "ingest_jump_requests", out_dir)
    rows = jump_requests(common.raw_jump(spark, data_dir)) \
        .where(F.col("is_target") | F.col("lon").isNotNull()) \
        .select(POINT_KEY, TRIP_KEY, "entity_id", "time", "lon", "lat", "is_target")
    write_table(rows, os.path.join(out, "requests"), partition_by=["is_target"])
    # A partition value reads back as text; the flag is restored to its boolean type.
    return spark.read.parquet(os.path.join(out, "requests")).select(
        POINT_KEY, TRIP_KEY, "entity_id", "time", "lon", "lat",
        F.col("is_target").cast("boolean").alias("is_target"))


def load_road_network(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Writes the decoded road table: vertex list, vertex count, bounding box, attributes."""
    out = _out(spark, "load_road_network", out_dir)
    decoded = decode_roads(common.roads(spark, data_dir)).select(
        "id", "vertices", "n_vertices", "min_lon", "min_lat", "max_lon", "max_lat",
        "highway", "lanes", "maxspeed", "tunnel", "bridge", "roundabout", "oneway")
    write_table(decoded, os.path.join(out, "roads"))
    return spark.read.parquet(os.path.join(out, "roads"))


def extract_lonlat_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row's lon and lat; any unreadable coordinate fails the job."""
    return strict_points(common.raw_history(spark, data_dir))


def clean_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-road request rows with a readable pair of numbers; others dropped, repeats kept."""
    return tolerant_points(common.raw_jump(spark, data_dir))


def gcj_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid distinct history point in WGS-84."""
    return to_wgs84(common.history_points(spark, data_dir)).select(POINT_KEY, TRIP_KEY,
                                                                   "lon", "lat")


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct history point's time as a UTC instant."""
    raw = distinct_points(common.raw_history(spark, data_dir).select(POINT_KEY, "time"))
    return raw.select(POINT_KEY, parse_instant(F.col("time")).alias("time"))


def order_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq`` of each valid point in its trip, by time (nulls last) then point_id."""
    return order_points(common.history_points(spark, data_dir)) \
        .select(POINT_KEY, TRIP_KEY, "time", "seq")


def assign_dense_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 of the valid points in ascending point_id."""
    return assign_dense_ids(common.history_points(spark, data_dir).select(POINT_KEY)) \
        .select(POINT_KEY, "dense_id")


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times held by two or more distinct points of a trip, coordinates ignored."""
    raw = distinct_points(common.raw_history(spark, data_dir)
                          .select(POINT_KEY, TRIP_KEY, "time"))
    return repeated_times(raw.withColumn("time", parse_instant(F.col("time")))) \
        .select(TRIP_KEY, "time", F.col("n_points").cast("long"))


def dedup_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid point per trip and time: the lowest point_id."""
    return keep_first_per_time(common.history_points(spark, data_dir)) \
        .select(POINT_KEY, TRIP_KEY, "time", "lon", "lat")


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """point_ids uploaded more than once, with row and distinct-version counts."""
    raw = common.raw_history(spark, data_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(POINT_KEY).agg(F.sum("_n").cast("long").alias("n_rows"),
                                           F.count(F.lit(1)).cast("long").alias("n_versions")) \
        .where(F.col("n_rows") > 1)


def coordinate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points of each feed counted by the form of their coordinate text."""
    feeds = {"traj_points": common.raw_history, "eta_tasks": common.raw_eta,
             "jump_tasks": common.raw_jump}
    out = None
    for name, reader in feeds.items():
        counts = coordinate_forms(reader(spark, data_dir)).groupBy("category") \
            .agg(F.count(F.lit(1)).alias("n_points")) \
            .select(F.lit(name).alias("table_name"), "category", "n_points")
        out = counts if out is None else out.unionByName(counts)
    return out


def out_of_order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late fixes: numbered after a fix of the same trip with a strictly later time; ``lag_s``
    is the largest such difference."""
    raw = distinct_points(common.raw_history(spark, data_dir)
                          .select(POINT_KEY, TRIP_KEY, "time"))
    pts = raw.withColumn("time", parse_instant(F.col("time"))).where(F.col("time").isNotNull())
    before = Window.partitionBy(TRIP_KEY).orderBy(POINT_KEY) \
        .rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("time").over(before)
    return pts.withColumn("_latest", latest).where(F.col("_latest") > F.col("time")) \
        .select(POINT_KEY, TRIP_KEY, "time",
                ((F.unix_micros("_latest") - F.unix_micros("time")) / 1e6).alias("lag_s"))


def top_vehicles_by_points(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most distinct history points, with their share."""
    raw = distinct_points(common.raw_history(spark, data_dir)
                          .select(POINT_KEY, TRIP_KEY, "entity_id"))
    per = raw.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_points"),
                                       F.countDistinct(TRIP_KEY).alias("n_trajectories"))
    total = raw.count()
    top = per.orderBy(F.col("n_points").desc(), F.col("entity_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_points").desc(), F.col("entity_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_id",
                      F.col("n_points").cast("long"), F.col("n_trajectories").cast("long"),
                      (F.col("n_points") / F.lit(max(total, 1))).alias("share"))

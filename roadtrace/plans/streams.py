"""Streaming jobs over the history feed.

Each job reads ``traj_points`` as a stream with the declared schema, merges every micro-batch
into keyed Parquet tables (new keys inserted, known keys left alone) and saves its progress in
a checkpoint folder. Run again with the same ``out_dir`` a job resumes from its saved
progress; a replayed or re-uploaded batch adds nothing. Derived tables (traffic windows,
sessions) are computed from the merged state, so late rows are never dropped; each run writes
them to a new subfolder, so no earlier result is replaced.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.functions.timeparse import parse_instant
from roadtrace.operators.points import POINT_KEY, TRIP_KEY, quarantined_points, typed_points
from roadtrace.operators.sessions import session_summary, sessionize
from roadtrace.operators.spatial import RoadIndex
from roadtrace.plans import common
from roadtrace.session import run_dir
from roadtrace.sources.tables import HISTORY_TABLE, table_path, write_table
from roadtrace.streaming.feeds import read_point_stream, run_batches
from roadtrace.streaming.late import LATE_SCHEMA, STATE_PROVIDER, late_fixes
from roadtrace.streaming.merge import append_rows, insert_new_keys, read_merged, with_new_keys

MATCH_SCHEMA_COLUMNS = [POINT_KEY, TRIP_KEY, "lon", "lat", "matched_road_id", "snap_lon",
                        "snap_lat"]


FIX_SCHEMA = f"{POINT_KEY} long, {TRIP_KEY} long, entity_id long, time timestamp"
POINTS_SCHEMA = f"{FIX_SCHEMA}, lon double, lat double"
MATCH_SCHEMA = f"{POINTS_SCHEMA}, matched_road_id long, snap_lon double, snap_lat double"


def _history_stream(spark: SparkSession, data_dir: str, max_files: int | None):
    """The history feed as a stream; the batch read first checks the expected columns."""
    common.raw_history(spark, data_dir)
    return read_point_stream(spark, table_path(data_dir, HISTORY_TABLE), max_files)


def merge_point_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintains the typed history table by merging arriving batches keyed by point_id;
    unreadable rows go to a quarantine table merged the same way."""
    out = out_dir or run_dir(spark, "merge_point_batches")
    points_path, quarantine_path = os.path.join(out, "points"), os.path.join(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(typed_points(batch, copies=True), points_path)
        insert_new_keys(quarantined_points(batch), quarantine_path)

    run_batches(_history_stream(spark, data_dir, max_files_per_trigger), handle,
                os.path.join(out, "_progress"))
    return read_merged(spark, points_path, POINTS_SCHEMA).select(POINT_KEY, TRIP_KEY, "entity_id", "time",
                                                  "lon", "lat")


def _match_new_points(batch: DataFrame, road_index: RoadIndex, target: str,
                      keep: tuple[str, ...], measures: tuple[str, ...] = ()) -> DataFrame:
    """The batch's valid points that ``target`` does not hold yet, matched to their roads: their columns
    ``keep``, which alone are written on the way, and ``measures`` of the match."""
    points = with_new_keys(typed_points(batch, copies=True), target)
    needed = dict.fromkeys([*keep, "lon", "lat"])
    return common.match_points(points.select(*needed), road_index, carry=keep, measures=measures)


def stream_map_match_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Map-matches history fixes as they arrive and upserts them into the match table by
    point_id; unreadable rows go to the quarantine."""
    out = out_dir or run_dir(spark, "stream_map_match_history")
    matches_path = os.path.join(out, "matches")
    quarantine_path = os.path.join(out, "quarantine")
    road_index = RoadIndex(common.roads(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_rows(_match_new_points(
            batch, road_index, matches_path,
            keep=(POINT_KEY, TRIP_KEY, "entity_id", "time", "lon", "lat", "key_bucket"),
            measures=("snap_lon", "snap_lat")).select(
            POINT_KEY, TRIP_KEY, F.col("wlon").alias("lon"), F.col("wlat").alias("lat"),
            "matched_road_id", "snap_lon", "snap_lat", "entity_id", "time", "key_bucket"),
            matches_path)
        insert_new_keys(quarantined_points(batch), quarantine_path)

    run_batches(_history_stream(spark, data_dir, max_files_per_trigger), handle,
                os.path.join(out, "_progress"))
    return read_merged(spark, matches_path, MATCH_SCHEMA).select(*MATCH_SCHEMA_COLUMNS)


def stream_road_traffic_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                window: str = "15 minutes") -> DataFrame:
    """Fixes and distinct trips per road in fifteen-minute windows of fix time.

    Arriving fixes are matched and merged into the keyed match table, which is the job's state.
    The window table is counted from that state once the available input is consumed, so a late
    fix lands in its window whenever it arrives, and a repeated upload is counted once.
    """
    out = out_dir or run_dir(spark, "stream_road_traffic_windows")
    matches_path = os.path.join(out, "matches")
    windows_path = os.path.join(out, "windows", f"run-{uuid.uuid4().hex[:12]}")
    road_index = RoadIndex(common.roads(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_rows(_match_new_points(
            batch, road_index, matches_path, keep=(POINT_KEY, TRIP_KEY, "time", "key_bucket")).select(
            POINT_KEY, TRIP_KEY, "matched_road_id", "time", "key_bucket"), matches_path)

    run_batches(_history_stream(spark, data_dir, max_files_per_trigger), handle,
                os.path.join(out, "_progress"))
    merged = read_merged(spark, matches_path, MATCH_SCHEMA).where(F.col("time").isNotNull())
    counts = merged.groupBy(F.col("matched_road_id").alias("road_id"),
                            F.window("time", window)["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_points"), F.countDistinct(TRIP_KEY).alias("n_trajectories"))
    write_table(counts, windows_path)
    return spark.read.parquet(windows_path)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            gap_s: float = 600.0) -> DataFrame:
    """Driving sessions per vehicle, split where more than ``gap_s`` seconds pass without a
    fix. Arriving fixes (any coordinates, known time) are merged by point_id; sessions are
    computed from the merged fixes with the skew-robust bucketed sessionizer."""
    out = out_dir or run_dir(spark, "stream_vehicle_sessions")
    fixes_path = os.path.join(out, "fixes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fixes = batch.select(POINT_KEY, TRIP_KEY, "entity_id",
                             parse_instant(F.col("time")).alias("time"))
        fixes = fixes.where(F.col("time").isNotNull())
        insert_new_keys(fixes, fixes_path)

    run_batches(_history_stream(spark, data_dir, max_files_per_trigger), handle,
                os.path.join(out, "_progress"))
    sessions = session_summary(sessionize(read_merged(spark, fixes_path, FIX_SCHEMA), gap_s=gap_s))
    sessions_path = os.path.join(out, "sessions", f"run-{uuid.uuid4().hex[:12]}")
    write_table(sessions, sessions_path)
    return spark.read.parquet(sessions_path)


def stream_late_fix_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Fixes that arrived after a later fix of the same trip, with their delay and their batch. Each
    batch's late fixes are written as it ends, exactly once, and a stopped job goes on from there."""
    out = out_dir or run_dir(spark, "stream_late_fix_report")
    late_path = os.path.join(out, "late_fixes")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STATE_PROVIDER)
    try:
        late_fixes(_history_stream(spark, data_dir, max_files_per_trigger)).writeStream \
            .format("parquet").option("checkpointLocation", os.path.join(out, "_progress")) \
            .trigger(availableNow=True).start(late_path).awaitTermination()
    finally:
        spark.conf.set(provider, before)
    return read_merged(spark, late_path, LATE_SCHEMA)

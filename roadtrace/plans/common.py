"""Shared inputs of the jobs: typed point feeds, the road table and matched history.

Every job takes a data folder holding the Parquet tables ``traj_points``, ``eta_tasks``,
``jump_tasks`` and ``roads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.functions.geodesy import gcj02_to_wgs84
from roadtrace.operators.points import POINT_KEY, TRIP_KEY, to_wgs84, typed_points
from roadtrace.operators.spatial import nearest_road
from roadtrace.operators.trips import timed
from roadtrace.session import apply_job_conf
from roadtrace.sources.tables import (ETA_TABLE, HISTORY_TABLE, JUMP_TABLE, ROAD_TABLE,
                                      read_points, read_roads, table_path)


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history feed."""
    apply_job_conf(spark)
    return read_points(spark, table_path(data_dir, HISTORY_TABLE),
                       required=("point_id", "trajectory_id", "entity_id", "time",
                                 "coordinates"))


def raw_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw arrival-time request feed."""
    apply_job_conf(spark)
    return read_points(spark, table_path(data_dir, ETA_TABLE),
                       required=("point_id", "trajectory_id", "entity_id", "time",
                                 "coordinates"))


def raw_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw next-road request feed."""
    apply_job_conf(spark)
    return read_points(spark, table_path(data_dir, JUMP_TABLE),
                       required=("point_id", "trajectory_id", "coordinates"))


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road table."""
    apply_job_conf(spark)
    return read_roads(spark, table_path(data_dir, ROAD_TABLE))


def history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct history points: ``point_id, trajectory_id, entity_id, time, lon, lat``
    (GCJ-02)."""
    return typed_points(raw_history(spark, data_dir))


def with_wgs(points: DataFrame) -> DataFrame:
    """Adds ``wlon``, ``wlat``: the WGS-84 position of GCJ-02 ``lon``, ``lat``."""
    return to_wgs84(points, out_lon="wlon", out_lat="wlat")


def match_points(points: DataFrame, road_table, by: str = "geometry", **options) -> DataFrame:
    """Nearest road of each point with GCJ-02 ``lon``/``lat``; matching uses WGS-84, which is added
    as ``wlon``, ``wlat`` where the result has ``lon`` and ``lat``. ``road_table`` is the road table or a
    prepared road index, ``options`` are those of :func:`nearest_road`."""
    wlon, wlat = gcj02_to_wgs84(F.col("lon"), F.col("lat"))
    matched = nearest_road(points, road_table, x=wlon, y=wlat, by=by, **options)
    return with_wgs(matched) if {"lon", "lat"} <= set(matched.columns) else matched


def matched_history(spark: SparkSession, data_dir: str, road_index=None,
                    measures: tuple[str, ...] = (), timed_only: bool = False,
                    carry: tuple[str, ...] = (POINT_KEY, TRIP_KEY, "time", "lon", "lat")) -> DataFrame:
    """Distinct valid history points with ``matched_road_id``, their columns ``carry``, and those of
    ``snap_lon``, ``snap_lat`` and ``snap_distance`` that ``measures`` names; ``wlon``, ``wlat`` too where
    ``lon`` and ``lat`` are carried. ``road_index`` is a prepared road index to reuse, if the job has
    one. Carry what is needed only: it is shuffled and written."""
    road_table = roads(spark, data_dir) if road_index is None else road_index
    points = typed_points(raw_history(spark, data_dir), copies=True)
    if timed_only:
        points = timed(points)
    needed = dict.fromkeys([POINT_KEY, *carry, "lon", "lat"])
    return match_points(points.select(*needed), road_table, measures=measures, carry=carry,
                        copies=True)


def timed_matched_history(spark: SparkSession, data_dir: str, road_index=None,
                          places: bool = True) -> DataFrame:
    """Matched history points that carry a time, with or without their ``places``."""
    return matched_history(spark, data_dir, road_index, timed_only=True,
                           carry=(POINT_KEY, TRIP_KEY, "time", *["lon", "lat"] * places))

"""Jobs over the history feed: map matching, legs, trip and vehicle summaries, road usage and
road sequences.

Matched history is computed once per job: valid points are matched with the lists of roads near each
grid cell and written. Large lists and the points are shuffled on the cell, which also brings copies
of a point together; small ones are broadcast, and copies are dropped in a shuffle on point_id. The
per-trip windows then shuffle once on trajectory_id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtrace.functions.timeparse import parse_instant
from roadtrace.operators.concurrency import concurrent_intervals
from roadtrace.operators.metrics import distinct_estimate
from roadtrace.operators.percentiles import exact_percentiles
from roadtrace.operators.points import POINT_KEY, TRIP_KEY, assign_dense_ids
from roadtrace.operators.routes import CHANGE_COST, cheapest_roads
from roadtrace.operators.sequences import last_two_roads, pad_sequence, transitions
from roadtrace.operators.sequences import next_road_examples as examples_of
from roadtrace.operators.sequences import road_sequences as sequences_of
from roadtrace.operators.similarity import most_similar
from roadtrace.operators.spatial import RoadIndex, attach_road_attributes, roads_near
from roadtrace.operators.trips import arrival_offsets, terminal_flags, timed, with_legs
from roadtrace.operators.trips import fill_leg_gaps as fill_gaps
from roadtrace.plans import common
from roadtrace.plans.ingest import jump_requests
from roadtrace.session import materialize, run_dir
from roadtrace.sources.tables import write_table



def _match_columns(matched: DataFrame) -> DataFrame:
    return matched.select(POINT_KEY, TRIP_KEY, F.col("wlon").alias("lon"),
                          F.col("wlat").alias("lat"), "matched_road_id", "snap_lon", "snap_lat")


def map_match_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nearest road and snapped position of every valid history point; writes the match
    table."""
    out = out_dir or run_dir(spark, "map_match_history")
    matches = _match_columns(common.matched_history(
        spark, data_dir, measures=("snap_lon", "snap_lat"), carry=(POINT_KEY, TRIP_KEY, "lon", "lat")))
    write_table(matches, os.path.join(out, "matches"))
    return spark.read.parquet(os.path.join(out, "matches"))


def jump_known_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid known fixes of next-road requests (every row but each trip's highest id)."""
    rows = jump_requests(common.raw_jump(spark, data_dir))
    return rows.where(~F.col("is_target") & F.col("lon").isNotNull()) \
        .select(POINT_KEY, TRIP_KEY, "entity_id", "time", "lon", "lat")


def map_match_jump_requests(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Nearest road of each known fix of the next-road requests; writes the match table."""
    out = out_dir or run_dir(spark, "map_match_jump_requests")
    matched = common.match_points(jump_known_fixes(spark, data_dir), common.roads(spark, data_dir))
    write_table(_match_columns(matched), os.path.join(out, "matches"))
    return spark.read.parquet(os.path.join(out, "matches"))


def nearest_road_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road whose bounding box is nearest to each valid history point."""
    pts = common.history_points(spark, data_dir).select(POINT_KEY, "lon", "lat")
    m = common.match_points(pts, common.roads(spark, data_dir), by="bbox")
    return m.select(POINT_KEY, "matched_road_id", "box_distance")


def matched_legs(spark: SparkSession, data_dir: str,
                 matched: DataFrame | None = None) -> DataFrame:
    """Timed matched history points with legs in travel order (GCJ-02 distances).

    ``matched`` is the matched history when the caller already has it."""
    if matched is None:
        matched = common.timed_matched_history(spark, data_dir)
    return with_legs(timed(matched))


def matched_history_enriched(spark: SparkSession, data_dir: str,
                             matched: DataFrame | None = None,
                             road_table: DataFrame | None = None) -> DataFrame:
    """The speed model's training table: timed matched points, their leg speed and road
    attributes, taken from ``road_table`` if given."""
    legs = matched_legs(spark, data_dir, matched)
    if road_table is None:
        road_table = common.roads(spark, data_dir)
    enriched = attach_road_attributes(legs, road_table)
    return enriched.select(POINT_KEY, TRIP_KEY, "time", "leg_speed", "matched_road_id",
                           "highway", "lanes", "tunnel", "bridge", "roundabout", "oneway")


def road_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips matched to each road, zero for roads no point matched."""
    counts = common.matched_history(spark, data_dir, carry=(TRIP_KEY,)).groupBy(
        F.col("matched_road_id").alias("road_id")).agg(
        F.countDistinct(TRIP_KEY).alias("n_trajectories"))
    road_ids = common.roads(spark, data_dir).select(F.col("id").alias("road_id"))
    return road_ids.join(counts, "road_id", "left") \
        .select("road_id", F.coalesce("n_trajectories", F.lit(0)).cast("long")
                .alias("n_trajectories"))


def approx_distinct_trips_per_road(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct trips per matched road (relative error ``rsd``)."""
    return common.matched_history(spark, data_dir, carry=(TRIP_KEY,)).groupBy(
        F.col("matched_road_id").alias("road_id")).agg(
        F.greatest(distinct_estimate(TRIP_KEY, rsd), F.lit(1)).cast("long")
        .alias("approx_trajectories"))


def _highway_of_match(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_road_attributes(df, common.roads(spark, data_dir), attributes=["highway"])


def approx_snap_distance_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Per class of the matched road: point count, largest snap distance and approximate
    50th, 95th and 99.9th percentiles."""
    matched = common.matched_history(spark, data_dir, measures=("snap_distance",), carry=())
    m = _highway_of_match(matched, spark, data_dir)
    q = F.percentile_approx("snap_distance", [0.5, 0.95, 0.999], accuracy)
    return m.groupBy("highway").agg(F.count(F.lit(1)).alias("n_points"),
                                    F.max("snap_distance").alias("max_distance"),
                                    q.alias("_q")) \
        .select("highway", "n_points", "max_distance", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p999"))


def _non_first_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = matched_legs(spark, data_dir).where(~F.col("_first"))
    return _highway_of_match(legs, spark, data_dir)


def approx_speed_quantiles_by_class(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Per class of the matched road: leg count and approximate median, 90th and 99th
    percentile leg speed."""
    q = F.percentile_approx("leg_speed", [0.5, 0.9, 0.99], accuracy)
    return _non_first_legs(spark, data_dir).groupBy("highway") \
        .agg(F.count(F.lit(1)).alias("n_legs"), q.alias("_q")) \
        .select("highway", "n_legs", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def road_class_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed leg speed by class of the matched road and UTC hour of the fix."""
    return _non_first_legs(spark, data_dir) \
        .groupBy("highway", F.hour("time").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n_legs"), F.avg("leg_speed").alias("mean_speed"))


def history_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes, planar distance and speed of the leg into each timed history point."""
    return with_legs(timed(common.history_points(spark, data_dir))) \
        .select(POINT_KEY, TRIP_KEY, "leg_minutes", "leg_distance", "leg_speed")


def fill_leg_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg minutes by point_id order, with unknown legs filled from the next known one."""
    return fill_gaps(common.history_points(spark, data_dir)) \
        .select(POINT_KEY, TRIP_KEY, "leg_minutes", "filled_minutes")


def leg_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg distance over the trip's mean leg speed, zero when that speed is zero."""
    legs = with_legs(timed(common.history_points(spark, data_dir)))
    legs = legs.withColumn("stand_in_speed", F.avg("leg_speed").over(Window.partitionBy(TRIP_KEY)))
    return legs.select(POINT_KEY, TRIP_KEY, "stand_in_speed",
                       F.when(F.col("stand_in_speed") == 0, F.lit(0.0)).otherwise(
                           F.col("leg_distance") / F.col("stand_in_speed"))
                       .alias("travel_minutes"))


def arrival_times_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's arrival offsets rebuilt from its start and observed leg speeds, beside the
    observed offsets."""
    legs = with_legs(timed(common.history_points(spark, data_dir)))
    arrivals = arrival_offsets(legs, speed="leg_speed")
    start = F.min("time").over(Window.partitionBy(TRIP_KEY))
    return arrivals.select(POINT_KEY, TRIP_KEY,
                           (F.col("arrival_minutes") * 60.0).alias("arrival_offset_s"),
                           ((F.unix_micros("time") - F.unix_micros(start)) / 1e6)
                           .alias("observed_offset_s"))


def terminal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last point of each trip with two or more timed points (ties to the highest id)."""
    flagged = terminal_flags(timed(common.history_points(spark, data_dir)))
    return flagged.where(F.col("is_last") & (F.col("n_in_trip") >= 2)) \
        .select(TRIP_KEY, POINT_KEY, "time", "lon", "lat")


def filter_short_trajectories(spark: SparkSession, data_dir: str, min_points: int = 2) -> DataFrame:
    """Points of trips holding at least ``min_points`` timed valid points."""
    pts = timed(common.history_points(spark, data_dir))
    n = F.count(F.lit(1)).over(Window.partitionBy(TRIP_KEY))
    return pts.withColumn("_n", n).where(F.col("_n") >= min_points).select(POINT_KEY, TRIP_KEY)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: vehicle, fix count, start, end, duration and planar path length."""
    legs = with_legs(timed(common.history_points(spark, data_dir)))
    return legs.groupBy(TRIP_KEY).agg(
        F.min("entity_id").alias("entity_id"), F.count(F.lit(1)).alias("n_points"),
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.sum("leg_distance").alias("path_deg")) \
        .select(TRIP_KEY, "entity_id", "n_points", "start_time", "end_time",
                ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6)
                .alias("duration_s"), "path_deg")


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fixes and planar distance per vehicle and UTC day; a leg counts on the day of
    its later point. Aggregated with map-side combining, so a vehicle holding a large share of
    all fixes is reduced inside each task before the shuffle."""
    legs = with_legs(timed(common.history_points(spark, data_dir)))
    return legs.groupBy("entity_id", F.to_date("time").alias("day")).agg(
        F.countDistinct(TRIP_KEY).alias("n_trajectories"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("leg_distance").alias("distance_deg"))


def road_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched road ids of each trip's timed points in travel order, repeats kept."""
    return sequences_of(common.timed_matched_history(spark, data_dir, places=False))


def next_road_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per trip of two or more timed points: earlier roads, and the last road."""
    return examples_of(sequences_of(common.timed_matched_history(spark, data_dir, places=False)))


def max_prefix_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest training prefix and the number of examples. Both depend only on point counts,
    so no matching is needed."""
    counts = timed(common.history_points(spark, data_dir)).groupBy(TRIP_KEY) \
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return counts.agg(F.max(F.col("_n") - 1).cast("int").alias("max_prefix_length"),
                      F.count(F.lit(1)).alias("n_examples"))


def longest_prefix(spark: SparkSession, data_dir: str) -> int:
    """The longest training prefix length as a number."""
    return max_prefix_length(spark, data_dir).first()["max_prefix_length"] or 0


def request_sequences(spark: SparkSession, data_dir: str, road_index=None) -> DataFrame:
    """Matched road sequences of each next-road request's known fixes, by point_id."""
    road_table = common.roads(spark, data_dir) if road_index is None else road_index
    matched = common.match_points(jump_known_fixes(spark, data_dir), road_table)
    return sequences_of(matched, order=(POINT_KEY,))


def pad_request_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request road sequences padded with zeros, or cut, to the training prefix length."""
    n = longest_prefix(spark, data_dir)
    return request_sequences(spark, data_dir).select(TRIP_KEY,
                                                     pad_sequence("roads", n).alias("features"))


def road_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of direct moves from one road to another, with the distinct trips showing
    them."""
    t = transitions(common.timed_matched_history(spark, data_dir, places=False))
    return t.groupBy("from_road_id", "to_road_id").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.countDistinct(TRIP_KEY).alias("n_trajectories"))


def next_hop_stay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips whose last point stays on the road of the point before it."""
    pairs = last_two_roads(common.timed_matched_history(spark, data_dir, places=False))
    return pairs.agg(F.count(F.lit(1)).alias("n_examples"),
                     F.sum((F.col("last_road") == F.col("previous_road")).cast("long"))
                     .alias("n_stay")) \
        .select("n_examples", F.coalesce("n_stay", F.lit(0)).cast("long").alias("n_stay"),
                F.when(F.col("n_examples") == 0, F.lit(0.0))
                .otherwise(F.col("n_stay") / F.col("n_examples")).alias("stay_accuracy"))


def encode_road_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes 0..K-1 of the roads that end trips, in ascending road id."""
    labels = examples_of(sequences_of(common.timed_matched_history(spark, data_dir, places=False))) \
        .select(F.col("label_road_id").alias("road_id")).distinct()
    return assign_dense_ids(labels, order_col="road_id", out="code") \
        .select("road_id", F.col("code").cast("int"))


def drop_terminal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-road request rows other than each trip's asked-for final row, text unchanged."""
    rows = jump_requests(common.raw_jump(spark, data_dir))
    return rows.where(~F.col("is_target")).select(POINT_KEY, TRIP_KEY, "coordinates")


def map_match_routes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roads of the timed history points such that whole trips stay on few and near roads: the sum of
    distances and changes of road is the smallest possible. Writes the match table."""
    out = out_dir or run_dir(spark, "map_match_routes")
    index = RoadIndex(common.roads(spark, data_dir))
    matched = common.matched_history(spark, data_dir, index, measures=("snap_distance",),
                                     timed_only=True)
    near = roads_near(matched, index, 2 * CHANGE_COST, x="wlon", y="wlat", carry=(TRIP_KEY, "time"))
    routes = cheapest_roads(near)
    write_table(routes, os.path.join(out, "matches"))
    return spark.read.parquet(os.path.join(out, "matches"))


def matching_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each valid history point to its nearest and to its second-nearest road, and the
    gap between them, which is small where the match is ambiguous."""
    index = RoadIndex(common.roads(spark, data_dir))
    first = common.matched_history(spark, data_dir, index, measures=("snap_distance", "second_distance"),
                                   carry=(POINT_KEY, "lon", "lat")) \
        .select(POINT_KEY, "lon", "lat", F.col("matched_road_id").alias("first_road"),
                F.round("snap_distance", 6).alias("distance"), "second_distance")
    # The search for the nearest road already meets the second-nearest one, unless that is far away.
    carry = (POINT_KEY, "first_road", "distance")
    far = common.match_points(first.where("second_distance is null"), index, other_than="first_road",
                              measures=("snap_distance",), carry=carry, beyond_reach=True)
    both = first.where("second_distance is not null").select(*carry, "second_distance") \
        .unionByName(far.select(*carry, F.col("snap_distance").alias("second_distance"))) \
        .withColumn("second_distance", F.round("second_distance", 6))
    return both.select(POINT_KEY, F.col("first_road").alias("matched_road_id"), "distance",
                       "second_distance",
                       (F.col("second_distance") - F.col("distance")).alias("gap"))


def similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each history trip the other trip whose set of roads is most alike."""
    return most_similar(common.matched_history(spark, data_dir, carry=(TRIP_KEY,)), TRIP_KEY,
                        "matched_road_id", "similar_trajectory_id")


def road_hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg count, mean and 15th, 50th and 85th percentile leg speed per matched road and hour of the
    week, counted from Monday 00:00 UTC."""
    keys = ["road_id", "hour_of_week"]
    hour = F.weekday("time") * 24 + F.hour("time")
    legs = materialize(matched_legs(spark, data_dir).where(~F.col("_first")).select(
        F.col("matched_road_id").alias("road_id"), hour.cast("int").alias("hour_of_week"),
        "leg_speed"), "road-hour-legs")
    return exact_percentiles(legs, keys, "leg_speed", {"p15": 0.15, "p50": 0.5, "p85": 0.85},
                             (F.count("*").alias("n_legs"), F.avg("leg_speed").alias("mean_speed"))) \
        .select(*keys, "n_legs", "mean_speed", "p15", "p50", "p85")


def concurrent_trips_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips of each vehicle id run at the same time: an id that several vehicles share
    shows trips that overlap. A trip lasts from its first to its last fix that has a time."""
    fixes = common.raw_history(spark, data_dir).select(
        "entity_id", TRIP_KEY, parse_instant(F.col("time")).alias("time")).where("time is not null")
    trips = fixes.groupBy("entity_id", TRIP_KEY).agg(F.min("time").alias("start"),
                                                     F.max("time").alias("end"))
    return concurrent_intervals(trips, "entity_id").withColumnRenamed("n_intervals", "n_trips")

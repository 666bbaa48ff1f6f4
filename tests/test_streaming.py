"""Streaming jobs: keyed merges are idempotent and a rerun resumes from saved progress."""

import datetime as dt
import os

from roadtrace.operators.spatial import RoadIndex
from roadtrace.plans.streams import (_match_new_points, merge_point_batches,
                                     stream_late_fix_report, stream_map_match_history,
                                     stream_vehicle_sessions)
from roadtrace.sources.tables import POINT_SCHEMA, ROAD_SCHEMA
from roadtrace.streaming.merge import insert_new_keys, read_merged, with_new_keys


def feed_rows(ids, trip=1, entity=5, minutes=None):
    # Made-up history fixes one minute apart along a straight line.
    minutes = minutes or {}
    return [(i, "trajectory",
             (dt.datetime(2024, 3, 4, 8) + dt.timedelta(minutes=minutes.get(i, i)))
             .strftime("%Y-%m-%dT%H:%M:%SZ"),
             entity, f"[{116.0 + i * 1e-4:.6f},39.000000]", trip) for i in ids]


def hash_tables(rows):
    """How many steps of the plan of ``rows`` hold their input in a hash table."""
    return rows._jdf.queryExecution().executedPlan().toString().count("HashAggregate(")


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, POINT_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "traj_points.parquet", name))


def test_insert_new_keys_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "point_id long, v string")
    insert_new_keys(batch, target)
    insert_new_keys(batch, target)
    insert_new_keys(spark.createDataFrame([(2, "z"), (3, "c")], "point_id long, v string"),
                    target)
    got = sorted((r.point_id, r.v) for r in read_merged(spark, target, "point_id long, v string").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_merge_resumes_and_ignores_reuploads(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    write_batch(spark, data, "part=0", feed_rows(range(0, 5)))
    first = merge_point_batches(spark, data, out_dir=out)
    assert sorted(r.point_id for r in first.collect()) == list(range(5))
    # A later batch repeats two uploaded rows and brings a late fix and new ones.
    write_batch(spark, data, "part=1", feed_rows([3, 4, 5, 6]) + feed_rows([7], minutes={7: -3}))
    again = merge_point_batches(spark, data, out_dir=out)
    assert sorted(r.point_id for r in again.collect()) == list(range(8))
    assert again.count() == 8


def test_sessions_after_restart(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    write_batch(spark, data, "part=0", feed_rows(range(0, 3), minutes={0: 0, 1: 5, 2: 30}))
    stream_vehicle_sessions(spark, data, out_dir=out)
    write_batch(spark, data, "part=1", feed_rows([3, 2], minutes={3: 12, 2: 30}))
    rows = stream_vehicle_sessions(spark, data, out_dir=out).collect()
    got = sorted((r.session_start.minute, r.session_end.minute, r.n_points) for r in rows)
    assert got == [(0, 12, 3), (30, 30, 1)]


def test_matches_survive_restart_and_reupload(spark, tmp_path):
    folder, out = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.createDataFrame(
        [{"id": i, "geometry": f"LINESTRING (115.9 {lat}, 116.1 {lat})"}
         for i, lat in ((1, 38.99), (2, 39.2))], ROAD_SCHEMA).write.parquet(folder + "/roads.parquet")
    write_batch(spark, folder, "part=0", feed_rows(range(4)))
    first = stream_map_match_history(spark, folder, out_dir=out).collect()
    assert {(r.point_id, r.matched_road_id) for r in first} == {(i, 1) for i in range(4)}
    # The second upload repeats two fixes, brings a new one and one that can't be read (made up).
    write_batch(spark, folder, "part=1", feed_rows([2, 3, 4]) + [(9, "trajectory", "", 5, "[]", 1)])
    again = stream_map_match_history(spark, folder, out_dir=out).collect()
    assert sorted(r.point_id for r in again) == list(range(5))
    assert set(first) < set(again)


def test_feed_without_usable_rows_gives_empty_tables(spark, tmp_path):
    # Made-up fixes whose coordinates and times can't be read.
    folder = str(tmp_path / "feed")
    rows = [(i, "trajectory", "soon", 5, "here", 1) for i in range(3)]
    write_batch(spark, folder, "part=0", rows)
    points = merge_point_batches(spark, folder, str(tmp_path / "points"))
    assert points.count() == 0 and points.columns[-2:] == ["lon", "lat"]
    assert stream_vehicle_sessions(spark, folder, str(tmp_path / "sessions")).count() == 0


def test_late_fixes_across_batches_and_restarts(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    # Fix 3 is late within its batch; copies count at their first arrival only.
    write_batch(spark, data, "part=0", feed_rows([0, 1, 2, 3], minutes={3: 1}) + feed_rows([2]))
    first = stream_late_fix_report(spark, data, out_dir=out)
    assert [(r.point_id, r.delay_s, r.batch_id) for r in first.collect()] == [(3, 60.0, 0)]
    # Fix 4 is late after the first batch's fix 2; fix 1 arrives again; trip 2 is on time.
    write_batch(spark, data, "part=1", feed_rows([1, 4, 5], minutes={4: -10})
                + feed_rows([6], trip=2, minutes={6: -50}))
    again = stream_late_fix_report(spark, data, out_dir=out)
    got = sorted((r.point_id, r.trajectory_id, r.delay_s, r.batch_id) for r in again.collect())
    assert got == [(3, 1, 60.0, 0), (4, 1, 720.0, 1)]
    assert stream_late_fix_report(spark, data, out_dir=out).count() == 2


def test_late_fixes_of_trips_that_share_a_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadtrace.streaming.late.TRIP_GROUPS", 1)
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_batch(spark, data, "part=0", feed_rows([0, 1, 2], trip=1, minutes={0: 50, 1: 40, 2: 60})
                + feed_rows([3, 4], trip=2, minutes={3: 5, 4: 6}))
    stream_late_fix_report(spark, data, out_dir=out)
    write_batch(spark, data, "part=1", feed_rows([5], trip=2, minutes={5: 4})
                + feed_rows([6], trip=3, minutes={6: 0}) + feed_rows([7], trip=1, minutes={7: 70}))
    rows = stream_late_fix_report(spark, data, out_dir=out).collect()
    assert sorted((r.point_id, r.trajectory_id, r.delay_s, r.batch_id) for r in rows) == \
        [(1, 1, 600.0, 0), (5, 2, 120.0, 1)]


def test_late_fixes_without_rows(spark, tmp_path):
    data = str(tmp_path / "data")
    write_batch(spark, data, "part=0", [])
    assert stream_late_fix_report(spark, data, out_dir=str(tmp_path / "out")).count() == 0


def test_only_needed_columns_of_new_points_are_matched(spark, tmp_path):
    roads = spark.createDataFrame([(1, "LINESTRING (116.2 39.9, 116.4 39.9)")],
                                  "id long, geometry string")
    matched = _match_new_points(
        spark.createDataFrame(feed_rows([1, 2]), POINT_SCHEMA), RoadIndex(roads), str(tmp_path / "matches"),
        keep=("point_id", "key_bucket"))
    assert sorted(matched.columns) == ["key_bucket", "matched_road_id", "point_id"]
    assert sorted(r.point_id for r in matched.collect()) == [1, 2]


def test_new_points_are_held_once_before_matching(spark, tmp_path, monkeypatch):
    roads = spark.createDataFrame([(1, "LINESTRING (116.2 39.9, 116.4 39.9)")],
                                  "id long, geometry string")
    held = []

    def watched(batch, target):
        held.append(hash_tables(rows := with_new_keys(batch, target)))
        return rows

    monkeypatch.setattr("roadtrace.plans.streams.with_new_keys", watched)
    matched = _match_new_points(
        spark.createDataFrame(feed_rows([1, 2, 2]), POINT_SCHEMA), RoadIndex(roads),
        str(tmp_path / "matches"), keep=("point_id",))
    assert sorted(r.point_id for r in matched.collect()) == [1, 2]
    assert held == [2]  # one before the shuffle and one after it


def test_merged_points_are_held_once(spark, tmp_path, monkeypatch):
    held = []

    def watched(batch, target):
        held.append(hash_tables(with_new_keys(batch, target)))
        insert_new_keys(batch, target)

    monkeypatch.setattr("roadtrace.plans.streams.insert_new_keys", watched)
    data = str(tmp_path / "data")
    write_batch(spark, data, "part=0", feed_rows([1, 2, 2]))
    assert sorted(r.point_id for r in merge_point_batches(spark, data, str(tmp_path / "out")).collect()) == [1, 2]
    assert held[0] == 2  # one before the shuffle and one after it

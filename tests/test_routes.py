"""Routes of whole trips and second-nearest roads against searches over every road."""

import numpy as np
from pyspark.sql import functions as F
from roadtrace.operators.spatial import CERTAIN_SHARE, RoadIndex, nearest_road, roads_near
from roadtrace.plans.common import history_points, with_wgs
from roadtrace.plans.history import matching_confidence
from roadtrace.sources.tables import POINT_SCHEMA, ROAD_SCHEMA


def wkt(vertices):
    return "LINESTRING (" + ", ".join(f"{x!r} {y!r}" for x, y in vertices) + ")"


def distances(point, roads):
    """Distance from a point to each road."""
    out = {}
    for road, vertices in roads.items():
        v = np.array(vertices)
        a, d = v[:-1], np.diff(v, axis=0)
        u = np.clip(((point - a) * d).sum(1) / np.maximum((d * d).sum(1), 1e-300), 0, 1)
        out[road] = np.hypot(*(a + u[:, None] * d - point).T).min()
    return out


def grid_roads():
    """A street grid of 0.0004 degrees, fine enough for many roads to be near a point."""
    roads = {}
    for i in range(6):
        for j in range(6):
            x, y = i * 4e-4, j * 4e-4
            roads[len(roads) + 10] = [(x, y), (x + 2e-4, y + 2e-5), (x + 4e-4, y)]
            roads[len(roads) + 10] = [(x, y), (x, y + 4e-4)]
    return roads


def walk(rng, n):
    steps = rng.normal(0, 1.5e-4, (n, 2))
    return np.abs(np.cumsum(steps, axis=0) + rng.uniform(0, 2e-3, 2))


def trips(seed=4):
    rng = np.random.default_rng(seed)
    found = {trip: walk(rng, n) for trip, n in enumerate([1, 2, 40, 60, 25])}
    found[2][7] = (0.3, 0.2)  # a spike far from all roads
    found[3][20:30] = found[3][20]  # standing
    return found


def frames(spark, roads, found):
    rows = [(trip * 1000 + i, trip, i, float(x), float(y))
            for trip, points in found.items() for i, (x, y) in enumerate(points)]
    return (RoadIndex(spark.createDataFrame([(r, wkt(v)) for r, v in roads.items()],
                                            "id long, geometry string")),
            spark.createDataFrame(rows, "point_id long, trajectory_id long, time long, lon double, "
                                        "lat double").repartition(5))


def test_roads_near_a_point(spark):
    roads, found = grid_roads(), trips(5)
    index, points = frames(spark, roads, found)
    near = roads_near(nearest_road(points, index), index, 2e-4).select(
        "point_id", F.array_distinct("near_roads.road_id").alias("roads"))
    for row in near.collect():
        away = distances(found[row["point_id"] // 1000][row["point_id"] % 1000], roads)
        limit = min(away.values()) + 2e-4
        assert {r for r, d in away.items() if d < limit - 1e-9} <= set(row["roads"]) \
            <= {r for r, d in away.items() if d < limit + 1e-9}


def test_second_nearest_road(spark):
    roads, found = grid_roads(), trips(6)
    index, points = frames(spark, roads, found)
    first = nearest_road(points, index).withColumnRenamed("matched_road_id", "first") \
        .select("point_id", "lon", "lat", "first")
    rows = nearest_road(first, index, other_than="first").collect()
    assert len(rows) == points.count()
    for row in rows:
        away = distances(found[row["point_id"] // 1000][row["point_id"] % 1000], roads)
        assert row["matched_road_id"] != row["first"]
        assert np.isclose(row["snap_distance"], sorted(away.values())[1], atol=1e-12)


def test_second_distance_of_the_first_search(spark):
    roads, found = grid_roads(), trips(6)
    index, points = frames(spark, roads, found)
    rows = nearest_road(points, index, measures=("snap_distance", "second_distance")).collect()
    assert len(rows) == points.count()
    for row in rows:
        away = distances(found[row["point_id"] // 1000][row["point_id"] % 1000], roads)
        nearest, second = sorted(away.values())[:2]
        assert np.isclose(row["snap_distance"], nearest, atol=1e-12)
        if second < CERTAIN_SHARE * index.cell_deg:
            assert np.isclose(row["second_distance"], second, atol=1e-12)
        else:
            assert row["second_distance"] is None


def test_confidence_of_odd_points(spark, tmp_path):
    # Made-up fixes: one by two roads, one by a single road, one far away, a copy, two that can't be read.
    at = {1: "[116.4,39.9]", 2: "[116.419,39.9]", 3: "(121.5, 31.2)", 4: None, 5: "[1]"}
    rows = [(i, "trajectory", None, 5, at[i], None) for i in (1, 2, 3, 4, 5, 1)]
    spark.createDataFrame(rows, POINT_SCHEMA).write.parquet(str(tmp_path / "traj_points.parquet"))
    places = {r.point_id: np.array([r.wlon, r.wlat])
              for r in with_wgs(history_points(spark, str(tmp_path))).collect()}
    x, y = places[1]
    roads = {1: [(x, y - 1e-4), (x + 0.02, y - 1e-4)], 2: [(x, y + 5e-4), (x + 1e-3, y + 5e-4)]}
    spark.createDataFrame([{"id": i, "geometry": wkt([tuple(map(float, p)) for p in v])}
                           for i, v in roads.items()], ROAD_SCHEMA) \
        .write.parquet(str(tmp_path / "roads.parquet"))
    rows = matching_confidence(spark, str(tmp_path)).collect()
    assert sorted(r.point_id for r in rows) == [1, 2, 3]
    for row in rows:
        (nearest, road), (second, _) = sorted((d, i) for i, d in
                                              distances(places[row.point_id], roads).items())
        assert row.matched_road_id == road
        assert np.allclose([row.distance, row.second_distance], [nearest, second], atol=1e-6)


def test_no_second_road(spark):
    index, points = frames(spark, {7: [(0.0, 0.0), (1e-3, 0.0)]}, {0: [(0.0, 1e-4), (0.5, 0.5)]})
    first = points.withColumn("first", F.lit(7).cast("long"))
    rows = nearest_road(first, index, other_than="first").collect()
    assert [(r["matched_road_id"], r["snap_distance"]) for r in rows] == [(None, None)] * 2

"""Nearest-road matching against a brute-force search over every segment."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadtrace.operators.spatial import (RoadIndex, decode_roads, nearest_road, nearest_tiles,
                                         tile_tree)


def wkt(vertices):
    return "LINESTRING (" + ", ".join(f"{x!r} {y!r}" for x, y in vertices) + ")"


def brute_force(points, roads, by="geometry"):
    """Per point: (road id, snap x, snap y, distance), ties to lowest id then first segment."""
    out = {}
    for pid, px, py in points:
        best = None
        for rid, verts in sorted(roads):
            v = np.array(verts, dtype=float)
            if by == "bbox":
                ex = max(v[:, 0].min() - px, 0.0, px - v[:, 0].max())
                ey = max(v[:, 1].min() - py, 0.0, py - v[:, 1].max())
                cand = (ex * ex + ey * ey, rid, 0, None, None)
                best = cand if best is None or cand[:3] < best[:3] else best
                continue
            segs = list(zip(v[:-1], v[1:])) if len(v) > 1 else [(v[0], v[0])]
            for k, (a, b) in enumerate(segs):
                d = b - a
                len2 = float(d @ d)
                u = float(((px - a[0]) * d[0] + (py - a[1]) * d[1]) / len2) if len2 > 0 else 0.0
                u = min(max(u, 0.0), 1.0)
                qx, qy = a[0] + u * d[0], a[1] + u * d[1]
                d2 = (px - qx) ** 2 + (py - qy) ** 2
                cand = (d2, rid, k, qx, qy)
                if best is None or cand[:3] < best[:3]:
                    best = cand
        out[pid] = best
    return out


def random_network(rng, n_roads=60):
    roads = []
    for rid in range(n_roads):
        n = int(rng.integers(2, 8))
        start = rng.uniform(0, 0.05, 2)
        steps = rng.normal(0, 0.002, (n - 1, 2))
        verts = np.vstack([start, start + np.cumsum(steps, axis=0)])
        roads.append((rid * 3 + 1, [tuple(map(float, p)) for p in verts]))
    # A long diagonal road, a repeated vertex (zero-length segment) and a one-vertex line.
    roads.append((500, [(0.0, 0.0), (0.05, 0.05)]))
    roads.append((501, [(0.01, 0.02), (0.01, 0.02), (0.012, 0.021)]))
    roads.append((502, [(0.03, 0.01)]))
    return roads


def road_frame(spark, roads):
    return spark.createDataFrame([(rid, wkt(v)) for rid, v in roads], "id long, geometry string")


@pytest.mark.parametrize("cell", [0.0005, 0.002, 0.02])
def test_matches_brute_force(spark, cell):
    rng = np.random.default_rng(3)
    roads = random_network(rng)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-0.01, 0.06, (300, 2)))]
    pts += [(1000, 5.0, -3.0), (1001, 0.01, 0.02), (1002, 0.01, 0.02), (1003, 0.03, 0.01)]
    df = spark.createDataFrame(pts, "point_id long, lon double, lat double")
    matched = nearest_road(df, road_frame(spark, roads), cell_deg=cell)
    got = {r.point_id: r for r in matched.collect()}
    want = brute_force(pts, roads)
    assert set(got) == set(want)
    for pid, (d2, rid, _, qx, qy) in want.items():
        assert got[pid].matched_road_id == rid, pid
        assert got[pid].snap_lon == pytest.approx(qx, abs=1e-12)
        assert got[pid].snap_lat == pytest.approx(qy, abs=1e-12)
        assert got[pid].snap_distance == pytest.approx(np.sqrt(d2), abs=1e-12)


def test_ties_go_to_lowest_road(spark):
    # Two roads meet at (0.01, 0.01); a point on the far side of the junction is equally near.
    roads = [(9, [(0.0, 0.01), (0.01, 0.01)]), (4, [(0.01, 0.0), (0.01, 0.01)])]
    df = spark.createDataFrame([(1, 0.0105, 0.0105)], "point_id long, lon double, lat double")
    r = nearest_road(df, road_frame(spark, roads)).first()
    assert r.matched_road_id == 4


def test_bbox_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    roads = random_network(rng, 40)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-0.01, 0.06, (200, 2)))]
    pts.append((999, -2.0, 1.0))
    df = spark.createDataFrame(pts, "point_id long, lon double, lat double")
    got = {r.point_id: r for r in nearest_road(df, road_frame(spark, roads), by="bbox").collect()}
    want = brute_force(pts, roads, by="bbox")
    for pid, (d2, rid, *_rest) in want.items():
        assert got[pid].matched_road_id == rid
        assert got[pid].box_distance == pytest.approx(np.sqrt(d2), abs=1e-12)


@pytest.mark.parametrize("by", ["geometry", "bbox"])
def test_far_positions_open_few_tiles(spark, by):
    # A network of 2,500 short roads on both sides of the equator, and fixes far from all of them.
    roads = [(i * 50 + j, [(100 + i * 0.01, j * 0.01 - 0.25), (100.004 + i * 0.01, j * 0.01 - 0.25)])
             for i in range(50) for j in range(50)]
    pts = [(1, 0.0, 0.0), (2, -170.0, 80.0), (3, 100.3, 5.0), (4, 100.2571, 0.0049)]
    df = spark.createDataFrame(pts, "point_id long, lon double, lat double")
    index = RoadIndex(road_frame(spark, roads), by)
    got = {r.point_id: r.matched_road_id for r in nearest_road(df, index, by=by).collect()}
    assert got == {p: best[1] for p, best in brute_force(pts, roads, by).items()}
    tiles = nearest_tiles(df.selectExpr("lon as _px", "lat as _py"), tile_tree(index.shapes, 0.004))
    assert tiles.count() < 100


def test_large_boxes_take_few_cells(spark):
    roads = road_frame(spark, [(1, [(0.0, 0.0), (5.0, 3.0)]), (2, [(1.0, 1.0), (1.0001, 1.0)])])
    assert RoadIndex(roads, "bbox").n_cells <= 32


def test_carried_columns_and_repeated_positions(spark):
    roads = [(1, [(0.0, 0.0), (0.01, 0.0)])]
    rows = [(i, 7, 0.005, 0.3) for i in range(5)]
    df = spark.createDataFrame(rows, "point_id long, trajectory_id long, lon double, lat double")
    out = nearest_road(df, road_frame(spark, roads)).collect()
    assert sorted(r.point_id for r in out) == list(range(5))
    assert all(r.trajectory_id == 7 and r.matched_road_id == 1 for r in out)


def test_empty_road_table_is_rejected(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "point_id long, lon double, lat double")
    empty = spark.createDataFrame([], "id long, geometry string")
    with pytest.raises(ValueError):
        nearest_road(df, empty)


def test_decode_roads(spark):
    df = spark.createDataFrame([(1, "LINESTRING (1 2, 3.5 -4, 5 6)"),
                                (2, "linestring(0 0,1 1)")], "id long, geometry string")
    rows = {r.id: r for r in decode_roads(df).collect()}
    assert [(v.lon, v.lat) for v in rows[1].vertices] == [(1.0, 2.0), (3.5, -4.0), (5.0, 6.0)]
    assert (rows[1].min_lon, rows[1].min_lat, rows[1].max_lon, rows[1].max_lat) == (1, -4, 5, 6)
    assert rows[2].n_vertices == 2


def test_decode_rejects_bad_geometry(spark):
    df = spark.createDataFrame([(1, "POINT (1 2)")], "id long, geometry string")
    with pytest.raises(PySparkException):
        decode_roads(df).collect()
    assert decode_roads(df, strict=False).first().vertices is None


def test_composite_key(spark):
    import datetime as dt
    roads = [(1, [(0.0, 0.0), (0.01, 0.0)]), (2, [(0.0, 0.01), (0.01, 0.01)])]
    t0 = dt.datetime(2024, 3, 4)
    rows = [(7, t0, 0.005, 0.001), (7, t0 + dt.timedelta(seconds=1), 0.005, 0.009),
            (8, t0, 0.005, 0.001)]
    df = spark.createDataFrame(rows, "trajectory_id long, time timestamp, lon double, lat double")
    out = nearest_road(df, road_frame(spark, roads), key=("trajectory_id", "time")).collect()
    got = sorted((r.trajectory_id, r.time.second, r.matched_road_id) for r in out)
    assert got == [(7, 0, 1), (7, 1, 2), (8, 0, 1)]


@pytest.mark.parametrize("by", ["geometry", "bbox"])
def test_points_stay_single_rows_in_a_crowded_cell(spark, by):
    """A point is joined to one list of roads, not to a row for each of them."""
    roads = [(i, [(0.0001, i * 1e-6), (0.0009, i * 1e-6)]) for i in range(1, 400)]
    index = RoadIndex(road_frame(spark, roads), by)
    pts = [(i, 0.0005, i * 1e-5 + 2e-7) for i in range(40)]
    df = spark.createDataFrame(pts, "point_id long, lon double, lat double")
    for rows in (500_000, 0):  # lists that are broadcast, and lists that are shuffled
        joined = index.with_cell_lists(df, {"_px": F.col("lon"), "_py": F.col("lat")}, 0, rows)
        assert joined.count() == len(pts)
        assert joined.select(F.min(F.size("shapes"))).first()[0] == len(roads)
        got = nearest_road(df, index, by=by, broadcast_rows=rows, measures=())
        assert got.columns == ["point_id", "lon", "lat", "matched_road_id"]
        assert {r[0]: r[3] for r in got.collect()} == \
            {p: best[1] for p, best in brute_force(pts, roads, by).items()}


@pytest.fixture
def no_small_broadcasts(spark):
    """Small tables are joined as large ones are."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("by", ["geometry", "bbox"])
def test_copies_meet_the_lists_in_one_shuffle(spark, by, no_small_broadcasts):
    """Copies of a point need no shuffle of their own, and only what is asked for is carried."""
    roads = random_network(np.random.default_rng(3))
    index = RoadIndex(road_frame(spark, roads), by)
    # The last two are far from every road.
    pts = [(i, i * 0.002, 0.03 - i * 0.001) for i in range(20)] + [(20, 3.0, 4.0), (21, -2.0, 0.5)]
    df = spark.createDataFrame(pts * 3, "point_id long, lon double, lat double").repartition(5)
    want = sorted((p, best[1]) for p, best in brute_force(pts, roads, by).items())
    for rows in (500_000, 0):  # lists that are broadcast, and lists that are shuffled
        joined = index.with_cell_lists(df, {"_px": F.col("lon"), "_py": F.col("lat")}, 0, rows,
                                       once=("point_id",))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == (1 if rows else 2)  # points, lists
        got = nearest_road(df, index, by=by, broadcast_rows=rows, measures=(), carry=("point_id",),
                           copies=True)
        assert got.columns == ["point_id", "matched_road_id"]
        assert sorted(map(tuple, got.collect())) == want


def test_points_and_long_lists_are_joined_without_sorting(spark):
    roads = random_network(np.random.default_rng(5))
    index = RoadIndex(road_frame(spark, roads))
    points = spark.range(50).select("id", (F.col("id") / 1000).alias("x"), F.lit(0.02).alias("y"))
    position = {"_px": F.col("x"), "_py": F.col("y")}
    for once in ((), ("id",)):
        joined = index.with_cell_lists(points.union(points), position, 0, 0, once)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert joined.count() == (50 if once else 100)

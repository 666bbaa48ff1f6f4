"""Laws of the jobs whose output is not fixed row for row: models, arrivals, splits, sketches."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadtrace.plans import common, eta, history, ingest, roadclass


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_fill_road_classes(spark, sf):
    roads = common.roads(spark, sf).select("id", F.col("highway").alias("given"))
    out = roadclass.fill_road_classes(spark, sf).join(roads, "id")
    rows = out.collect()
    assert len(rows) == roads.count()
    seen = {r.given for r in rows if r.given is not None}
    for r in rows:
        assert r.highway is not None
        if r.given is not None:
            assert r.highway == r.given and not r.imputed
        else:
            assert r.imputed and r.highway in seen


def test_road_class_model_beats_majority(spark, sf):
    report = {r.label: r for r in roadclass.road_class_holdout_report(spark, sf).collect()}
    supports = [r.support for k, r in report.items() if k not in ("macro avg", "weighted avg",
                                                                  "accuracy")]
    assert report["accuracy"].f1 > max(supports) / sum(supports)


def test_speed_model_beats_mean(spark, sf):
    r = eta.speed_model_holdout_error(spark, sf).first()
    assert r.n_train > 0 and r.n_test > 0
    assert r.mae < r.baseline_mae


def test_arrivals_never_decrease(spark, sf):
    out = eta.estimate_arrivals(spark, sf)
    routes = ingest.eta_route_points(common.raw_eta(spark, sf)).select("point_id", "seq",
                                                                         "start_time")
    joined = out.join(routes, "point_id")
    w = Window.partitionBy("trajectory_id").orderBy("seq")
    bad = joined.withColumn("prev", F.lag("time").over(w)).where(
        (F.col("prev") > F.col("time")) | ((F.col("seq") == 0)
                                           & ~F.col("time").eqNullSafe(F.col("start_time"))))
    assert bad.count() == 0
    assert out.count() == routes.count()


def test_split_share_and_stability(spark, sf):
    a = roadclass.train_test_split(spark, sf)
    n = a.count()
    share = a.where("is_test").count() / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5
    b = roadclass.train_test_split(spark, sf).repartition(7)
    assert a.join(b.withColumnRenamed("is_test", "again"), "id") \
        .where(F.col("is_test") != F.col("again")).count() == 0


def test_approximate_quantiles_near_exact(spark, sf):
    approx = {r.highway: r for r in history.approx_speed_quantiles_by_class(spark, sf).collect()}
    legs = history._non_first_legs(spark, sf)
    exact = legs.groupBy("highway").agg(F.percentile("leg_speed", 0.5).alias("p50"),
                                        F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        below = legs.where(F.col("highway").eqNullSafe(F.lit(r.highway))
                           & (F.col("leg_speed") <= approx[r.highway].p50)).count()
        assert abs(below / r.n - 0.5) < 0.02 + 1 / r.n


def test_approximate_distinct_trips_near_exact(spark, sf):
    approx = {r.road_id: r.approx_trajectories
              for r in history.approx_distinct_trips_per_road(spark, sf).collect()}
    exact = {r.road_id: r.n_trajectories
             for r in history.road_traffic(spark, sf).where("n_trajectories > 0").collect()}
    assert set(approx) == set(exact)
    for road, n in exact.items():
        assert abs(approx[road] - n) <= max(2, 0.05 * n)


def test_load_road_network_matches_plain_parse(spark, small_dir):
    decoded = {r.id: r for r in ingest.load_road_network(spark, small_dir).collect()}
    raw = common.roads(spark, small_dir).select("id", "geometry").collect()
    assert set(decoded) == {r.id for r in raw}
    for r in raw:
        inner = r.geometry[r.geometry.index("(") + 1:r.geometry.rindex(")")]
        verts = [tuple(float(v) for v in p.split()) for p in inner.split(",")]
        d = decoded[r.id]
        assert [(v.lon, v.lat) for v in d.vertices] == verts
        assert d.n_vertices == len(verts)
        assert (d.min_lon, d.max_lon) == (min(v[0] for v in verts), max(v[0] for v in verts))
        assert (d.min_lat, d.max_lat) == (min(v[1] for v in verts), max(v[1] for v in verts))


def test_eta_requests_order_and_start(spark, small_dir):
    out = ingest.ingest_eta_requests(spark, small_dir)
    assert out.select("point_id").distinct().count() == out.count()
    seqs = out.groupBy("trajectory_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                            F.count(F.lit(1)).alias("n"),
                                            F.countDistinct("start_time").alias("starts"))
    assert seqs.where("lo != 0 or hi != n - 1 or starts > 1").count() == 0
    w = Window.partitionBy("trajectory_id").orderBy("seq")
    assert out.withColumn("prev", F.lag("point_id").over(w)) \
        .where("prev >= point_id").count() == 0


def test_jump_requests_split_targets(spark, small_dir):
    out = ingest.ingest_jump_requests(spark, small_dir)
    raw = common.raw_jump(spark, small_dir)
    last = raw.groupBy("trajectory_id").agg(F.max("point_id").alias("last_id"))
    targets = out.where("is_target")
    assert targets.count() == last.count()
    assert targets.join(last, (targets.trajectory_id == last.trajectory_id)
                        & (targets.point_id == last.last_id)).count() == last.count()
    assert targets.where("lon is not null or lat is not null").count() == 0
    assert out.where("not is_target and lon is null").count() == 0


def test_backtest_replays_whole_trips(spark, sf, tmp_path):
    out = str(tmp_path / "backtest")
    rows = eta.arrival_time_backtest(spark, sf, out_dir=out)
    trips = rows.select("trajectory_id").distinct()
    points = common.history_points(spark, sf).where("time is not null").join(trips, "trajectory_id")
    assert rows.count() == rows.join(points, "point_id").count() == points.count()
    order = Window.partitionBy("trajectory_id").orderBy("time", "point_id")
    placed = rows.join(points.select("point_id", "time"), "point_id")
    for column in ("actual_minutes", "estimated_minutes"):
        steps = placed.withColumn("before", F.lag(column).over(order))
        assert steps.where(f"before > {column} or (before is null and {column} <> 0)").isEmpty()
    errors = {r["speed"]: r for r in spark.read.parquet(f"{out}/arrival_errors").collect()}
    assert errors["estimated"]["mae"] < errors["constant"]["mae"]


def test_travel_time_of_every_road(spark, sf, tmp_path):
    out = str(tmp_path / "roads")
    rows = {r["road_id"]: r for r in eta.road_travel_times(spark, sf, out_dir=out).collect()}
    traffic = {r["road_id"]: r["n_trajectories"] for r in history.road_traffic(spark, sf).collect()}
    assert {road: r["n_trajectories"] for road, r in rows.items()} == traffic
    assert all(r["predicted_speed"] > 0 and r["travel_minutes"] > 0 for r in rows.values())
    assert {r["traffic"] for r in spark.read.parquet(f"{out}/speed_errors").collect()} == {True, False}


def test_training_uses_completed_classes(spark, small_dir):
    """Drives on roads of unknown class take part in training once the class is completed."""
    unknown = common.roads(spark, small_dir).where("highway is null").select("id")
    driven = history.matched_history_enriched(spark, small_dir).join(
        unknown, F.col("matched_road_id") == F.col("id"))
    assert not driven.isEmpty()
    completed = eta.completed_roads(spark, small_dir)
    assert completed.where("highway is null or lanes is null").isEmpty()
    cases = eta.complete_speed_cases(spark, small_dir, road_table=completed)
    assert driven.join(cases, "point_id", "left_anti").isEmpty()

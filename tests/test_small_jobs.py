"""Jobs with a simple rule, recomputed plainly from the small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtrace.operators.points import TRIP_KEY
from roadtrace.plans import common, eta, history, ingest, roadclass


def test_indicators_of_road_flags(spark, small_dir):
    roads = common.roads(spark, small_dir).toPandas().set_index("id")
    found = {r["id"]: r for r in roadclass.one_hot_road_flags(spark, small_dir).collect()}
    assert set(found) == set(roads.index)
    for flag in ("tunnel", "bridge", "roundabout", "oneway"):
        values = sorted(roads[roads.highway.notna()][flag].dropna().unique())
        for road, value in roads[flag].items():
            assert found[road][f"{flag}_onehot"] == [float(value == v) for v in values]


def test_request_sequences_have_one_width(spark, small_dir):
    width = history.longest_prefix(spark, small_dir)
    roads = {r[TRIP_KEY]: r["roads"] for r in history.request_sequences(spark, small_dir).collect()}
    found = {r[TRIP_KEY]: r["features"]
             for r in history.pad_request_sequences(spark, small_dir).collect()}
    assert found == {t: (r + [0] * width)[:width] for t, r in roads.items()}


def test_predicted_speeds_depend_on_road_attributes_only(spark, small_dir):
    found = eta.predict_leg_speed(spark, small_dir)
    features = common.roads(spark, small_dir).select(
        F.col("id").alias("matched_road_id"), "highway", "lanes", "tunnel", "bridge", "roundabout",
        "oneway").dropna()
    joined = found.join(features, "matched_road_id")
    assert joined.count() == found.count() > 0
    spread = joined.groupBy(*features.columns[1:]).agg(
        F.countDistinct("predicted_speed").alias("speeds"), F.min("predicted_speed").alias("least"))
    assert spread.where("speeds <> 1 or least < 0").isEmpty()


def test_arrivals_at_one_speed(spark, small_dir):
    legs = history.history_legs(spark, small_dir).toPandas()
    order = history.timed(common.history_points(spark, small_dir)).toPandas() \
        .sort_values(["trajectory_id", "time", "point_id"])
    first = set(order.drop_duplicates("trajectory_id").point_id)
    speed = legs[~legs.point_id.isin(first)].leg_speed.mean()
    routes = ingest.eta_route_points(common.raw_eta(spark, small_dir)).toPandas()
    found = eta.eta_fill_constant_speed(spark, small_dir).toPandas().set_index("point_id").time
    assert len(found) == len(routes)
    for _, trip in routes.sort_values("seq").groupby("trajectory_id"):
        steps = np.hypot(trip.lon.diff().fillna(0), trip.lat.diff().fillna(0)).cumsum() / speed
        for point, start, minutes in zip(trip.point_id, trip.start_time, steps):
            if start is None or start != start:
                assert found[point] != found[point] or found[point] is None
            else:
                assert (found[point] - start).total_seconds() == pytest.approx(60 * minutes, abs=1e-3)

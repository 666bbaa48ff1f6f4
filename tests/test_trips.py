"""Legs between consecutive fixes, gap filling and arrival times."""

import datetime as dt

from pyspark.sql import functions as F

from roadtrace.operators.trips import (add_minutes, arrival_offsets, fill_leg_gaps,
                                       terminal_flags, with_legs)

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)
SCHEMA = "point_id long, trajectory_id long, time timestamp, lon double, lat double"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_legs(spark):
    rows = [(1, 1, at(0), 0.0, 0.0), (2, 1, at(2), 3.0, 4.0), (3, 1, at(2), 3.0, 4.0),
            (4, 2, at(5), 1.0, 1.0)]
    legs = {r.point_id: r for r in with_legs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (legs[1].leg_minutes, legs[1].leg_distance, legs[1].leg_speed) == (0.0, 0.0, 0.0)
    assert (legs[2].leg_minutes, legs[2].leg_distance, legs[2].leg_speed) == (2.0, 5.0, 2.5)
    assert (legs[3].leg_minutes, legs[3].leg_speed) == (0.0, 0.0)
    assert legs[4].leg_minutes == 0.0 and legs[4]._first


def test_replayed_speeds_recover_observed_times(spark):
    rows = [(i, 1, at(m), float(x), 0.0) for i, (m, x) in enumerate([(0, 0), (1, 2), (3, 3),
                                                                     (4, 7)])]
    legs = with_legs(spark.createDataFrame(rows, SCHEMA))
    out = arrival_offsets(legs, speed="leg_speed").withColumn(
        "eta", add_minutes(F.lit(at(0)), F.col("arrival_minutes")))
    for r in out.collect():
        assert r.eta == r.time


def test_arrival_offsets_skip_zero_speeds(spark):
    rows = [(1, 1, at(0), 0.0, 0.0), (2, 1, at(1), 1.0, 0.0), (3, 1, at(2), 3.0, 0.0)]
    legs = with_legs(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "v", F.when(F.col("point_id") == 2, F.lit(0.0)).otherwise(F.lit(1.0)))
    got = {r.point_id: r.arrival_minutes for r in arrival_offsets(legs, "v").collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 2.0}


def test_fill_leg_gaps(spark):
    rows = [(1, 1, at(0), 0.0, 0.0), (2, 1, None, 0.0, 0.0), (3, 1, at(3), 0.0, 0.0),
            (4, 1, at(4), 0.0, 0.0), (5, 1, None, 0.0, 0.0),
            (6, 2, None, 0.0, 0.0), (7, 2, at(9), 0.0, 0.0)]
    out = {r.point_id: (r.leg_minutes, r.filled_minutes)
           for r in fill_leg_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (0.0, 0.0), 2: (None, 1.0), 3: (None, 1.0), 4: (1.0, 1.0),
                   5: (None, 0.0), 6: (0.0, 0.0), 7: (None, 0.0)}


def test_terminal_flags(spark):
    rows = [(1, 1, at(0), 0.0, 0.0), (2, 1, at(5), 0.0, 0.0), (3, 1, at(5), 0.0, 0.0),
            (4, 2, at(1), 0.0, 0.0)]
    out = {r.point_id: (r.n_in_trip, r.is_last)
           for r in terminal_flags(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (3, False), 2: (3, False), 3: (3, True), 4: (1, True)}


def test_add_minutes_rounds_to_microseconds(spark):
    r = spark.range(1).select(add_minutes(F.lit(at(0)), F.lit(1.5 / 60)).alias("t")).first()
    assert r.t == T0 + dt.timedelta(seconds=1.5)

"""Point typing, de-duplication, numbering and dense ids."""

import datetime as dt

import pytest

from roadtrace.operators.points import (assign_dense_ids, order_points, quarantined_points,
                                        typed_points)
from roadtrace.sources.tables import POINT_SCHEMA

# Made-up feed rows: a repeated upload, malformed coordinates, offsets and blank times.
RAW = [
    (1, "trajectory", "2024-03-04T08:00:00Z", 7, "[116.1,39.1]", 10),
    (1, "trajectory", "2024-03-04T08:00:00Z", 7, "[116.1,39.1]", 10),
    (2, "trajectory", "2024-03-04T16:00:01+08:00", 7, " (116.2, 39.2) ", 10),
    (3, "trajectory", "", 7, "[116.3,39.3]", 10),
    (4, "trajectory", "2024-03-04T08:00:00.250Z", 7, "nan", 10),
    (5, "trajectory", None, 8, "[116.5,39.5,0]", 11),
    (6, "trajectory", "2024-03-04T08:00:03Z", 8, "[116.6,39.6]", 11),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, POINT_SCHEMA)


def test_typed_points(raw):
    rows = {r.point_id: r for r in typed_points(raw).collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert rows[2].time == dt.datetime(2024, 3, 4, 8, 0, 1)
    assert rows[3].time is None
    assert (rows[2].lon, rows[2].lat) == (116.2, 39.2)


def test_quarantine(raw):
    rows = {r.point_id: r.form for r in quarantined_points(raw).collect()}
    assert rows == {4: "unreadable", 5: "wrong_count"}


def test_order_points_puts_untimed_last(raw):
    seq = {r.point_id: r.seq for r in order_points(typed_points(raw)).collect()}
    assert seq == {1: 0, 2: 1, 3: 2, 6: 0}


@pytest.mark.parametrize("parts,buckets", [(1, 1), (7, 3), (3, 16)])
def test_dense_ids(spark, parts, buckets):
    ids = [(i * 7 + (i % 3)) for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "point_id long").repartition(parts)
    got = {r.point_id: r.dense_id for r in assign_dense_ids(df, n_buckets=buckets).collect()}
    assert got == {pid: rank for rank, pid in enumerate(sorted(ids))}

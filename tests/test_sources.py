"""Readers and writers: column checks, CSV round trips and write-if-absent."""

import os

import pytest

from roadtrace.sources.tables import (POINT_SCHEMA, MissingColumnError, read_points, read_stage,
                                      write_if_absent, write_table)

# Made-up feed rows with columns in an unusual order.
ROWS = [("[1.0,2.0]", 10, "2024-03-04T08:00:00Z", 7, "trajectory", 1),
        ("(3.0, 4.0)", 10, "", 7, "trajectory", 2)]
COLS = ["coordinates", "trajectory_id", "time", "entity_id", "type", "point_id"]


def test_csv_round_trip_by_name(spark, tmp_path):
    df = spark.createDataFrame(ROWS, COLS)
    path = str(tmp_path / "feed")
    write_table(df, path, fmt="csv")
    back = read_points(spark, path, fmt="csv")
    got = sorted(tuple(r[c] for c in COLS) for r in back.collect())
    assert got == sorted((c, t, tm if tm else None, e, ty, p) for c, t, tm, e, ty, p in ROWS)
    assert dict(back.dtypes)["point_id"] == "bigint"
    typed = read_stage(spark, path, POINT_SCHEMA.__class__(
        [POINT_SCHEMA[c] for c in COLS]), fmt="csv")
    assert typed.count() == 2


def test_missing_column_fails_fast(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "point_id long, time string")
    path = str(tmp_path / "bad")
    write_table(df, path)
    with pytest.raises(MissingColumnError):
        read_points(spark, path)


def test_write_if_absent_keeps_existing(spark, tmp_path):
    path = str(tmp_path / "once")
    write_if_absent(spark.createDataFrame([(1,)], "a int"), path)
    write_if_absent(spark.createDataFrame([(2,), (3,)], "a int"), path)
    assert [r.a for r in spark.read.parquet(path).collect()] == [1]
    assert os.path.isdir(path)

"""Long and odd inputs, wide label sets and skewed classes, with hand-worked results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadtrace.functions.coords import coordinate_form
from roadtrace.functions.geometry import wkt_vertices
from roadtrace.functions.timeparse import parse_instant
from roadtrace.plans.eta import with_class_mean


def vertices(spark, *geometries):
    rows = spark.createDataFrame([(g,) for g in geometries], "g string")
    return [r[0] for r in rows.select(wkt_vertices(F.col("g"))).collect()]


def test_long_and_broken_up_geometries(spark):
    long = "LINESTRING (" + ", ".join(f"{i} {i + 0.5}" for i in range(50_000)) + ")"
    lines = "linestring(1 2,\n 3\t4 ,\r\n5  6\n)"
    first, second = vertices(spark, long, lines)
    assert len(first) == 50_000 and tuple(first[-1]) == (49_999.0, 49_999.5)
    assert [tuple(v) for v in second] == [(1, 2), (3, 4), (5, 6)]


@pytest.mark.parametrize("bad", ["LINESTRING (1 2, 3)", "LINESTRING (1 2,, 3 4)", "POINT (1 2)", None])
def test_bad_geometry_fails_the_job(spark, bad):
    with pytest.raises(PySparkException, match="undecodable road geometry"):
        vertices(spark, bad)


def test_times_need_a_date(spark):
    rows = spark.createDataFrame([("12:30",), ("2024-03-04T12:30:00Z",), ("2024",)], "t string")
    assert [r[0] for r in rows.select(parse_instant(F.col("t")).isNull()).collect()] == [
        True, False, True]


def test_brackets_must_match(spark):
    rows = spark.createDataFrame([("[1,2,3)",), ("[None,2)",), ("[1,2,3]",), ("(None, 2)",)], "c string")
    assert [r[0] for r in rows.select(coordinate_form(F.col("c"))).collect()] == [
        "unreadable", "unreadable", "wrong_count", "null_item"]


def test_class_means_with_unknown_class(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 4.0), (None, 5.0), (None, 7.0), (2, 1.0)],
                                 "highway int, leg_speed double")
    found = with_class_mean(rows).collect()
    assert sorted((r.highway or 0, r.leg_speed, r._standin) for r in found) == [
        (0, 5.0, 6.0), (0, 7.0, 6.0), (1, 2.0, 3.0), (1, 4.0, 3.0), (2, 1.0, 1.0)]

"""Coordinate text parsing: tolerant, strict and form classification."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadtrace.functions.coords import coordinate_form, parse_lonlat, strict_lonlat

# Made-up coordinate texts covering the malformed shapes seen in GPS feeds.
CASES = [
    ("[116.404000,39.915000]", (116.404, 39.915), "list"),
    ("  [116.4, 39.9]  ", (116.4, 39.9), "list"),
    ("(116.4, 39.9)", (116.4, 39.9), "tuple"),
    ("[116,39]", (116.0, 39.0), "list"),
    ("[1e2,-3.5E-1]", (100.0, -0.35), "list"),
    (None, None, "null"),
    ("", None, "empty"),
    ("   ", None, "empty"),
    ("nan", None, "unreadable"),
    ("[]", None, "wrong_count"),
    ("[116.4,39.9,12.0]", None, "wrong_count"),
    ("[116.4]", None, "wrong_count"),
    ("[None, 39.9]", None, "null_item"),
    ("[116.4, null]", None, "null_item"),
    ("[116.4;39.9]", None, "unreadable"),
    ("[116.4 39.9]", None, "unreadable"),
    ("[nan, 39.9]", None, "unreadable"),
    ("[116.4,39.9)", None, "unreadable"),
    ("[inf, 39.9]", None, "unreadable"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select("i", parse_lonlat(F.col("t")).alias("ll"),
                     coordinate_form(F.col("t")).alias("form")).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_tolerant_parse(parsed, i):
    expected = CASES[i][1]
    got = parsed[i]["ll"]
    if expected is None:
        assert got is None
    else:
        assert got is not None
        assert got["lon"] == pytest.approx(expected[0])
        assert got["lat"] == pytest.approx(expected[1])


@pytest.mark.parametrize("i", range(len(CASES)))
def test_form(parsed, i):
    assert parsed[i]["form"] == CASES[i][2]


def test_strict_ignores_extra_items(spark):
    df = spark.createDataFrame([("[1.5,2.5,9]",), ("(3,4)",)], "t string")
    rows = df.select(strict_lonlat(F.col("t")).alias("ll")).collect()
    assert [(r.ll.lon, r.ll.lat) for r in rows] == [(1.5, 2.5), (3.0, 4.0)]


@pytest.mark.parametrize("bad", ["", "nan", "[1.0]", None])
def test_strict_fails_on_unreadable(spark, bad):
    df = spark.createDataFrame([("[1,2]",), (bad,)], "t string")
    with pytest.raises(PySparkException):
        df.select(strict_lonlat(F.col("t")).alias("ll")).collect()


def test_strict_points_fail_even_when_only_counted(spark):
    from roadtrace.operators.points import strict_points
    df = spark.createDataFrame([(1, 1, "[1,2]"), (2, 1, "[]")],
                               "point_id long, trajectory_id long, coordinates string")
    with pytest.raises(PySparkException):
        strict_points(df).count()
    ok = spark.createDataFrame([(1, 1, "[1,2,3]"), (1, 1, "[1,2,3]")],
                               "point_id long, trajectory_id long, coordinates string")
    assert strict_points(ok).count() == 2


def test_table_forms_agree_with_expressions(spark):
    from roadtrace.functions.coords import with_coordinate_form, with_parsed_coordinates
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = with_coordinate_form(with_parsed_coordinates(df, "t"), "t").collect()
    for r in rows:
        expected = CASES[r["i"]]
        assert r["form"] == expected[2]
        if expected[1] is None:
            assert r["lon"] is None and r["lat"] is None
        else:
            assert (r["lon"], r["lat"]) == pytest.approx(expected[1])

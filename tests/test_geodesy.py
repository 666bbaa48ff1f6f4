"""GCJ-02 to WGS-84 conversion against an independent NumPy evaluation of the formula."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtrace.functions.geodesy import gcj02_offset, gcj02_to_wgs84

A = 6378245.0
EE = 0.00669342162296594323


def offset_numpy(lon, lat):
    x, y = lon - 105.0, lat - 35.0
    h = 20 * np.sin(6 * np.pi * x) + 20 * np.sin(2 * np.pi * x)
    tx = (300 + x + 2 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * np.sqrt(np.abs(x))
          + 2 / 3 * (h + 20 * np.sin(np.pi * x) + 40 * np.sin(np.pi * x / 3)
                     + 150 * np.sin(np.pi * x / 12) + 300 * np.sin(np.pi * x / 30)))
    ty = (-100 + 2 * x + 3 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * np.sqrt(np.abs(x))
          + 2 / 3 * (h + 20 * np.sin(np.pi * y) + 40 * np.sin(np.pi * y / 3)
                     + 160 * np.sin(np.pi * y / 12) + 320 * np.sin(np.pi * y / 30)))
    phi = np.radians(lat)
    m = 1 - EE * np.sin(phi) ** 2
    dlon = 180 * tx * np.sqrt(m) / (np.pi * A * np.cos(phi))
    dlat = 180 * ty * m * np.sqrt(m) / (np.pi * A * (1 - EE))
    return dlon, dlat


def test_matches_formula(spark):
    rng = np.random.default_rng(7)
    lon = rng.uniform(73, 135, 200)
    lat = rng.uniform(18, 53, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lon, lat)],
                               "lon double, lat double")
    wl, wt = gcj02_to_wgs84(F.col("lon"), F.col("lat"))
    got = np.array(df.select(wl, wt).collect())
    dlon, dlat = offset_numpy(lon, lat)
    np.testing.assert_allclose(got[:, 0], lon - dlon, rtol=0, atol=1e-10)
    np.testing.assert_allclose(got[:, 1], lat - dlat, rtol=0, atol=1e-10)


def test_inverse_undoes_forward_within_metres(spark):
    # Shifting a WGS-84 point by the forward offset and converting back lands within a few
    # metres of where it started: the one-step inverse is approximate by design.
    wgs = [(116.39, 39.91), (121.47, 31.23), (113.26, 23.13)]
    rows = []
    for lon, lat in wgs:
        dlon, dlat = offset_numpy(np.array(lon), np.array(lat))
        rows.append((float(lon + dlon), float(lat + dlat)))
    df = spark.createDataFrame(rows, "lon double, lat double")
    wl, wt = gcj02_to_wgs84(F.col("lon"), F.col("lat"))
    back = df.select(wl, wt).collect()
    for (lon, lat), r in zip(wgs, back):
        metres = math.hypot((r[0] - lon) * 111320 * math.cos(math.radians(lat)),
                            (r[1] - lat) * 110540)
        assert metres < 5.0


def test_offset_is_hundreds_of_metres(spark):
    df = spark.createDataFrame([(116.39, 39.91)], "lon double, lat double")
    dlon, dlat = gcj02_offset(F.col("lon"), F.col("lat"))
    r = df.select(dlon, dlat).first()
    assert 1e-4 < abs(r[0]) < 1e-2 and 1e-4 < abs(r[1]) < 1e-2
    assert r[0] == pytest.approx(float(offset_numpy(116.39, 39.91)[0]), abs=1e-12)

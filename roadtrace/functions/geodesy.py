"""GCJ-02 to WGS-84 datum conversion as column arithmetic.

This is the widely published one-step inverse: the forward GCJ-02 offset is evaluated at the
GCJ-02 point itself and subtracted, with no iteration and no guard for points outside China.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Krasovsky 1940 ellipsoid used by GCJ-02: semi-major axis in metres and squared eccentricity.
KRASOVSKY_A = 6378245.0
KRASOVSKY_EE = 0.00669342162296594323


def _lat_offset(x: Column, y: Column) -> Column:
    pi = math.pi
    ret = (F.lit(-100.0) + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y
           + 0.2 * F.sqrt(F.abs(x)))
    ret = ret + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
    ret = ret + (20.0 * F.sin(y * pi) + 40.0 * F.sin(y / 3.0 * pi)) * 2.0 / 3.0
    ret = ret + (160.0 * F.sin(y / 12.0 * pi) + 320.0 * F.sin(y * pi / 30.0)) * 2.0 / 3.0
    return ret


def _lon_offset(x: Column, y: Column) -> Column:
    pi = math.pi
    ret = (F.lit(300.0) + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y
           + 0.1 * F.sqrt(F.abs(x)))
    ret = ret + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
    ret = ret + (20.0 * F.sin(x * pi) + 40.0 * F.sin(x / 3.0 * pi)) * 2.0 / 3.0
    ret = ret + (150.0 * F.sin(x / 12.0 * pi) + 300.0 * F.sin(x / 30.0 * pi)) * 2.0 / 3.0
    return ret


def gcj02_offset(lon: Column, lat: Column) -> tuple[Column, Column]:
    """The forward GCJ-02 offset ``(dlon, dlat)`` in degrees at a point."""
    pi = math.pi
    x = lon - 105.0
    y = lat - 35.0
    radlat = lat / 180.0 * pi
    s = F.sin(radlat)
    magic = 1.0 - KRASOVSKY_EE * s * s
    sqrtmagic = F.sqrt(magic)
    dlat = (_lat_offset(x, y) * 180.0) / (
        (KRASOVSKY_A * (1.0 - KRASOVSKY_EE)) / (magic * sqrtmagic) * pi)
    dlon = (_lon_offset(x, y) * 180.0) / (KRASOVSKY_A / sqrtmagic * F.cos(radlat) * pi)
    return dlon, dlat


def gcj02_to_wgs84(lon: Column, lat: Column) -> tuple[Column, Column]:
    """WGS-84 ``(lon, lat)`` columns for GCJ-02 ``lon``, ``lat`` columns."""
    dlon, dlat = gcj02_offset(lon, lat)
    return lon * 2.0 - (lon + dlon), lat * 2.0 - (lat + dlat)

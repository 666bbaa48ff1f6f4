"""Planar geometry in degrees: WKT decoding and point-to-shape distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtrace.functions.coords import NUMBER

# The patterns repeat no groups, so geometries of any length are safe to match.
_LINESTRING = r"(?i)^\s*LINESTRING\s*\(([^()]*)\)\s*$"
_VERTEX = rf"^\s*{NUMBER}\s+{NUMBER}\s*$"


def wkt_vertices(wkt: Column, strict: bool = True) -> Column:
    """``array<struct<lon, lat>>`` of a WKT ``LINESTRING`` with any number of vertices.

    White space between numbers may be of any kind. With ``strict`` an undecodable geometry
    raises instead of giving null.
    """
    pairs = F.split(F.regexp_extract(wkt, _LINESTRING, 1), ",")

    def vertex(pair: Column) -> Column:
        numbers = F.split(F.regexp_replace(pair, r"^\s+", ""), r"\s+")
        return F.struct(F.get(numbers, F.lit(0)).try_cast("double").alias("lon"),
                        F.get(numbers, F.lit(1)).try_cast("double").alias("lat"))

    ok = wkt.isNotNull() & wkt.rlike(_LINESTRING) & F.forall(pairs, lambda p: p.rlike(_VERTEX))
    vertices = F.transform(pairs, vertex)
    if strict:
        message = F.concat(F.lit("undecodable road geometry: "),
                           F.coalesce(F.left(wkt, F.lit(200)), F.lit("null")))
        return F.when(ok, vertices).otherwise(F.raise_error(message))
    return F.when(ok, vertices)


def nearest_on_shapes(px: np.ndarray, py: np.ndarray, ax: np.ndarray, ay: np.ndarray,
                      bx: np.ndarray, by: np.ndarray, kind: str) -> tuple:
    """Closest position ``qx``, ``qy`` to each point ``p`` on its shape, and the squared distance.

    A shape is the segment ``ab``, which may have no length, or the box with corners ``a`` and
    ``b``, for which only the distance is given.
    """
    if kind == "box":
        ex = np.maximum(np.maximum(ax - px, px - bx), 0.0)
        ey = np.maximum(np.maximum(ay - py, py - by), 0.0)
        return None, None, ex * ex + ey * ey
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    u = ((px - ax) * dx + (py - ay) * dy) / np.where(len2 > 0, len2, 1.0)
    u = np.clip(u, 0.0, 1.0)
    qx, qy = ax + u * dx, ay + u * dy
    ex, ey = px - qx, py - qy
    return qx, qy, ex * ex + ey * ey


def box_distance2(px: Column, py: Column, min_x: Column, min_y: Column,
                  max_x: Column, max_y: Column) -> Column:
    """Squared distance from a point to an axis-aligned box; 0 inside it."""
    ex = F.greatest(min_x - px, F.lit(0.0), px - max_x)
    ey = F.greatest(min_y - py, F.lit(0.0), py - max_y)
    return ex * ex + ey * ey


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in degrees."""
    return F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))

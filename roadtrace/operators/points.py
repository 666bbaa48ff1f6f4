"""Point-table operators: typing, validation, de-duplication, conversion and numbering.

Every feed may repeat rows (a reupload repeats the whole row, so rows that share a
``point_id`` are copies). De-duplication is a ``dropDuplicates`` on ``point_id``, which Spark
plans as a map-side partial aggregate followed by one shuffle: a key repeated millions of
times is collapsed inside each input task before it travels, so a hot group of copies never
lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.functions.coords import (with_coordinate_form, with_parsed_coordinates,
                                        with_strict_coordinates)
from roadtrace.functions.geodesy import gcj02_to_wgs84
from roadtrace.functions.timeparse import parse_instant

POINT_KEY = "point_id"
TRIP_KEY = "trajectory_id"


def distinct_points(raw: DataFrame) -> DataFrame:
    """One row per ``point_id``; copies of a row collapse to one."""
    return raw.dropDuplicates([POINT_KEY])


def with_lonlat(raw: DataFrame, text_col: str = "coordinates") -> DataFrame:
    """Adds ``lon``, ``lat`` parsed from the coordinate text; null where it is invalid."""
    return with_parsed_coordinates(raw, text_col)


def with_time(raw: DataFrame, text_col: str = "time", out: str = "time") -> DataFrame:
    """Replaces the fix-time text with a UTC instant; blank or unreadable text gives null."""
    return raw.withColumn(out, parse_instant(F.col(text_col)))


def typed_points(raw: DataFrame, keep=("entity_id",), copies: bool = False) -> DataFrame:
    """Valid, distinct, typed points: ``point_id, trajectory_id, [keep], time, lon, lat``.

    ``lon``/``lat`` stay in the feed's datum (GCJ-02). Rows whose coordinates are not exactly two
    finite numbers are dropped; see :func:`quarantined_points`. With ``copies``, repeated rows stay, for
    a caller that drops them in a shuffle of its own.
    """
    cols = [POINT_KEY, TRIP_KEY, *keep]
    typed = with_time(with_lonlat(raw)).where(F.col("lon").isNotNull())
    typed = typed.select(*cols, "time", "lon", "lat")
    return typed if copies else distinct_points(typed)


def quarantined_points(raw: DataFrame, text_col: str = "coordinates") -> DataFrame:
    """Distinct rows whose coordinate text cannot be read, with the raw text and its form."""
    bad = with_lonlat(raw.select(POINT_KEY, TRIP_KEY, text_col), text_col) \
        .where(F.col("lon").isNull()).select(POINT_KEY, TRIP_KEY, text_col)
    return with_coordinate_form(distinct_points(bad), text_col)


def strict_points(raw: DataFrame) -> DataFrame:
    """``point_id, trajectory_id, lon, lat`` from every row; any unreadable value fails the job,
    even when the rows are only counted."""
    return with_strict_coordinates(raw.select(POINT_KEY, TRIP_KEY, "coordinates")) \
        .select(POINT_KEY, TRIP_KEY, "lon", "lat")


def tolerant_points(raw: DataFrame) -> DataFrame:
    """``point_id, trajectory_id, lon, lat`` of rows with a readable pair; repeats are kept."""
    return with_lonlat(raw).where(F.col("lon").isNotNull()) \
        .select(POINT_KEY, TRIP_KEY, "lon", "lat")


def to_wgs84(points: DataFrame, lon: str = "lon", lat: str = "lat",
             out_lon: str = "lon", out_lat: str = "lat") -> DataFrame:
    """Converts GCJ-02 ``lon``/``lat`` to WGS-84, in place or into new columns."""
    wlon, wlat = gcj02_to_wgs84(F.col(lon), F.col(lat))
    return points.withColumns({out_lon: wlon, out_lat: wlat})


def travel_order(order_by: str = "time") -> list:
    """Sort keys for travel order: by time (nulls last) then ``point_id``, or by id alone."""
    if order_by == "time":
        return [F.col("time").asc_nulls_last(), F.col(POINT_KEY).asc()]
    return [F.col(POINT_KEY).asc()]


def order_points(points: DataFrame, order_by: str = "time", keys=(TRIP_KEY,),
                 out: str = "seq") -> DataFrame:
    """Adds ``seq``, the 0-based position of each point in its trajectory's travel order."""
    w = Window.partitionBy(*keys).orderBy(*travel_order(order_by))
    return points.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def assign_dense_ids(df: DataFrame, order_col: str = POINT_KEY, out: str = "dense_id",
                     n_buckets: int | None = None) -> DataFrame:
    """Dense ids 0..n-1 in ascending ``order_col`` over the whole table, with no global sort.

    Rows are cut into range buckets at approximate quantiles (a handful of boundaries come back
    to the driver), ranked inside each bucket in parallel, and shifted by the row count of the
    buckets before it. The bucket counts form a table of ``n_buckets`` rows, which is what is
    broadcast back. ``order_col`` must be unique.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(order_col, probs, 0.001) if probs else []
    splits = [float("-inf"), *sorted({float(b) for b in bounds}), float("inf")]
    with_order = df.withColumn("_order_d", F.col(order_col).cast("double"))
    if len(splits) < 3:
        bucketed = with_order.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket") \
            .transform(with_order)
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1)
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return ranked.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket") \
        .withColumn(out, (F.col("_offset") + F.col("_rank")).cast("long")) \
        .drop("_order_d", "_bucket", "_rank", "_offset")


def coordinate_forms(raw: DataFrame) -> DataFrame:
    """``point_id`` and the form of its coordinate text, one row per distinct point."""
    return with_coordinate_form(distinct_points(raw.select(POINT_KEY, "coordinates")),
                                out="category").select(POINT_KEY, "category")

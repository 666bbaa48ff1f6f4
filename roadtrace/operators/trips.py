"""Per-trip window operators: legs between consecutive fixes, gap filling and arrival times.

All windows are partitioned by trajectory, so each trip is one sorted run inside a task and
the windows share one shuffle. Distance is planar, in degrees; time is in minutes; speed is
degrees per minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.operators.points import POINT_KEY, TRIP_KEY

MICROS_PER_MINUTE = 60_000_000.0


def trip_window(keys=(TRIP_KEY,), order=("time", POINT_KEY)) -> Window:
    """Travel-order window over each trajectory."""
    return Window.partitionBy(*keys).orderBy(*order)


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den``, and 0 where ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def with_legs(points: DataFrame, keys=(TRIP_KEY,), order=("time", POINT_KEY),
              lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Adds ``leg_minutes``, ``leg_distance`` and ``leg_speed`` from the previous fix.

    The first fix of a trip gets 0 for all three, as does the speed of a leg with no elapsed
    time. Points need non-null ``time``.
    """
    w = trip_window(keys, order)
    prev_t = F.lag("time").over(w)
    dx = F.col(lon) - F.lag(lon).over(w)
    dy = F.col(lat) - F.lag(lat).over(w)
    minutes = (F.unix_micros("time") - F.unix_micros(prev_t)) / MICROS_PER_MINUTE
    out = points.withColumns({
        "leg_minutes": F.coalesce(minutes, F.lit(0.0)),
        "leg_distance": F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0)),
        "_first": prev_t.isNull(),
    })
    return out.withColumn("leg_speed", guarded_ratio(F.col("leg_distance"), F.col("leg_minutes")))


def timed(points: DataFrame) -> DataFrame:
    """Points that carry a time."""
    return points.where(F.col("time").isNotNull())


def fill_leg_gaps(points: DataFrame, keys=(TRIP_KEY,)) -> DataFrame:
    """``leg_minutes`` over points ordered by id (null when either time is unknown) and
    ``filled_minutes``: the leg's value, else the next known leg of the same trip, else 0."""
    w = Window.partitionBy(*keys).orderBy(POINT_KEY)
    prev_t = F.lag("time").over(w)
    is_first = F.row_number().over(w) == 1
    minutes = (F.unix_micros("time") - F.unix_micros(prev_t)) / MICROS_PER_MINUTE
    legs = points.withColumn("leg_minutes", F.when(is_first, F.lit(0.0)).otherwise(minutes))
    ahead = w.rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first("leg_minutes", ignorenulls=True).over(ahead)
    return legs.withColumn("filled_minutes",
                           F.coalesce(F.col("leg_minutes"), nxt, F.lit(0.0)))


def arrival_offsets(legs: DataFrame, speed: str, keys=(TRIP_KEY,),
                    order=("time", POINT_KEY), out: str = "arrival_minutes") -> DataFrame:
    """Running travel time in minutes: 0 at the first point, then each leg adds its distance
    over ``speed`` (nothing when the speed is 0 or unknown)."""
    w = trip_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(trip_window(keys, order)) == 1
    leg = F.when(first, F.lit(0.0)).otherwise(
        F.coalesce(guarded_ratio(F.col("leg_distance"), F.col(speed)), F.lit(0.0)))
    return legs.withColumn("_leg_travel", leg) \
        .withColumn(out, F.sum("_leg_travel").over(w)).drop("_leg_travel")


def add_minutes(start: Column, minutes: Column) -> Column:
    """``start`` plus fractional minutes, rounded to the microsecond."""
    return F.timestamp_micros(F.unix_micros(start)
                              + F.round(minutes * MICROS_PER_MINUTE).cast("long"))


def terminal_flags(points: DataFrame, keys=(TRIP_KEY,), order=("time", POINT_KEY)) -> DataFrame:
    """Adds ``n_in_trip`` and ``is_last`` (last in travel order, ties to the highest id)."""
    desc = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return points.withColumns({
        "n_in_trip": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        "is_last": F.row_number().over(desc) == 1,
    })

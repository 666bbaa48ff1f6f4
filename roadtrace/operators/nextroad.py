"""Next-road probabilities from road contexts of variable length.

A context is what is known at a fix: its road, the road ahead (the one nearest to where the vehicle
would be at the next fix if it kept its speed and direction) and the road it came from. The longest
context is trusted as far as trips have used it; the rest of the probability comes from the next
shorter one, down to how often vehicles stay, reach the road ahead or turn elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.operators.points import POINT_KEY, TRIP_KEY
from roadtrace.session import materialize

CONTEXTS = [["road", "ahead"], ["road", "ahead", "came_from"]]  # from short to long
TRUST = 4.0  # moves that a context needs to weigh as much as the shorter ones
FARTHEST = 0.004  # degrees that a vehicle is thought to go on; beyond, the next fix tells nothing


def road_contexts(fixes: DataFrame, order: list[str]) -> DataFrame:
    """What is known at each fix but a trip's last one about the fix after it.

    ``fixes`` has ``point_id``, ``trajectory_id``, ``time``, ``wlon``, ``wlat`` and ``road``. Adds
    ``came_from`` (the road before this one, -1 if none), ``ahead_lon`` and ``ahead_lat``,
    ``next_road``, and ``is_last``, whether the fix after it is the trip's last.
    """
    w = Window.partitionBy(TRIP_KEY).orderBy(*order)
    seconds = F.unix_micros("time") / 1e6
    before = F.lag("road").over(w)
    rows = fixes.withColumns({
        "_dt": seconds - F.lag(seconds).over(w), "_ahead_s": F.lead(seconds).over(w) - seconds,
        "_dx": F.col("wlon") - F.lag("wlon").over(w), "_dy": F.col("wlat") - F.lag("wlat").over(w),
        "_changed": F.when(before != F.col("road"), before), "next_road": F.lead("road").over(w),
        "_next": F.lead(POINT_KEY).over(w), "_after": F.lead(POINT_KEY, 2).over(w)})
    steps = F.when((F.col("_dt") > 0) & (F.col("_ahead_s") > 0), F.col("_ahead_s") / F.col("_dt"))
    length = F.sqrt(F.col("_dx") ** 2 + F.col("_dy") ** 2)
    rows = rows.withColumn("_steps", F.coalesce(F.least(
        steps, F.try_divide(F.lit(FARTHEST), length)), F.lit(0.0)))
    return rows.where(F.col("_next").isNotNull()).select(
        POINT_KEY, TRIP_KEY, "road", "next_road", F.col("_after").isNull().alias("is_last"),
        F.coalesce(F.last("_changed", ignorenulls=True).over(w), F.lit(-1)).alias("came_from"),
        (F.col("wlon") + F.coalesce(F.col("_dx") * F.col("_steps"), F.lit(0.0))).alias("ahead_lon"),
        (F.col("wlat") + F.coalesce(F.col("_dy") * F.col("_steps"), F.lit(0.0))).alias("ahead_lat"))


def road_moves(contexts: DataFrame) -> DataFrame:
    """How often each longest context was followed by each road."""
    return materialize(contexts.groupBy(*CONTEXTS[-1], "next_road").count(), "road-moves")


def probable_roads(asked: DataFrame, moves: DataFrame) -> DataFrame:
    """``point_id``, ``trajectory_id``, ``road_id`` and ``probability`` of every road that may follow
    each context of ``asked``: its own road, the road ahead, and all that followed its road before.
    The probabilities of a context are above 0 and sum to 1.
    """
    straight = F.col("ahead") == F.col("road")
    kind = F.when(F.col("next_road") == F.col("road"), "stay") \
        .when(F.col("next_road") == F.col("ahead"), "ahead").otherwise("turn")
    shares = {(r["straight"], r["kind"]): r["n"] for r in moves.groupBy(
        straight.alias("straight"), kind.alias("kind")).agg(F.sum("count").alias("n")).collect()}

    def share(on_road: bool, name: str) -> float:
        total = sum(n for (s, _), n in shares.items() if s == on_road)
        kinds = 2 if on_road else 3
        return (shares.get((on_road, name), 0) + 1) / (total + kinds)

    followers = moves.select("road", F.col("next_road").alias("road_id")).distinct()
    contexts = asked.select(POINT_KEY, TRIP_KEY, *CONTEXTS[-1])
    possible = contexts.join(followers, "road").unionByName(
        contexts.withColumn("road_id", F.explode(F.array("road", "ahead")))).distinct()
    stays, goes = F.col("road_id") == F.col("road"), F.col("road_id") == F.col("ahead")
    turns = F.sum((~stays & ~goes).cast("int")).over(Window.partitionBy(POINT_KEY))
    found = possible.withColumn("_turns", turns).withColumn("probability", F.when(
        straight, F.when(stays, share(True, "stay"))
        .otherwise(F.lit(share(True, "turn")) / F.col("_turns"))).otherwise(
        F.when(stays, share(False, "stay")).when(goes, share(False, "ahead"))
        .otherwise(F.lit(share(False, "turn")) / F.col("_turns"))))
    whole = F.sum("probability").over(Window.partitionBy(POINT_KEY))
    found = found.withColumn("probability", F.col("probability") / whole)
    for keys in CONTEXTS:
        counts = moves.groupBy(*keys, F.col("next_road").alias("road_id")).agg(
            F.sum("count").alias("_n"))
        totals = moves.groupBy(*keys).agg(F.sum("count").alias("_total"))
        found = found.join(counts, [*keys, "road_id"], "left").join(totals, keys, "left") \
            .withColumn("probability", (F.coalesce("_n", F.lit(0)) + TRUST * F.col("probability"))
                        / (F.coalesce("_total", F.lit(0)) + TRUST)).drop("_n", "_total")
    return found.select(POINT_KEY, TRIP_KEY, "road_id", "probability")


def top_road(probable: DataFrame) -> DataFrame:
    """The most probable road of each context, ties to the lowest id."""
    best = F.max(F.struct("probability", (-F.col("road_id")).alias("order"), "road_id"))
    return probable.groupBy(POINT_KEY).agg(best.alias("top")) \
        .select(POINT_KEY, "top.road_id", "top.probability")

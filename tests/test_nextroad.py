"""Road contexts and the probabilities drawn from them, on made-up trips."""

from pyspark.sql import functions as F

from roadtrace.operators.nextroad import probable_roads, road_contexts, road_moves, top_road


def test_context_of_each_fix(spark):
    # A made-up trip that moves east, first a step in ten seconds, then asked for after twenty.
    rows = [(1, 9, 0, 0.0, 0.0, 5), (2, 9, 10, 0.001, 0.0, 6), (3, 9, 30, None, None, None)]
    fixes = spark.createDataFrame(rows, "point_id long, trajectory_id long, s int, wlon double, "
                                        "wlat double, road long") \
        .withColumn("time", F.timestamp_seconds("s"))
    first, last = road_contexts(fixes, ["point_id"]).orderBy("point_id").collect()
    assert (first["road"], first["next_road"], first["came_from"], first["is_last"]) == (5, 6, -1, False)
    assert (first["ahead_lon"], first["ahead_lat"]) == (0.0, 0.0)
    assert (last["road"], last["next_road"], last["came_from"], last["is_last"]) == (6, None, 5, True)
    assert abs(last["ahead_lon"] - 0.003) < 1e-12


def test_longer_contexts_count_where_they_were_used(spark):
    # Vehicles that came from road 1 turn to 4; those from road 2 turn to 5.
    moves = [(3, 3, 1, 4)] * 50 + [(3, 3, 2, 5)] * 50 + [(3, 3, 1, 3)] * 5
    seen = road_moves(spark.createDataFrame(
        moves, "road long, ahead long, came_from long, next_road long"))
    asked = spark.createDataFrame(
        [(1, 1, 3, 3, 1), (2, 2, 3, 3, 2), (3, 3, 3, 3, -1), (4, 4, 8, 9, 3), (5, 5, 8, 8, 3)],
        "point_id long, trajectory_id long, road long, ahead long, came_from long")
    found = probable_roads(asked, seen)
    sums = {r[0]: r[1] for r in found.groupBy("point_id").agg(F.sum("probability")).collect()}
    assert len(sums) == 5 and all(abs(s - 1) < 1e-9 for s in sums.values())
    assert found.where("probability <= 0").isEmpty()
    top = {r["point_id"]: r["road_id"] for r in top_road(found).collect()}
    assert (top[1], top[2], top[5]) == (4, 5, 8)
    roads = {r[0] for r in found.where("point_id = 4").select("road_id").collect()}
    assert roads == {8, 9}

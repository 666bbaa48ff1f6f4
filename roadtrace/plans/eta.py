"""Speed model and arrival-time estimation.

The speed forest learns leg speed (GCJ-02 degrees per minute) from the matched road's class,
lanes and four flags. Arrival times of a requested route accumulate each leg's distance over
the speed predicted for its end point.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtrace.operators.features import SPEED_FEATURES, is_test_row
from roadtrace.operators.metrics import mode_by, regression_errors
from roadtrace.operators.models import fit_speed_model, predict_speed
from roadtrace.operators.points import POINT_KEY, TRIP_KEY
from roadtrace.operators.spatial import RoadIndex, attach_road_attributes
from roadtrace.operators.trips import (add_minutes, arrival_offsets, guarded_ratio, timed,
                                       with_legs)
from roadtrace.plans import common
from roadtrace.plans.history import matched_history_enriched, matched_legs
from roadtrace.plans.ingest import eta_route_points
from roadtrace.plans.roadclass import fit_road_class_model, predict_road_classes
from roadtrace.session import materialize, run_dir
from roadtrace.sources.tables import write_table

SPLIT_SEED = 42
ETA_COLUMNS = [POINT_KEY, "type", "time", "entity_id", "coordinates", TRIP_KEY]


def complete_speed_cases(spark: SparkSession, data_dir: str, matched: DataFrame | None = None,
                         road_table: DataFrame | None = None) -> DataFrame:
    """Training rows with every speed feature and the label present, dropped jointly."""
    return matched_history_enriched(spark, data_dir, matched, road_table) \
        .select(POINT_KEY, *SPEED_FEATURES, "leg_speed").dropna()


def speed_model(spark: SparkSession, data_dir: str, matched: DataFrame | None = None,
                road_table: DataFrame | None = None):
    """Fits the speed forest on the training 80%; returns the model, the held-out rows and the
    training mean speed. ``matched`` is the matched history and ``road_table`` the road table, when
    the caller already has them."""
    cases = materialize(complete_speed_cases(spark, data_dir, matched, road_table).withColumn(
        "_test", is_test_row(POINT_KEY, SPLIT_SEED)), "speed-cases")
    train = cases.where(~F.col("_test"))
    model = fit_speed_model(train)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("leg_speed").alias("mean")).first()
    return model, cases.where(F.col("_test")), stats["n"], stats["mean"] or 0.0


def _holdout_errors(model, test: DataFrame, n_train: int, train_mean: float) -> DataFrame:
    scored = predict_speed(model, test).withColumn("_base", F.lit(train_mean))
    err = F.col("leg_speed") - F.col("predicted_speed")
    return scored.agg(F.lit(n_train).cast("long").alias("n_train"),
                      F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                      F.avg(err * err).alias("mse"),
                      F.avg(F.abs(F.col("leg_speed") - F.col("_base"))).alias("baseline_mae"))


def speed_model_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE and MSE of the speed forest beside the error of the training mean."""
    model, test, n_train, mean = speed_model(spark, data_dir)
    return _holdout_errors(model, test, n_train, mean)


def predict_leg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted speed of every matched history point whose road features are complete."""
    history = common.matched_history(spark, data_dir)
    model, _, _, _ = speed_model(spark, data_dir, history)
    matched = attach_road_attributes(history, common.roads(spark, data_dir))
    return predict_speed(model, matched).where(F.col("predicted_speed").isNotNull()) \
        .select(POINT_KEY, "matched_road_id", "predicted_speed")


def with_class_mean(enriched: DataFrame) -> DataFrame:
    """Adds ``_standin``, the mean leg speed of the row's road class; null is a class too."""
    means = enriched.groupBy(F.col("highway").alias("_class")) \
        .agg(F.avg("leg_speed").alias("_standin"))
    return enriched.join(F.broadcast(means), F.col("highway").eqNullSafe(F.col("_class")), "left") \
        .drop("_class")


def regression_errors_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MSE of predicting each point's leg speed by the mean of its road class."""
    enriched = materialize(matched_history_enriched(spark, data_dir), "enriched-history")
    scored = with_class_mean(enriched)
    return regression_errors(scored, "leg_speed", "_standin")


def _route_legs(routes: DataFrame) -> DataFrame:
    """Planar GCJ-02 distance from the previous route point (0 on the first)."""
    w = Window.partitionBy(TRIP_KEY).orderBy("seq")
    dx = F.col("lon") - F.lag("lon").over(w)
    dy = F.col("lat") - F.lag("lat").over(w)
    return routes.withColumn("leg_distance", F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0)))


def _arrival_times(legs: DataFrame, speed: F.Column) -> DataFrame:
    w = Window.partitionBy(TRIP_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    leg_minutes = F.when(F.col("seq") == 0, F.lit(0.0)).otherwise(
        F.coalesce(guarded_ratio(F.col("leg_distance"), speed), F.lit(0.0)))
    return legs.withColumn("_m", leg_minutes).withColumn("_cum", F.sum("_m").over(w)) \
        .withColumn("time", add_minutes(F.col("start_time"), F.col("_cum")))


def eta_fill_constant_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request arrival times at one stand-in speed: the mean observed leg speed of history
    points that are not first in their trip."""
    legs = with_legs(timed(common.history_points(spark, data_dir)))
    v = legs.where(~F.col("_first")).agg(F.avg("leg_speed")).first()[0] or 0.0
    routes = _route_legs(eta_route_points(common.raw_eta(spark, data_dir)))
    return _arrival_times(routes, F.lit(float(v))).select(*ETA_COLUMNS)


def completed_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road table with every class and lane count known. Missing classes are predicted; a missing
    lane count is the most frequent one of the road's class, else of all roads, else 1."""
    road_table = common.roads(spark, data_dir)
    model, features, _ = fit_road_class_model(road_table)
    classes = predict_road_classes(road_table, model, features).select("id", "highway")
    roads = road_table.drop("highway").join(classes, "id")
    counted = roads.where(F.col("lanes").isNotNull())
    usual = mode_by(counted, ["highway"], "lanes", "_lanes")
    overall = mode_by(counted, [], "lanes", "_lanes").first()
    return materialize(roads.join(F.broadcast(usual), "highway", "left").withColumn(
        "lanes", F.coalesce("lanes", "_lanes", F.lit(float(overall["_lanes"] if overall else 1))))
        .drop("_lanes"), "completed-roads")


def matched_and_completed(spark: SparkSession, data_dir: str, road_index: RoadIndex,
                          road_table: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Matched history and completed roads. Neither needs the other, so the forest for the missing
    road classes, whose small steps leave cores idle, is fitted while the history is matched."""
    with ThreadPoolExecutor(1) as pool:
        completed = None if road_table is not None else \
            pool.submit(completed_roads, spark, data_dir)
        history = common.matched_history(spark, data_dir, road_index)
        return history, road_table if completed is None else completed.result()


def estimate_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      road_table: DataFrame | None = None) -> DataFrame:
    """Arrival time at each requested route point from its start time and the speeds the
    forest predicts for the roads the route points match. Missing road classes are predicted
    before training, unless ``road_table`` is a completed road table that exists already. Writes the
    hold-out error report and the filled request table."""
    out = out_dir or run_dir(spark, "estimate_arrivals")
    road_index = RoadIndex(common.roads(spark, data_dir))
    history, completed = matched_and_completed(spark, data_dir, road_index, road_table)
    model, test, n_train, mean = speed_model(spark, data_dir, history, completed)
    write_table(_holdout_errors(model, test, n_train, mean), os.path.join(out, "speed_holdout"))
    routes = eta_route_points(common.raw_eta(spark, data_dir))
    matched = common.match_points(routes, road_index, measures=())
    scored = predict_speed(model, attach_road_attributes(matched, completed))
    speed = F.coalesce(F.col("predicted_speed"), F.lit(float(mean)))
    filled = _arrival_times(_route_legs(scored), speed).select(*ETA_COLUMNS)
    write_table(filled, os.path.join(out, "eta_filled"))
    return spark.read.parquet(os.path.join(out, "eta_filled"))


def arrival_time_backtest(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Estimated and actual minutes since the start for every point of held-out history trips.

    A fifth of the trips is held out whole; the speed forest learns from the others, on completed
    roads. Writes the mean absolute and mean squared error of the arrival minutes, beside those of
    driving everywhere at the mean speed of the training legs."""
    out = out_dir or run_dir(spark, "arrival_time_backtest")
    history, completed = matched_and_completed(
        spark, data_dir, RoadIndex(common.roads(spark, data_dir)))
    legs = materialize(attach_road_attributes(matched_legs(spark, data_dir, history), completed)
                       .withColumn("_test", is_test_row(TRIP_KEY, SPLIT_SEED)), "trip-legs")
    train = legs.where(~F.col("_test"))
    test = legs.where("_test")
    typical = train.where(~F.col("_first")).agg(F.avg("leg_speed")).first()[0] or 0.0
    scored = test.withColumn("predicted_speed", F.lit(typical)) if train.isEmpty() else \
        predict_speed(fit_speed_model(train.select(POINT_KEY, *SPEED_FEATURES, "leg_speed")), test)
    replayed = arrival_offsets(scored, "predicted_speed", out="estimated_minutes")
    replayed = arrival_offsets(replayed.withColumn("_typical", F.lit(float(typical))), "_typical",
                               out="constant_minutes")
    start = F.min("time").over(Window.partitionBy(TRIP_KEY))
    replayed = materialize(replayed.select(
        POINT_KEY, TRIP_KEY,
        ((F.unix_micros("time") - F.unix_micros(start)) / 6e7).alias("actual_minutes"),
        "estimated_minutes", "constant_minutes"), "replayed-trips")
    reports = [regression_errors(replayed, "actual_minutes", f"{name}_minutes")
               .withColumn("speed", F.lit(name)) for name in ("estimated", "constant")]
    write_table(reports[0].unionByName(reports[1]), os.path.join(out, "arrival_errors"))
    return replayed.drop("constant_minutes")


def road_travel_times(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted speed and travel time of every road, also of those nobody drove.

    The forest learns from completed roads and their traffic, the number of trips on them. Writes the
    road table and the held-out speed errors with and without traffic as a feature."""
    out = out_dir or run_dir(spark, "road_travel_times")
    index = RoadIndex(common.roads(spark, data_dir))
    history, completed = matched_and_completed(spark, data_dir, index)
    traffic = history.groupBy(F.col("matched_road_id").alias("id")) \
        .agg(F.countDistinct(TRIP_KEY).alias("n_trajectories"))
    lengths = index.shapes.groupBy(F.col("road_id").alias("id")).agg(F.sum(F.sqrt(
        (F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)).alias("length_deg"))
    roads = materialize(completed.select("id", *SPEED_FEATURES).join(lengths, "id")
                        .join(traffic, "id", "left").fillna(0, ["n_trajectories"]), "road-traffic")
    features = [*SPEED_FEATURES, "n_trajectories"]
    legs = materialize(attach_road_attributes(
        matched_legs(spark, data_dir, history).select(POINT_KEY, "matched_road_id", "leg_speed"),
        roads, features).withColumn("_test", is_test_row(POINT_KEY, SPLIT_SEED)), "traffic-legs")
    train = legs.where(~F.col("_test"))
    if train.isEmpty():
        predicted = roads.withColumn("predicted_speed", F.lit(None).cast("double"))
    else:
        # Nearly every road has a traffic count of its own, so few blocks a vector are enough.
        model = fit_speed_model(train.select(POINT_KEY, *features, "leg_speed"), cols=features,
                                blocks=4)
        plain = fit_speed_model(train.select(POINT_KEY, *SPEED_FEATURES, "leg_speed"))
        test = legs.where("_test")
        reports = [regression_errors(predict_speed(m, test, cols), "leg_speed", "predicted_speed")
                   .withColumn("traffic", F.lit(cols is features))
                   for m, cols in ((model, features), (plain, SPEED_FEATURES))]
        write_table(reports[0].unionByName(reports[1]), os.path.join(out, "speed_errors"))
        predicted = predict_speed(model, roads, features)
    table = predicted.select(
        F.col("id").alias("road_id"), F.col("n_trajectories").cast("long"), "predicted_speed",
        F.when(F.col("predicted_speed") != 0, F.col("length_deg") / F.col("predicted_speed"))
        .alias("travel_minutes"))
    write_table(table, os.path.join(out, "road_travel_times"))
    return spark.read.parquet(os.path.join(out, "road_travel_times"))

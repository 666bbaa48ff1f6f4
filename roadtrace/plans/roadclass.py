"""Road-class jobs: feature preparation, the hold-out report, imputation of missing classes and
fixed stand-in predictions for checking the metric arithmetic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators.features import (ROAD_FLAGS, ROAD_NUMBERS, fit_categories,
                                          fit_standardizer, is_test_row, one_hot,
                                          road_feature_vector, standardized)
from roadtrace.operators.metrics import accuracy, classification_report, mode_by
from roadtrace.operators.models import fit_classifier, predict
from roadtrace.plans import common
from roadtrace.session import run_dir
from roadtrace.sources.tables import write_table

SPLIT_SEED = 42


def _labelled(road_table: DataFrame) -> DataFrame:
    return road_table.where(F.col("highway").isNotNull())


def split_labelled_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road with its class and whether the class is known."""
    return common.roads(spark, data_dir).select(
        "id", "highway", F.col("highway").isNotNull().alias("labelled"))


def standardize_road_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the nine numeric road features, fitted on the labelled roads."""
    r = common.roads(spark, data_dir)
    params = fit_standardizer(_labelled(r))
    return r.select("id", *[standardized(c, params[c]).alias(f"z_{c}") for c in ROAD_NUMBERS])


def one_hot_road_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator lists of the four road flags, categories learned from labelled roads."""
    r = common.roads(spark, data_dir)
    cats = fit_categories(_labelled(r))
    return r.select("id", *[one_hot(c, cats[c]).alias(f"{c}_onehot") for c in ROAD_FLAGS])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out membership of the labelled roads."""
    return _labelled(common.roads(spark, data_dir)).select(
        "id", is_test_row("id", SPLIT_SEED).alias("is_test"))


def fit_road_class_model(road_table: DataFrame):
    """Fits the road-class forest on the training 80% of labelled roads.

    Returns the model, the feature expression and the held-out roads with features.
    """
    lab = _labelled(road_table).withColumn("_test", is_test_row("id", SPLIT_SEED))
    train = lab.where(~F.col("_test"))
    features = road_feature_vector(fit_standardizer(train), fit_categories(train))
    data = lab.withColumns({"features": features, "label": F.col("highway").cast("double")})
    train_rows = data.where(~F.col("_test")).persist()
    model = fit_classifier(train_rows)
    train_rows.unpersist()
    return model, features, data.where(F.col("_test"))


def road_class_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall, F1 and support per class, macro and weighted means and
    accuracy of the road-class forest."""
    model, _, test = fit_road_class_model(common.roads(spark, data_dir))
    return classification_report(predict(model, test), with_accuracy=True)


def predict_road_classes(road_table: DataFrame, model, features) -> DataFrame:
    """``id``, ``highway`` and ``imputed`` of every road: known classes kept, others predicted."""
    unknown = road_table.where(F.col("highway").isNull()).withColumn("features", features)
    predicted = predict(model, unknown).select(
        "id", F.col("prediction").cast("int").alias("_predicted"))
    return road_table.join(predicted, "id", "left").select(
        "id", F.coalesce("highway", "_predicted").alias("highway"),
        F.col("highway").isNull().alias("imputed"))


def fill_road_classes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed class of every road: known classes kept, missing ones predicted. Writes the
    completed table and the hold-out report."""
    out = out_dir or run_dir(spark, "fill_road_classes")
    road_table = common.roads(spark, data_dir)
    model, features, test = fit_road_class_model(road_table)
    write_table(classification_report(predict(model, test), with_accuracy=True),
                os.path.join(out, "holdout_report"))
    write_table(predict_road_classes(road_table, model, features), os.path.join(out, "roads_completed"))
    return spark.read.parquet(os.path.join(out, "roads_completed"))


def standin_class_predictions(road_table: DataFrame) -> DataFrame:
    """A fixed stand-in class for every road: the most frequent class among labelled roads
    with the same lane count (ties to the lowest class); the overall most frequent class for
    roads with unknown lanes, or with a lane count no labelled road has."""
    lab = _labelled(road_table)
    by_lanes = mode_by(lab.where(F.col("lanes").isNotNull()), ["lanes"], "highway", "_by_lanes")
    overall = mode_by(lab, [], "highway", "_overall").first()
    fallback = overall["_overall"] if overall else None
    return road_table.join(by_lanes, "lanes", "left").withColumn(
        "standin", F.coalesce(F.col("_by_lanes"), F.lit(fallback)).cast("int")).drop("_by_lanes")


def classification_report_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the stand-in prediction over all labelled roads."""
    scored = _labelled(standin_class_predictions(common.roads(spark, data_dir)))
    return classification_report(scored, truth="highway", pred="standin")


def prediction_accuracy_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled roads whose stand-in prediction is right."""
    scored = _labelled(standin_class_predictions(common.roads(spark, data_dir)))
    return accuracy(scored, truth="highway", pred="standin")


def impute_road_class_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing classes filled from the stand-in prediction; known classes untouched."""
    p = standin_class_predictions(common.roads(spark, data_dir))
    return p.select("id", F.coalesce("highway", "standin").alias("highway"),
                    F.col("highway").isNull().alias("imputed"))

"""Readers and writers for the road network, the GPS point feeds and stage tables.

Inputs are read by column name and checked for the columns a job needs before any work starts,
so a wrong file fails fast instead of deep inside a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT_COLUMNS = {
    "point_id": T.LongType(),
    "type": T.StringType(),
    "time": T.StringType(),
    "entity_id": T.LongType(),
    "coordinates": T.StringType(),
    "trajectory_id": T.LongType(),
}

ROAD_COLUMNS = {
    "id": T.LongType(),
    "geometry": T.StringType(),
    "highway": T.IntegerType(),
    "lanes": T.DoubleType(),
    "length": T.DoubleType(),
    "maxspeed": T.DoubleType(),
    "tunnel": T.IntegerType(),
    "bridge": T.IntegerType(),
    "roundabout": T.IntegerType(),
    "oneway": T.IntegerType(),
    "s_lon": T.DoubleType(),
    "s_lat": T.DoubleType(),
    "m_lon": T.DoubleType(),
    "m_lat": T.DoubleType(),
    "e_lon": T.DoubleType(),
    "e_lat": T.DoubleType(),
}

POINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POINT_COLUMNS.items()])
ROAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ROAD_COLUMNS.items()])

HISTORY_TABLE = "traj_points"
ETA_TABLE = "eta_tasks"
JUMP_TABLE = "jump_tasks"
ROAD_TABLE = "roads"


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise before any work if ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s) {missing}; has {df.columns}")


def _cast_known(df: DataFrame, types: dict) -> DataFrame:
    return df.select([df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table in Parquet (default) or CSV with a header, by path."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.format(fmt).load(path)


def read_points(spark: SparkSession, path: str, required=("point_id", "trajectory_id",
                                                          "coordinates"),
                fmt: str = "parquet") -> DataFrame:
    """A GPS point feed (history, arrival-time requests or next-road requests).

    Columns are selected and cast by name, so their order in the file does not matter.
    """
    df = read_table(spark, path, fmt)
    require_columns(df, required, f"point feed {path}")
    return _cast_known(df, POINT_COLUMNS)


def read_roads(spark: SparkSession, path: str, required=("id", "geometry"),
               fmt: str = "parquet") -> DataFrame:
    """The road network table; fails at once without ``id`` or ``geometry``."""
    df = read_table(spark, path, fmt)
    require_columns(df, required, f"road table {path}")
    return _cast_known(df, ROAD_COLUMNS)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "errorifexists", partition_by=None) -> str:
    """Write a result table. By default an existing table at ``path`` is an error, so a job
    never replaces data it did not make; ``mode="ignore"`` keeps an existing table as it is."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write only when nothing exists at ``path``."""
    return write_table(df, path, fmt, mode="ignore")


def read_stage(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Typed read of a table an earlier job wrote."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)

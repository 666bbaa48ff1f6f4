"""Fixes that arrive after a later fix of their trip, found with state kept between batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from roadtrace.functions.timeparse import parse_instant
from roadtrace.operators.points import POINT_KEY, TRIP_KEY

LATE_SCHEMA = f"{POINT_KEY} long, {TRIP_KEY} long, time timestamp, delay_s double, batch_id long"
BATCH_ID = "streaming.sql.batchId"  # Spark tells its tasks the number of the batch under this name
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


TRIP_GROUPS = 4096
NEVER = np.iinfo("int64").min


def _late_rows(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Late fixes of one group of trips in one batch; ``state`` holds the trips that have arrived and
    the latest time of each, as bytes of whole numbers."""
    fixes = pd.concat(list(chunks)).sort_values(["trip", POINT_KEY])
    held = state.get if state.exists else (b"", b"")
    trips, latest = (np.frombuffer(b, dtype="int64") for b in held)
    before = pd.Series(latest, index=trips)
    # The latest time before each fix, of the trip's earlier fixes in this batch and of the state.
    in_batch = fixes.groupby("trip")["micros"].cummax() \
        .groupby(fixes["trip"]).shift(fill_value=NEVER).to_numpy()
    ahead = np.maximum(in_batch, before.reindex(fixes["trip"], fill_value=NEVER).to_numpy())
    after = pd.concat([before, fixes.groupby("trip")["micros"].max()]).groupby(level=0).max()
    state.update((after.index.to_numpy("int64").tobytes(), after.to_numpy("int64").tobytes()))
    late = fixes["micros"].to_numpy() < ahead
    found = fixes[late]
    yield pd.DataFrame({
        POINT_KEY: found[POINT_KEY], "trip": found["trip"], "unnamed": key[1],
        "micros": found["micros"], "delay_s": (ahead[late] - found["micros"]) / 1e6,
        "batch_id": int(TaskContext.get().getLocalProperty(BATCH_ID))})


def late_fixes(stream: DataFrame) -> DataFrame:
    """A stream of the timed fixes that arrive after a fix of their trip with a later time.

    ``stream`` is a raw point feed whose fixes arrive in the order of ``point_id``. A repeated upload
    counts at its first arrival. Neither state expires, so no fix is too late to be reported. Trips
    share a state by the hash of their id, as one for each costs more than its few fixes.
    """
    fixes = stream.select(POINT_KEY, F.coalesce(TRIP_KEY, F.lit(0)).alias("trip"),
                          F.col(TRIP_KEY).isNull().alias("unnamed"),
                          F.unix_micros(parse_instant(F.col("time"))).alias("micros")) \
        .where(F.col("micros").isNotNull()).dropDuplicates([POINT_KEY]) \
        .withColumn("trips", F.pmod(F.xxhash64("trip"), F.lit(TRIP_GROUPS)))
    return fixes.groupBy("trips", "unnamed").applyInPandasWithState(
        _late_rows, f"{POINT_KEY} long, trip long, unnamed boolean, micros long, delay_s double, "
                    "batch_id long",
        "trips binary, latest binary", "append", GroupStateTimeout.NoTimeout) \
        .select(POINT_KEY, F.when(~F.col("unnamed"), F.col("trip")).alias(TRIP_KEY),
                F.timestamp_micros("micros").alias("time"), "delay_s", "batch_id")

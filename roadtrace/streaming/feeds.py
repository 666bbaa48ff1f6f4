"""Point feeds read as streams, processed batch by batch with saved progress.

A feed is read by Structured Streaming's file source with the declared point schema. Each
micro-batch is handed to a function that merges it into keyed tables; progress (which files
were consumed) is saved in a checkpoint folder, so a stopped job resumes where it left off,
and the keyed merges make a replayed batch harmless.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtrace.sources.tables import POINT_SCHEMA


def read_point_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A point feed as a stream. ``path`` is a folder of Parquet files or a single file."""
    reader = spark.readStream.schema(POINT_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, available_now: bool = True, name: str | None = None):
    """Runs ``handle(batch, batch_id)`` over the stream with progress saved in ``checkpoint``.

    With ``available_now`` the query consumes what is there and stops, as a scheduled job
    would; otherwise it keeps running and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return None
    return writer.start()

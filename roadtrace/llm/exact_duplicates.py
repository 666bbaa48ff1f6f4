"""Exact duplicates: a stream of text digests against keyed state that never expires.

Documents arrive as digests on a stream. Its state, kept on disk by key, holds for each digest the
id and the place (file and row) of the document that stays, and the number of texts seen. Where a
digest has been seen more than once, the full texts are compared, so a digest shared by different
texts can't drop any. All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.session import run_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each partition of the state reserves some megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Else executors keep the state open, and its memory, long after the stream has ended.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
BATCH_BYTES = 16 << 30  # digests taken in by one micro-batch
BROADCAST_DIGESTS = 200_000  # repeated digests of about 100 bytes; beyond, they are shuffled


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest id.

    ``docs`` is read straight from files, whose path and row number name each row. Returns for
    every row ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, and ``file`` and
    ``row``, its place. A null text counts as empty. Of rows that repeat an id and a text, the last
    by place stays; a null id counts as the smallest. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    folder = run_dir(spark, "exact-duplicates")
    docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"),
                sha256(text).alias("text_sha256"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row")).write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    groups = group_by_digest(arrivals, folder)

    repeated = groups.where("group_size > 1").select("digest")
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    mixed = docs.select(digest(text).alias("digest"), text.alias("text")) \
        .join(repeated, "digest", "left_semi").groupBy("digest") \
        .agg((F.min("text") != F.max("text")).alias("mixed")).where("mixed").select("digest")
    mixed.write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    found = arrivals.join(groups, "digest")
    if not mixed.isEmpty():
        found = found.join(mixed, "digest", "left_anti").unionByName(
            split_by_text(docs, text, arrivals.join(mixed, "digest", "left_semi")))
    return found.select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.struct("file", "row") == F.struct("keep.file", "keep.row")).alias("kept"),
        "text_sha256", "file", "row")


def group_by_digest(arrivals: DataFrame, folder: str) -> DataFrame:
    """Runs the stream over the stored arrivals and returns its state: ``digest``, ``keep`` and
    ``group_size``."""
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = spark.readStream.schema(arrivals.schema) \
            .option("maxBytesPerTrigger", str(BATCH_BYTES)).parquet(f"{folder}/arrivals") \
            .groupBy("digest").agg(F.max(F.struct("id", "file", "row")).alias("keep"),
                                   F.count("*").alias("group_size")) \
            .writeStream.outputMode("update").format("noop").trigger(availableNow=True) \
            .option("checkpointLocation", f"{folder}/state").start()
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if arrivals.isEmpty():
        return arrivals.select("digest", F.struct("id", "file", "row").alias("keep"),
                               F.lit(1).cast("long").alias("group_size"))
    state = spark.read.format("statestore").load(f"{folder}/state")
    return state.select("key.digest", "value.*").toDF("digest", "keep", "group_size")


def split_by_text(docs: DataFrame, text: Column, rows: DataFrame) -> DataFrame:
    """Groups of equal texts among rows whose digest is shared by different texts."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    texts = rows.join(docs.select(text.alias("text"), *place), ["file", "row"])
    groups = texts.groupBy("digest", "text").agg(
        F.max(F.struct("id", "file", "row")).alias("keep"), F.count("*").alias("group_size"))
    return texts.join(groups, ["digest", "text"]).drop("text")

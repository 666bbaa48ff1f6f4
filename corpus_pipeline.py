"""Prepares a training corpus from the table of documents, stage by stage.

A stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``, with the columns of
the documents; the last returns token ids. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import (
    bpe,
    contamination,
    exact_duplicates,
    language_id,
    near_duplicates,
    queries,
    selection,
)
from roadtrace.session import materialize

LEAST_LANGUAGE_SCORE = 0.4
ROWS_A_BATCH, BYTES_A_BATCH = 1_000, "4m"  # texts that travel to a Python worker at once


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``; a null id is never dropped."""
    return selection.pick(docs, dropped.select("doc_id"), "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters, or of no language the network is any sure of.

    Without labelled documents no language can be told, so only texts without letters go.
    """
    in_small_batches(spark)
    network = language_id.fit_language_network(docs, F.lit(True))
    found = language_id.predict_languages(docs, network)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, found.where(
        (F.col("lang_pred") == language_id.UNDETERMINED)
        | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, that with the largest id, also among repeated rows."""
    in_small_batches(spark)
    file, row = "file of the row", "place in the file"
    dropped = exact_duplicates.exact_duplicates(docs).where("not kept").select(
        F.xxhash64("file").alias(file), F.col("row").alias(row))
    placed = docs.select("*", F.xxhash64("_metadata.file_path").alias(file),
                         F.col("_metadata.row_index").alias(row))
    return selection.pick(placed, dropped, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id."""
    in_small_batches(spark)
    return without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    in_small_batches(spark)
    items = contamination.split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, contamination.contaminated_documents(docs, items))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text again."""
    in_small_batches(spark)
    decoded = bpe.round_trip_texts(docs, bpe.default_tokenizer(queries.BYTE_BPE))
    return decoded.select("doc_id", "n_tokens", "token_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def in_small_batches(spark: SparkSession) -> None:
    """Keeps the memory low that Spark and its Python workers need for texts on their way."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_A_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_A_BATCH)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = queries.read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs

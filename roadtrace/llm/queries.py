"""The corpus jobs: each applies one operator to its whole table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import (
    bpe,
    contamination,
    exact_duplicates,
    language_id,
    line_templates,
    near_duplicates,
    near_vectors,
    personal_data,
    records,
    suffix_tree_lm,
    warc,
)
from roadtrace.session import run_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``: splits documents for hold-outs."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def with_hold_out(found: DataFrame, held_out: Column) -> DataFrame:
    """``held_out`` as the column after the id."""
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded with byte-level BPE and decoded again: token count and digests of both."""
    texts = bpe.round_trip_texts(read_documents(spark, data_dir), bpe.default_tokenizer(BYTE_BPE))
    return texts.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts as token files in id order, read back: place, size and checksum of each document."""
    out_dir = run_dir(spark, "token-files")
    records.write_token_files(read_documents(spark, data_dir), bpe.default_tokenizer(WORD_BPE),
                              out_dir, END_ID)
    return records.read_token_files(spark, out_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one kept."""
    return near_duplicates.near_duplicates(read_documents(spark, data_dir))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of those with its text stays and how many there are."""
    return exact_duplicates.exact_duplicates(read_documents(spark, data_dir)) \
        .drop("file", "row")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with the passage's place and scores."""
    items = contamination.split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return contamination.contaminated_documents(read_documents(spark, data_dir), items)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records and read back, repeated payloads as revisits."""
    out_dir = run_dir(spark, "archives")
    files = warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), out_dir)
    return warc.read_archives(spark, out_dir, files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that recur across documents: line counts and a digest."""
    return line_templates.drop_recurring_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("text_sha256"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    held_out = id_remainder(7) == 2
    return with_hold_out(
        suffix_tree_lm.score_texts(read_documents(spark, data_dir), ~held_out), held_out)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out of training."""
    docs, held_out = read_documents(spark, data_dir), id_remainder(3) == 1
    network = language_id.fit_language_network(docs, ~held_out)
    return with_hold_out(language_id.predict_languages(docs, network), held_out)


def find_private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, spans, and a digest of the text without."""
    found = personal_data.find_personal_data(read_documents(spark, data_dir))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    base = len(personal_data.PATTERNS)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        number = personal_data.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long") \
            .alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, and how many others it is linked with."""
    return near_vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

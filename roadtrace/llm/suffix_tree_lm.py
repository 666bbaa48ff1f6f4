"""Language-model scores from a probabilistic suffix tree over the bytes of the words.

A text is its lower-cased words, joined by spaces, and one end mark. The tree's contexts are the
up to five symbols before the next one. A context that occurs in the training texts at least
``LEAST_COUNT`` times is retained if its next-symbol distribution diverges from that of its longest
retained suffix, so the tree grows with the corpus. Distributions are smoothed with those of the
suffix. Every symbol of a text gets its chance from the longest retained context before it; so a
word is spelled letter by letter, whether it occurs in the training texts or not.

The tree is a table of runs, each a symbol after its context, with the run's chance. Every task
holds the most frequent runs; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.llm.words import hash_words, split_words
from roadtrace.session import materialize

DEPTH = 5
LEAST_COUNT = 2
DIVERGENCE = 8.0  # nats that a context's own distribution must save over all its occurrences
PRIOR = 4.0  # occurrences that the suffix's distribution counts for
FREQUENT_WORDS = 200_000  # at most so many words and runs are held by every task
FREQUENT_RUNS = 1_000_000
FLUSH_BYTES = 12 << 20  # of text that a task counts at once
TEXTS_AT_ONCE = 200  # that a task scores


def word_keys(texts: list[list[bytes]]) -> np.ndarray:
    """Keys of all words and ends (the end is an empty word): hashes, made negative."""
    hashes = hash_words([w for words in texts for w in (*words, b"")])
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def run_keys(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the texts after its context, as one number, and where each text begins."""
    parts = [b"\n" * DEPTH + b" ".join(words) + b"\n" for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    runs = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        runs <<= 8
        runs |= data[i:i + len(runs)]
    ends = np.cumsum([len(p) for p in parts])
    own = np.ones(len(runs), bool)  # runs whose last symbol is a lead belong to no text
    for i in range(DEPTH):
        own[ends[:-1] - DEPTH + i] = False
    return runs[own], np.concatenate([[0], ends[:-1] - DEPTH * np.arange(1, len(parts))])


def count_corpus(docs: DataFrame) -> DataFrame:
    """``key`` of every word and run of (text, learn) rows, ``n``, its number in the texts to learn
    from, and ``times``, that in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {True: [], False: []}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for learn, texts in held.items():
                for keys_of in (word_keys, lambda t: run_keys(t)[0]) if texts else ():
                    keys, times = np.unique(keys_of(texts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(times * learn), pa.array(times)],
                        ["key", "n", "times"])
                texts.clear()

        for batch in batches:
            for text, learn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[learn].append(split_words(text))
                size += len(text or "") + 1
                if size > FLUSH_BYTES:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.mapInArrow(run, "key long, n long, times long") \
        .groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def grow_tree(runs: DataFrame) -> DataFrame:
    """``key`` and ``chance`` of every run, from the runs' ``key`` and ``n``.

    From the empty context on, each level takes over the chances of the last one, and contexts
    that are retained get their own.
    """
    chances = None
    for depth in range(DEPTH + 1):
        level = runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("key")) \
            .agg(F.sum("n").alias("n"))
        if depth:
            level = level.withColumn("suffix", F.col("key").bitwiseAND((1 << 8 * depth) - 1)).join(
                chances.select(F.col("key").alias("suffix"), F.col("chance").alias("inherited")),
                "suffix")
        else:
            level = level.withColumn("inherited", F.lit(1 / 256))
        context = Window.partitionBy(F.shiftright("key", 8))
        own = (F.col("n") + PRIOR * F.col("inherited")) / (F.col("all") + PRIOR)
        saved = F.sum(F.col("n") * F.log(F.col("own") / F.col("inherited"))).over(context)
        retained = (F.col("all") >= LEAST_COUNT) & (F.col("saved") > DIVERGENCE)
        chances = level.withColumn("all", F.sum("n").over(context)).withColumn("own", own) \
            .withColumn("saved", saved).select("key", F.when(
                retained if depth else F.lit(True), F.col("own")).otherwise(F.col("inherited"))
                .alias("chance"))
    return chances


def most_frequent(table: DataFrame, limit: int) -> pa.Table:
    """The rows of the largest ``times``, at most ``limit``, by key; rows of about equal ``times``
    come together or not at all."""
    step = F.floor(8 * F.log2("times"))
    sizes = table.groupBy(step.alias("step")).agg(F.count("*").alias("n")).toPandas() \
        .sort_values("step", ascending=False)
    steps = sizes["step"][sizes["n"].cumsum() <= limit]
    least = int(steps.min()) if len(steps) else 1 << 20
    return table.where(step >= least).drop("times").toArrow().sort_by("key")


class Held:
    """Values of the most frequent words or runs."""

    def __init__(self, rows: pa.Table):
        self.keys = np.append(rows["key"].to_numpy(), np.iinfo(np.int64).max)
        self.values = np.append(rows["value"].to_numpy(), 0)
        self.known = np.append(rows["known"].to_numpy(), False)

    def sums(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """For texts that begin at ``first``: the sum of their keys' values, the number of known
        keys, and the keys that are not held, as lists."""
        place = np.searchsorted(self.keys, keys)
        absent = self.keys[place] != keys
        values = self.values[place]
        values[absent] = 0
        cuts = np.append(0, np.cumsum(np.add.reduceat(absent, first, dtype=np.int64)))
        return (np.add.reduceat(values, first),
                np.add.reduceat(self.known[place] & ~absent, first, dtype=np.int64),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys[absent])))


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores of every whole text under the suffix tree and under a word-count base.

    Both learn from the documents where ``learn_from`` holds. Returns ``id_col``, ``n_tokens``
    (words and the end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability with add-one smoothed word counts) and ``score`` (log10 probability under
    the tree). A null or empty text is the end alone. One row per input row, repeated rows and
    null ids too. Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    counts = materialize(count_corpus(docs.select(
        text_col, F.coalesce(learn_from, F.lit(False)).alias("learn"))), "corpus-counts")
    words, runs = counts.where("key < 0"), counts.where("key >= 0")
    distinct, tokens = words.agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    table = materialize(
        words.select("key", "times", F.log10(F.col("n") + 1).alias("value"),
                     (F.col("n") > 0).alias("known"))
        .union(runs.join(grow_tree(runs), "key").select(
            "key", "times", F.log10("chance"), F.lit(False))), "suffix-tree")
    shared = spark.sparkContext.broadcast(
        (Held(most_frequent(table.where("key < 0"), FREQUENT_WORDS)),
         Held(most_frequent(table.where("key >= 0"), FREQUENT_RUNS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_words, held_runs = shared.value
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [split_words(t) for t in part.column(1).to_pylist()]
                sizes = np.array([len(t) + 1 for t in texts])
                logs, known, other_words = held_words.sums(
                    word_keys(texts), np.cumsum(sizes) - sizes)
                score, _, other_runs = held_runs.sums(*run_keys(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(known), pa.array(logs),
                     pa.array(score), other_words, other_runs],
                    ["id", "n_tokens", "known", "logs", "score", "words", "runs"])

    scored = materialize(docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_tokens long, known long, logs double, score double, "
             "words array<long>, runs array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # Words and runs that the tasks don't hold: their values come by a join.
    rest = scored.select("row", F.explode(F.concat("words", "runs")).alias("key")) \
        .join(table, "key").groupBy("row").agg(
            F.count_if("known").alias("more"),
            F.sum(F.when(F.col("key") < 0, F.col("value"))).alias("more_logs"),
            F.sum(F.when(F.col("key") >= 0, F.col("value"))).alias("more_score"))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))

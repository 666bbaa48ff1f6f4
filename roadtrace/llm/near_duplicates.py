"""Near-duplicate documents: SetSketch registers, bands, a likelihood estimate, then full sets.

A document's set holds its distinct five-word shingles. Two documents are linked where the Jaccard
similarity of their sets is 0.75 or more. The search:

1. Every text gets a sketch: for each register the minimum of exponential values over its
   shingles, kept as a truncated exponent in one byte. The larger of two registers is the register
   of the union, so sketches of parts can be merged.
2. Documents with equal sets become one class. Classes that agree in all registers of a band meet
   in a bucket.
3. Each bucket's members are compared with its pivot, the class that meets the most documents over
   all its buckets. That is the same class in most buckets of a group, so a group of many near
   copies costs a few comparisons per member, not one per pair or per band.
4. Where a bucket still holds more than one component, its members are compared across components,
   if they share a shingle among the rarest quarter of each.
5. A comparison first asks whether the registers, jointly with both set sizes, make a similarity
   of 0.75 plausible. If so, the full sets decide.

With the production bands, two texts of similarity 0.75 miss each other in every band about five
times in a million; more similar texts miss less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.llm.batches import small_batches
from roadtrace.llm.graph import components
from roadtrace.llm.selection import pick
from roadtrace.llm.words import WORD_HASHES, hash_words, split_words
from roadtrace.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 42, 5
REGISTERS = BANDS * ROWS
BASE, LARGEST = 1.1, 20.0  # ratio of neighbouring register steps; value of step 0
IMPLAUSIBLE = 12.0  # log likelihood ratio beyond which a pair is dropped without its full sets

_RNG = np.random.default_rng(20240301)
POSITION = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = _RNG.integers(1, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A text of fewer than five words has one shingle, its whole word sequence; one without words
    has none.
    """
    words = split_words(text)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = hash_words(words)
    count = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:count] * POSITION[0]
    for i in range(1, SHINGLE_WORDS):
        mixed += hashes[i:i + count] * POSITION[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= POSITION[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes, one byte each; an empty set gives zeros."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in np.array_split(low, len(low) // 4096 + 1) if len(low) else []:
        np.minimum(least, (part[None, :] * MULTIPLIER[:, None]).min(axis=1), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 32)
    steps = np.floor(1 - np.log(value / LARGEST) / np.log(BASE)).clip(0, 255)
    return (steps if len(low) else np.zeros(REGISTERS)).astype(np.uint8)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float = SIMILARITY_PERCENT / 100) -> np.ndarray:
    """Whether each pair of sketches can belong to sets of at least ``similarity``.

    Given the set sizes, the counts of registers where the first is larger, smaller and equal
    have a likelihood for every similarity. A pair is implausible if the best likelihood from
    ``similarity`` up is far below the best of all.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    grid = np.linspace(0, 1, 41)[None, :] * most[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    with np.errstate(divide="ignore"):
        fit = sum(n * np.log(np.maximum(x, 1e-9)) for n, x in
                  ((above, p), (below, q), (equal, 1 - p - q)))
    near = np.where(grid >= similarity - 0.025, fit, -np.inf).max(1)
    return (most >= similarity) & (near >= fit.max(1) - IMPLAUSIBLE)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``set_digest``, ``registers`` and ``bands`` of (id, text) rows."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()),
                        ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])
    weights = 256 ** np.arange(ROWS, dtype=np.int64)
    tags = np.arange(BANDS, dtype=np.int64) << (8 * ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, WORD_HASHES):
            sizes, digests, registers, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_hashes(text)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                registers.append((steps := sketch(shingles)).tobytes())
                bands.append(steps.reshape(BANDS, ROWS) @ weights + tags)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, digests, registers)),
                 pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return docs.mapInArrow(run, "id long, n_shingles long, set_digest binary, registers binary, "
                                "bands array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the whole set of hashes, of (id, text) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, WORD_HASHES):
            sets = [shingle_hashes(t).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def with_pivots(members: DataFrame) -> DataFrame:
    """``band``, ``id`` and ``pivot`` of the (id, copies, band) rows that share their band.

    The pivot is the member that meets the most documents over all its bands, so the buckets of a
    group mostly agree on it, whatever single bands its members differ in.
    """
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.sum("copies").alias("size")) \
        .where("n > 1").select("band", "size")
    met = materialize(members.join(shared, "band").select("band", "id", "size"), "band-members")
    company = met.groupBy("id").agg(F.sum("size").alias("company"))
    pivots = met.join(company, "id").groupBy("band").agg(
        F.min(F.struct(-F.col("company"), "id")).alias("pivot")) \
        .select("band", F.col("pivot.id").alias("pivot"))
    return materialize(met.join(pivots, "band").select("band", "id", "pivot"), "band-pivots")


def pairs_across(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` of different components that can be similar enough.

    ``nodes`` has ``id`` and ``component``. Similar sets share most of their shingles. So if all
    sets are put in one order, rarest shingle first, they share one within the first quarter of
    each. Shingles of a single component come first of all, as no pair sought here shares them.
    A passage that many documents hold comes last and brings no pairs together. Where two sets
    first meet, what is left of either from there on bounds all they can share.
    """
    sets = full_sets(pick(docs, nodes.select("id"), "left_semi")).withColumn("n", F.size("shingles"))
    rows = materialize(
        sets.withColumn("set", F.xxhash64("shingles")).join(nodes, "id")
        .select("id", "component", "set", "n", F.explode("shingles").alias("shingle")),
        "open-shingles")
    shared = rows.groupBy("shingle").agg(
        F.count("*").alias("uses"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high").select("shingle", "uses")
    one_set = Window.partitionBy("id", "set")
    least_common = F.ceil(F.col("n") * SIMILARITY_PERCENT / 100)
    place = F.col("n") - F.count("*").over(one_set) \
        + F.row_number().over(one_set.orderBy("uses", "shingle"))
    leading = materialize(
        rows.join(shared, "shingle").withColumn("place", place)
        .where(F.col("place") <= F.col("n") - least_common + 1)
        .select("shingle", "id", "component", "n", (F.col("n") - F.col("place") + 1).alias("left")),
        "leading-shingles")
    # The largest component of a shingle needs no comparison within itself.
    largest = leading.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts")) \
        .where("parts > 1").select("shingle", F.col("most.component").alias("largest"))
    x = leading.join(largest, "shingle").where("component <> largest").alias("x")
    return x.join(leading.alias("y"), F.expr(
        f"x.shingle = y.shingle and x.component <> y.component "
        f"and (y.component = x.largest or x.id < y.id) "
        f"and (100 + {SIMILARITY_PERCENT}) * least(x.left, y.left) "
        f">= {SIMILARITY_PERCENT} * (x.n + y.n)")) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")) \
        .distinct()


def confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b), those whose sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("registers").alias(f"r_{name}"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n_a, n_b = (batch.column(i).to_numpy() for i in (2, 3))
            r_a, r_b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8)
                        .reshape(-1, REGISTERS) for i in (4, 5))
            keep = pa.array(plausible(r_a, r_b, n_a, n_b))
            yield batch.select(["a", "b"]).filter(keep)

    likely = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(estimate, "a long, b long"),
        "likely-pairs")

    wanted = likely.select(F.explode(F.array("a", "b")).alias("id"))
    sets = materialize(full_sets(pick(docs, wanted, "left_semi")), "shingle-sets")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return materialize(
        likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("s_b")), "b")
        .where(100 * common >= SIMILARITY_PERCENT * (F.size("s_a") + F.size("s_b") - common))
        .select("a", "b"), "near-duplicate-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns for every row ``id_col``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    id among the documents reachable over links, itself included) and ``kept`` (whether that is
    its own id). Null, empty and blank texts have no shingles and are linked with nothing. Rows
    that repeat an id count as one document with several texts. A row without an id can't be
    linked: its component is null and it is kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(sketch_documents(docs), "sketches")
    usable = sketches.where("n_shingles > 0 and id is not null")
    classes = materialize(usable.groupBy("set_digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "set-classes")
    shown = usable.join(classes.select("id", "set_digest", "copies"), ["id", "set_digest"]) \
        .dropDuplicates(["id", "set_digest"])

    met = with_pivots(shown.select("id", "copies", F.explode("bands").alias("band")))
    to_pivot = met.where("id <> pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    compared = shown.select("id", "n_shingles", "registers")
    first = confirm(to_pivot, compared, docs)

    # Buckets with several components: what their pivots did not link is compared across them.
    labelled = met.join(components(first).withColumnRenamed("node", "id"), "id", "left") \
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    open_bands = labelled.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")) \
        .where("low < high and n > 2").select("band")
    apart = materialize(labelled.join(open_bands, "band", "left_semi")
                        .select("id", "component").distinct(), "open-band-members")
    links = first.union(confirm(pairs_across(apart, docs), compared, docs))

    groups = components(links).withColumnRenamed("node", "class_id")
    named = classes.select("set_digest", F.col("id").alias("class_id")).join(
        groups, "class_id", "left") \
        .select("set_digest", F.coalesce("component", "class_id").alias("component"))
    return sketches.join(named, "set_digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))

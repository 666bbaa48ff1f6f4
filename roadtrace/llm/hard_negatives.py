"""Hard negatives: rows of another label that score just below an anchor's positives.

Candidates are ordered along a Hilbert curve and stored as Parquet blocks of up to 2,048 rows, each
with a zone map: the least and the largest value of every dimension. Anchors travel in tiles. What
an anchor looks for are windows of scores: first its best rows of the same label, then, for each of
these positives, the best rows of other labels within a share of the positive's score. Interval
arithmetic over the zone map bounds every score that a block can hold, so a tile reads only blocks
that can reach into one of its windows. The anchors' own blocks are read first, as the rows found
there raise the lower end of the windows.

The bounds are exact: no row is missed. How many blocks they leave out depends on the vectors; blocks
of vectors without clusters in many dimensions all reach into the windows and are all read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.llm.vectors import matrix_of, unpack, usable_vector
from roadtrace.session import materialize

BLOCK_ROWS = 2048
TILE_ROWS = 512
ZONES_A_PAGE = 1024
SCALE = 256
LARGEST = 1 << 20  # larger components count as this, so that every score is exact in a double
CURVE_DIMS, CURVE_BITS = 8, 7
SIGNS = np.random.default_rng(11).choice([-1.0, 1.0], (CURVE_DIMS, 4096))
NO_LOW, NO_HIGH = -(1 << 62), 1 << 62

BLOCK = "block long, n int, ids binary, labels binary, rows binary, label_low long, " \
        "label_high long, low binary, high binary"
TILE = "tile long, home array<long>, ids binary, labels binary, rows binary"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, coordinates of ``bits`` bits.

    From the highest bit down, a row whose coordinate has the bit set is mirrored in the lower bits
    of the first coordinate; else its lower bits are swapped with those of the first. What is left is
    a Gray code over all coordinates' bits.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, below = np.uint64(bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            flip = (x[i] >> high) & one == one
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    index = np.zeros(x.shape[1], np.uint64)
    parity = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            parity ^= (row >> np.uint64(bit)) & one
            index = (index << one) | parity
    return index


def curve_position(matrix: np.ndarray) -> np.ndarray:
    """Hilbert position of vectors by the signs' sums over their directions."""
    signs = SIGNS[:, np.arange(matrix.shape[1]) % SIGNS.shape[1]]
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    along = matrix @ signs.T / np.where(length > 0, length, 1)
    cells = np.clip((along + 4) / 8 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_index(cells, CURVE_BITS)


def write_blocks(rows: DataFrame, dims: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The candidate blocks of (id, label, vector) rows, in the order of label and curve."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.clip(np.floor(matrix_of(batch.column(2)) * SCALE), -LARGEST, LARGEST)
            padded = np.zeros((len(matrix), dims), np.int32)
            padded[:, :matrix.shape[1]] = matrix
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(curve_position(matrix).view(np.int64)),
                 pa.array([r.tobytes() for r in padded], pa.binary())],
                ["id", "label", "position", "row"])

    placed = materialize(rows.mapInArrow(place, "id long, label long, position long, row binary"),
                         "placed-vectors")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                part = batch.slice(start, block_rows)
                ids, labels = (part.column(i).to_numpy() for i in (0, 1))
                order = np.argsort(ids, kind="stable")
                values = unpack(b"".join(part.column(3).to_pylist()), np.int32, len(part))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "n": len(part), "ids": ids[order].tobytes(),
                    "labels": labels[order].tobytes(), "rows": values[order].tobytes(),
                    "label_low": labels.min(), "label_high": labels.max(),
                    "low": values.min(0).tobytes(), "high": values.max(0).tobytes()}],
                    schema=pa.schema([("block", pa.int64()), ("n", pa.int32()),
                                      *((c, pa.binary()) for c in ("ids", "labels", "rows")),
                                      ("label_low", pa.int64()), ("label_high", pa.int64()),
                                      ("low", pa.binary()), ("high", pa.binary())]))
                number += 1

    return materialize(placed.repartitionByRange("label", "position", "id")
                       .sortWithinPartitions("label", "position", "id").mapInArrow(block, BLOCK),
                       "candidate-blocks")


def anchor_tiles(blocks: DataFrame, anchors: DataFrame) -> DataFrame:
    """The anchors' rows, gathered from neighbouring blocks, and the blocks they came from.

    ``anchors`` has ``block`` and ``chosen``, the ids that are anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept, home = TaskContext.get().partitionId() << 32, [], []

        def tile() -> pa.RecordBatch:
            ids, labels, rows = (np.concatenate(x) for x in zip(*kept))
            return pa.RecordBatch.from_pylist(
                [{"tile": number, "home": home, "ids": ids.tobytes(), "labels": labels.tobytes(),
                  "rows": rows.tobytes()}],
                schema=pa.schema([("tile", pa.int64()), ("home", pa.list_(pa.int64())),
                                  *((c, pa.binary()) for c in ("ids", "labels", "rows"))]))

        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = unpack(row["ids"], np.int64), unpack(row["labels"], np.int64)
                values = unpack(row["rows"], np.int32, row["n"])
                chosen = np.flatnonzero(np.isin(ids, row["chosen"]))
                for start in range(0, len(chosen), TILE_ROWS):
                    part = chosen[start:start + TILE_ROWS]
                    if kept and sum(len(k[0]) for k in kept) + len(part) > TILE_ROWS:
                        yield tile()
                        number, kept, home = number + 1, [], []
                    kept.append((ids[part], labels[part], values[part]))
                    home.append(row["block"])
        if kept:
            yield tile()

    return materialize(blocks.select("block", "n", "ids", "labels", "rows").join(anchors, "block")
                       .mapInArrow(run, TILE), "anchor-tiles")


def score_bounds(rows: np.ndarray, low: np.ndarray, high: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each row with anything between ``low`` and ``high``."""
    plus, minus = np.maximum(rows, 0).astype(float), np.minimum(rows, 0).astype(float)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def select_blocks(tiles: DataFrame, blocks: DataFrame, same: bool) -> DataFrame:
    """Pairs of ``tile`` and ``block`` where the block's zone map reaches into a window."""
    zone = F.struct("block", "label_low", "label_high", "low", "high")
    n_pages = max(1, -(-blocks.count() // ZONES_A_PAGE))
    pages = materialize(blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(n_pages)).alias("page"))
                        .agg(F.collect_list(zone).alias("zones")), "zone-maps")
    asked = tiles.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                labels, zones = unpack(row["labels"], np.int64), row["zones"]
                low, high = (unpack(b"".join(z[c] for z in zones), np.int32, len(zones))
                             for c in ("low", "high"))
                first, last = (np.array([z[c] for z in zones]) for c in ("label_low", "label_high"))
                least, most = score_bounds(unpack(row["rows"], np.int32, len(labels)), low, high)
                mine = labels[:, None]
                fits = (first <= mine) & (mine <= last) if same else \
                    (first != mine) | (last != mine)
                reach = np.zeros(len(zones), bool)
                for start, end in zip(unpack(row["starts"], np.int64, len(labels)).T,
                                      unpack(row["ends"], np.int64, len(labels)).T):
                    reach |= (fits & (start <= end)[:, None] & (most >= start[:, None])
                              & (least <= end[:, None])).any(0)
                found = [z["block"] for z, r in zip(zones, reach) if r]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tile"]] * len(found), pa.int64()),
                     pa.array(found, pa.int64())], ["tile", "block"])

    return asked.join(pages, "page").select("tile", "labels", "rows", "starts", "ends", "zones") \
        .mapInArrow(run, "tile long, block long")


def best_in_windows(pairs: DataFrame, tiles: DataFrame, blocks: DataFrame, same: bool,
                    count: int) -> DataFrame:
    """The best ``count`` rows per anchor and window from the blocks that ``pairs`` names.

    ``tile``, ``slot`` (the anchor's place in its tile), ``window``, ``rank``, ``id``, ``score``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, labels = unpack(row["ids"], np.int64), unpack(row["labels"], np.int64)
                others, marks = unpack(row["b_ids"], np.int64), unpack(row["b_labels"], np.int64)
                values = unpack(row["b_rows"], np.int32, len(others)).astype(float)
                score = (unpack(row["rows"], np.int32, len(ids)).astype(float) @ values.T) \
                    .astype(np.int64)
                fits = ((labels[:, None] == marks) == same) & (ids[:, None] != others)
                # Rows of a block ascend by id, so this key puts the smaller id first on a tie.
                n = len(others)
                key = score * n + np.arange(n - 1, -1, -1)
                found = []
                for window, (start, end) in enumerate(zip(
                        unpack(row["starts"], np.int64, len(ids)).T,
                        unpack(row["ends"], np.int64, len(ids)).T)):
                    inside = np.where(fits & (score >= start[:, None]) & (score <= end[:, None]),
                                      key, NO_LOW)
                    if n > count:
                        inside = np.partition(inside, n - count, axis=1)[:, n - count:]
                    slot, place = np.nonzero(inside > NO_LOW)
                    chosen = inside[slot, place]
                    found.append((slot, np.full(len(slot), window), chosen // n,
                                  others[n - 1 - chosen % n]))
                slot, window, score, other = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), row["tile"])), pa.array(slot), pa.array(window),
                     pa.array(score), pa.array(other)], ["tile", "slot", "window", "score", "id"])

    other = blocks.select("block", *(F.col(c).alias(f"b_{c}") for c in ("ids", "labels", "rows")))
    found = pairs.join(tiles.select("tile", "ids", "labels", "rows", "starts", "ends"), "tile") \
        .join(other, "block").mapInArrow(
            run, "tile long, slot long, window long, score long, id long")
    best = Window.partitionBy("tile", "slot", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def with_windows(tiles: DataFrame, found: DataFrame, count: int, build) -> DataFrame:
    """``tiles`` with the windows that ``build`` makes of the scores found so far.

    ``build(starts, ends, scores)`` gets the present windows, if any, and an array of scores by
    anchor, window and rank, ``NO_LOW`` where there is none; it returns new starts and ends.
    """
    has = "starts" in tiles.columns
    scores = found.groupBy("tile").agg(F.collect_list(
        F.struct("slot", "window", "rank", "score")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["ids"]) // 8
                starts, ends = (unpack(row[c], np.int64, n) if has else None
                                for c in ("starts", "ends"))
                known = np.full((n, starts.shape[1] if has else 1, count), NO_LOW)
                for x in row["found"] or []:
                    known[x["slot"], x["window"], x["rank"] - 1] = x["score"]
                starts, ends = build(starts, ends, known)
                row |= {"starts": np.ascontiguousarray(starts, np.int64).tobytes(),
                        "ends": np.ascontiguousarray(ends, np.int64).tobytes()}
                yield pa.RecordBatch.from_pylist([{c: row[c] for c in names}], schema=schema)

    names = ["tile", "home", "ids", "labels", "rows", "starts", "ends"]
    schema = pa.schema([("tile", pa.int64()), ("home", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in names[2:])])
    return materialize(tiles.join(scores, "tile", "left").mapInArrow(
        run, f"{TILE}, starts binary, ends binary"), "anchor-windows")


def search(tiles: DataFrame, blocks: DataFrame, same: bool, count: int) -> DataFrame:
    """The best ``count`` rows of the same label, or of other ones, in each window of each anchor."""
    home = tiles.select("tile", F.explode("home").alias("block")).distinct()
    near = materialize(best_in_windows(home, tiles, blocks, same, count), "near-candidates")
    raised = with_windows(tiles, near, count, lambda starts, ends, known:
                          (np.maximum(starts, known[:, :, -1]), ends))
    pairs = materialize(select_blocks(raised, blocks, same), "chosen-blocks")
    return materialize(best_in_windows(pairs, raised, blocks, same, count), "best-candidates")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    A score is the inner product of two vectors whose components were multiplied by 256 and rounded
    down. An anchor's positives are the ``positives`` best other rows of its label. For each of them
    the result has the best ``negatives`` rows of other labels that score from ``least_percent`` to
    ``most_percent`` of the positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Equal scores go by the smaller id.

    Rows without an id, a label (an integer) or a vector of finite numbers take no part. Short
    vectors count as if they ended in zeros. Rows with an anchor's id are not its positives. A
    positive without such rows, and an empty table, give no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"), anchor.alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("vector")))
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = write_blocks(rows.select("id", "label", "vector"), dims)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)),
                                                  pa.array(ids)], ["block", "id"])

    chosen = blocks.select("block", "ids").mapInArrow(members, "block long, id long") \
        .join(rows.where("anchor").select("id").distinct(), "id") \
        .groupBy("block").agg(F.collect_set("id").alias("chosen"))
    tiles = anchor_tiles(blocks, chosen)

    def any_score(starts, ends, known):
        return np.full(known.shape[:2], NO_LOW + 1), np.full(known.shape[:2], NO_HIGH)

    def shares(starts, ends, known):
        # Whole scores within the shares of each positive; none where there is no positive.
        score, missing = known[:, 0, :], known[:, 0, :] == NO_LOW
        score = np.where(missing, 0, score)
        return np.where(missing, 1, -(-score * least_percent // 100)), \
            np.where(missing, 0, score * most_percent // 100)

    nothing = blocks.sparkSession.createDataFrame(
        [], "tile long, slot long, window long, rank int, score long")
    best = search(with_windows(tiles, nothing, 1, any_score), blocks, True, positives)
    ready = with_windows(with_windows(tiles, nothing, 1, any_score), best, positives, shares)
    found = search(ready, blocks, False, negatives)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(ids, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), tile)), pa.array(np.arange(len(ids))),
                     pa.array(ids)], ["tile", "slot", "anchor_id"])

    anchors = tiles.select("tile", "ids").mapInArrow(names, "tile long, slot long, anchor_id long")
    chosen = best.select("tile", "slot", (F.col("rank") - 1).cast("long").alias("window"),
                         F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["tile", "slot", "window"]).join(anchors, ["tile", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

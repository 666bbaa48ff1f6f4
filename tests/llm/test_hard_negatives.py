"""Hard negatives against every score, and the pieces that choose blocks."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from roadtrace.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id int, block string"


def brute_force(rows, anchors):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label)
              for i, v, label, *_ in rows
              if v is not None and label is not None and all(
                  x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, vector, label in usable:
        if i not in anchors:
            continue
        scores = sorted((-int(vector @ w), j, other == label) for j, w, other in usable if j != i)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            close = [s for s in scores if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(close[:3], 1)}
    return out


def mined(spark, rows, anchors):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hn.mine_hard_negatives(frame, F.col("vec_id").isin(anchors)).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def clustered(n, dims, labels, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    vectors = centres[rng.integers(12, size=n)] + rng.normal(scale=0.3, size=(n, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, [float(x) for x in v], int(label), 0, "")
            for i, (v, label) in enumerate(zip(vectors, rng.integers(labels, size=n)))]


def test_equals_brute_force(spark):
    rows = clustered(900, 16, 4, 1)
    rows += [(900 + i, rows[7][1], i % 3, 0, "") for i in range(40)]  # equal vectors: ties by id
    rows += [(1000, None, 1, 0, ""), (1001, rows[0][1], None, 0, ""),
             (1002, [float("nan")] * 16, 1, 0, ""), (1003, [float("inf")] * 16, 1, 0, ""),
             (1004, [None] * 16, 1, 0, ""), (1005, [0.0] * 16, 1, 0, ""),
             (1006, rows[3][1], 77, 0, "")]  # the only row of its label has no positive
    anchors = [*range(0, 900, 45), 905, 1000, 1001, 1002, 1003, 1005, 1006]
    assert mined(spark, rows, anchors) == brute_force(rows, anchors)


def test_without_rows_or_other_labels(spark):
    assert mined(spark, clustered(30, 8, 1, 2), [0, 5]) == set()
    assert mined(spark, [], [1]) == set()


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hn.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        walk = cells[np.argsort(index)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_bounds_hold_and_leave_blocks_out(spark):
    rng = np.random.default_rng(3)
    rows, block = rng.integers(-99, 99, (20, 6)), rng.integers(-99, 99, (50, 6))
    least, most = hn.score_bounds(rows, block.min(0)[None], block.max(0)[None])
    scores = rows @ block.T
    assert (least[:, 0] <= scores.min(1)).all() and (scores.max(1) <= most[:, 0]).all()

    # Two far clusters: an anchor's windows end above all scores of the other cluster's blocks.
    vectors = [(i, i % 4 // 2, [1.0 if i % 2 else -1.0, 0.01 * (i % 9)])
               for i in range(400)]
    frame = spark.createDataFrame(vectors, "id long, label long, vector array<float>")
    blocks = hn.write_blocks(frame, 2, block_rows=50)
    chosen = spark.createDataFrame([(r["block"], [1]) for r in blocks.collect()],
                                   "block long, chosen array<long>")
    tiles = hn.anchor_tiles(blocks, chosen)
    none = spark.createDataFrame([], "tile long, slot long, window long, rank int, score long")
    tiles = hn.with_windows(tiles, none, 1, lambda *_: (np.array([[30000]]), np.array([[70000]])))
    assert 0 < hn.select_blocks(tiles, blocks, False).count() < blocks.count()

"""Near-duplicate vectors against all pairs."""

import numpy as np

from roadtrace.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, label int, node int, shard string"


def brute_force(rows):
    ids = [r[0] for r in rows]
    usable = [i for i, r in enumerate(rows) if r[1] and r[2] is not None and all(
        x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links = {i: set() for i in range(len(rows))}
    for key in {(rows[i][2], len(rows[i][1])) for i in usable}:
        members = [i for i in usable if (rows[i][2], len(rows[i][1])) == key]
        x = np.array([rows[i][1] for i in members], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= 0.98)):
            if a != b:
                links[members[a]].add(members[b])
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(ids[j] for j in seen)
        out[ids[i]] = (len(links[i]), least, ids[i] == least)
    return out


def grouped(sizes, loose, dims, seed, spread=0.12):
    """Groups of near copies around random directions, and loose vectors."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(size=(loose, dims)) / dims ** 0.5]
    for size in sizes:
        centre = rng.normal(size=dims)
        parts.append(centre / np.linalg.norm(centre)
                     + rng.normal(size=(size, dims)) * spread / dims ** 0.5)
    vectors = np.concatenate(parts)
    order = rng.permutation(len(vectors))
    return [(int(i), [float(x) for x in vectors[j]], int(j % 2 if j < loose else 0), 0, "")
            for i, j in enumerate(order)]


def found(spark, rows, **options):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = nv.near_vectors(frame, **options).collect()
    assert len(got) == len(rows)
    return {r[0]: tuple(r[1:]) for r in got}


def test_equals_brute_force(spark):
    rows = grouped([2, 2, 5, 30, 120], 500, 24, 1)
    n = len(rows)
    rows += [(n + i, rows[3][1], 0, 0, "") for i in range(50)]  # equal vectors
    rows += [(n + 60, [2 * x for x in rows[4][1]], rows[4][2], 0, ""), (n + 61, None, 0, 0, ""),
             (n + 62, [0.0] * 24, 0, 0, ""), (n + 63, [float("nan")] * 24, 0, 0, ""),
             (n + 64, rows[3][1], None, 0, ""), (n + 65, [], 0, 0, ""), (n + 66, [None], 0, 0, ""),
             (n + 67, rows[3][1][:20], 0, 0, ""), (n + 68, [1e30] * 24, 0, 0, ""),
             (n + 69, [1e-30] * 24, 0, 0, "")]
    assert found(spark, rows) == brute_force(rows)


def test_group_larger_than_a_shard(spark):
    """A third of all vectors form one group, spread over many shards."""
    rows = grouped([400, 3], 800, 24, 2)
    got, true = found(spark, rows, shard_rows=100), brute_force(rows)
    links = sum(v[0] for v in true.values())
    assert sum(min(got[i][0], true[i][0]) for i in true) >= 0.99 * links
    assert all(got[i][0] <= true[i][0] for i in true)  # no link below the threshold
    assert sum(got[i] == true[i] for i in true) >= 0.99 * len(true)


def test_no_rows(spark):
    assert found(spark, []) == {}


def test_pruned_graph_is_sparse_and_leads_to_near_vectors():
    x = np.array([r[1] for r in grouped([40], 600, 16, 3)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    edges = nv.pruned_edges(x)
    assert edges.sum() < 2 * nv.DEGREE * len(x) < edges.size / 5
    met, true = nv.search_shard(x, edges), x @ x.T >= nv.SIMILARITY
    assert (met & true).sum() >= 0.99 * true.sum()

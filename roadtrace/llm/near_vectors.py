"""Near-duplicate embeddings, found with a flat graph over overlapping shards.

Vectors of one label are linked where their cosine is 0.98 or more. Equal vectors count as one node.

1. Nodes are dealt to shards around random centres until every shard is small. A node close to the
   border between two centres joins both shards, so shards overlap.
2. In each shard every node gets edges to near and to random members. Robust pruning drops an edge
   whose end is much closer to the end of a shorter edge, so few edges lead everywhere.
3. The adjacency lists of a node from all its shards are united to one flat graph.
4. Each node is sought from its shard's medoid: the search expands the best node it has met, up to a
   number of steps and on as long as nodes in range are left. What it finds within range links nodes
   into components. Only links that hold a component together leave the shard.
5. Links are then counted in full and in double precision between the members of each component, in
   blocks, so a group of any size is counted without listing its pairs.

An audit compares the counts of some nodes with all vectors. If less than 0.9 of their links were
found, the shards overlap more and the search is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.llm.graph import components
from roadtrace.llm.vectors import matrix_of, unpack, usable_vector
from roadtrace.session import materialize

SIMILARITY = 0.98
SHARD_ROWS = 2048
WAYS = 16  # shards that a large one is split into
BORDERS = (0.05, 0.2)  # by how much a second centre may be farther; the next one if recall is low
NEAR, RANDOM, DEGREE, SPREAD = 48, 16, 32, 1.2  # candidates for edges, edges kept, pruning factor
STEPS, IN_RANGE = 16, 0.96  # nodes expanded anyway; cosine from which on all are expanded
BLOCK_ROWS = 1024
AUDITED, LEAST_RECALL = 512, 0.9


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``id``, ``label``, ``digest`` and ``unit`` (doubles) of (id, label, vector) rows; the last two
    are null for a vector that can't be linked. Vectors of different length never compare."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy(zero_copy_only=False)
            matrix = matrix_of(batch.column(2))
            largest = np.abs(matrix).max(axis=1, initial=0, keepdims=True)
            matrix /= np.where(largest > 0, largest, 1)  # so that no square overflows or vanishes
            length = np.linalg.norm(matrix, axis=1, keepdims=True)
            matrix /= np.where(length > 0, length, 1)
            units = [row[:size].tobytes() if ok else None
                     for row, size, ok in zip(matrix, sizes, length[:, 0] > 0)]
            digests = [u and xxhash.xxh3_128_digest(u) for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()),
                 pa.array(units, pa.binary())], ["id", "label", "digest", "unit"])

    vector = F.when(F.col("label").isNotNull() & usable_vector(F.col("vector")), F.col("vector")) \
        .otherwise(F.array().cast("array<double>"))
    return rows.select("id", "label", vector.cast("array<double>").alias("v")) \
        .withColumn("n", F.size("v")).mapInArrow(run, "id long, label string, digest binary, unit binary")


def deal_to_shards(nodes: DataFrame, border: float, shard_rows: int) -> DataFrame:
    """``shard`` and ``node`` with its ``unit``; no shard has more than ``shard_rows`` nodes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Noise far below any distance that matters deals out nodes that are equally near.
                unit, centres = unpack(row["unit"], float), unpack(
                    b"".join(row["centres"]), float, len(row["centres"]))
                noise = np.random.default_rng(row["node"]).random(len(centres)) * 1e-9
                near = centres @ unit + noise
                first, second = np.argsort(-near)[:2] if len(near) > 1 else (0, 0)
                ways = {first, second} if near[first] - near[second] < border else {first}
                names = [f"{row['shard']}/{way}" for way in sorted(ways)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([row["node"]] * len(names)),
                     pa.array([row["unit"]] * len(names))], ["shard", "node", "unit"])

    open_rows = nodes.select("shard", "node", "unit")
    finished, depth = None, 0
    while True:
        sizes = open_rows.groupBy("shard").count()
        large = materialize(sizes.where(F.col("count") > shard_rows).select(
            "shard", F.least(F.lit(WAYS), F.ceil(4 * F.col("count") / shard_rows)).alias("ways")),
            "large-shards")
        small = open_rows.join(large, "shard", "left_anti")
        finished = small if finished is None else finished.unionByName(small)
        if large.isEmpty():
            return materialize(finished, "shards")
        rows = open_rows.join(large, "shard")
        draw = F.xxhash64("node", F.lit(depth))
        centres = rows.groupBy("shard", F.pmod(draw, "ways").alias("way")) \
            .agg(F.min_by("unit", draw).alias("unit")) \
            .groupBy("shard").agg(F.collect_list("unit").alias("centres"))
        open_rows = materialize(rows.join(centres, "shard").select("shard", "node", "unit", "centres")
                                .mapInArrow(split, "shard string, node long, unit binary"), "split")
        depth += 1


def pruned_edges(units: np.ndarray, seed: int = 5) -> np.ndarray:
    """Which members of a shard are joined by an edge, in either direction, after robust pruning."""
    n = len(units)
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    near = min(NEAR, n - 1)
    members = np.arange(n)[:, None]
    candidates = np.concatenate([
        np.argpartition(-cosine, near - 1, axis=1)[:, :near] if near else np.empty((n, 0), int),
        np.random.default_rng(seed).integers(n, size=(n, RANDOM))], axis=1)
    candidates = np.take_along_axis(
        candidates, np.argsort(-cosine[members, candidates], axis=1, kind="stable"), axis=1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * cosine[members, candidates]))
    open_ = candidates != members
    edges, degree = np.zeros((n, n), bool), np.zeros(n, int)
    for i in range(candidates.shape[1]):
        kept = open_[:, i] & (degree < DEGREE)
        end = candidates[:, i]
        edges[np.flatnonzero(kept), end[kept]] = True
        degree += kept
        between = np.sqrt(np.maximum(0, 2 - 2 * cosine[end[:, None], candidates]))
        open_ &= ~(kept[:, None] & (SPREAD * between <= distance))
    return edges | edges.T


def search_shard(units: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which members each member meets within range, searching along ``edges`` from the medoid."""
    n = len(units)
    everyone = np.arange(n)
    near = np.full((n, n), -2, np.float32)  # cosine of those met
    opened = np.zeros((n, n), bool)
    small = units.astype(np.float32)

    def meet(query: np.ndarray, node: np.ndarray) -> None:
        for part in range(0, len(query), 1 << 17):
            q, m = query[part:part + (1 << 17)], node[part:part + (1 << 17)]
            near[q, m] = np.einsum("ij,ij->i", small[q], small[m])

    medoid = int(np.argmax(units @ units.mean(axis=0)))
    meet(everyone, np.full(n, medoid))
    near[everyone, everyone] = 1  # a query is a node of the graph itself
    lists = [np.flatnonzero(row) for row in edges]
    sizes = np.array([len(x) for x in lists])
    for _ in range(STEPS):
        best = np.where(opened, -3, near).argmax(axis=1)
        opened[everyone, best] = True
        query, node = np.repeat(everyone, sizes[best]), np.concatenate([lists[b] for b in best])
        new = near[query, node] == -2
        meet(query[new], node[new])
    ways = edges.astype(np.float32)
    while True:
        ahead = (near >= IN_RANGE) & ~opened
        active = np.flatnonzero(ahead.any(axis=1))
        if not len(active):
            break
        opened[active] |= ahead[active]
        reached = (ahead[active].astype(np.float32) @ ways > 0) & (near[active] == -2)
        query, node = np.nonzero(reached)
        meet(active[query], node)
    return near >= SIMILARITY - 1e-4


def holding_links(found: np.ndarray) -> np.ndarray:
    """For each member the smallest one that it is connected with over ``found``."""
    root = np.arange(len(found))
    a, b = np.nonzero(found)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def search_graph(shards: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that hold together what the searches of all shards found."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0).to_pylist():
                nodes = np.array([m["node"] for m in members])
                edges = pruned_edges(unpack(b"".join(m["unit"] for m in members), float, len(nodes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array([nodes[e] for e in edges], pa.list_(pa.int64()))],
                    ["node", "ends"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0).to_pylist():
                nodes = np.array([m["node"] for m in members])
                units = unpack(b"".join(m["unit"] for m in members), float, len(nodes))
                place = {node: i for i, node in enumerate(nodes.tolist())}
                edges = np.zeros((len(nodes), len(nodes)), bool)
                for i, m in enumerate(members):
                    edges[i, [place[e] for e in m["ends"] if e in place]] = True
                found = search_shard(units, edges)
                a, b = np.nonzero(found)
                exact = np.concatenate([np.einsum("ij,ij->i", units[a[i:i + 65536]],
                                                  units[b[i:i + 65536]]) >= SIMILARITY
                                        for i in range(0, len(a), 65536)])
                found[a[~exact], b[~exact]] = False
                root = holding_links(found)
                held = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[held]), pa.array(nodes[root[held]])], ["a", "b"])

    members = shards.groupBy("shard").agg(F.collect_list(F.struct("node", "unit")).alias("members"))
    lists = materialize(members.where(F.size("members") > 1).select("members")
                        .mapInArrow(build, "node long, ends array<long>"), "adjacency-lists")
    united = lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends"))
    graph = shards.join(united, "node").groupBy("shard").agg(
        F.collect_list(F.struct("node", "unit", "ends")).alias("members"))
    return graph.select("members").mapInArrow(search, "a long, b long")


def count_links(members: DataFrame) -> DataFrame:
    """``node`` and ``links``, the copies of other nodes linked with it, of (component, node, unit,
    copies) rows. Blocks of a component meet pairwise; each pair of blocks gives one row a node."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = materialize(members.join(sizes, "component").groupBy(
        "component", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("node", "copies", "unit")).alias("rows")), "component-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                mine, others = batch.slice(i, 1).to_pylist()[0].values()
                x, y = (unpack(b"".join(r["unit"] for r in rows), float, len(rows))
                        for rows in (mine, others))
                linked = x @ y.T >= SIMILARITY
                linked &= np.array([r["node"] for r in mine])[:, None] \
                    != np.array([r["node"] for r in others])
                links = linked @ np.array([r["copies"] for r in others])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["node"] for r in mine]), pa.array(links, pa.int64())],
                    ["node", "links"])

    return blocks.select("component", "rows").join(
        blocks.select("component", F.col("rows").alias("others")), "component") \
        .select("rows", "others").mapInArrow(run, "node long, links long") \
        .groupBy("node").agg(F.sum("links").alias("links"))


def audit_recall(nodes: DataFrame, counted: DataFrame, audited: int = AUDITED) -> float:
    """Share of the links of ``audited`` nodes, compared with all others, that were counted."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit"))).limit(audited) \
        .join(counted, "node", "left").select("node", "shard", "unit", "links").collect()
    queries: dict[str, list] = {}
    for row in sample:
        queries.setdefault(row["shard"], []).append((row["node"], bytes(row["unit"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, total = np.array(batch.column(1).to_pylist(), dtype=object), 0
            for shard, asked in queries.items():
                rows = batch.filter(pa.array(shards == shard))
                if len(rows):
                    units = unpack(b"".join(rows.column(2).to_pylist()), float, len(rows))
                    linked = units @ unpack(b"".join(u for _, u in asked), float, len(asked)).T \
                        >= SIMILARITY
                    linked &= rows.column(0).to_numpy()[:, None] != np.array([n for n, _ in asked])
                    total += int(rows.column(3).to_numpy() @ linked.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["links"])

    true = nodes.select("node", "shard", "unit", "copies").mapInArrow(run, "links long") \
        .agg(F.sum("links")).first()[0]
    return sum(row["links"] or 0 for row in sample) / true if true else 1.0


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Groups of near-duplicate vectors within each label.

    Returns for every row ``id_col``, ``n_links`` (other rows whose cosine with it is 0.98 or more),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept`` (whether that
    is its own id). Rows without a label, and vectors that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing, nor are vectors of different length. Rows that
    repeat an id count as several. A row without an id is kept. Other columns are ignored.
    """
    rows = materialize(unit_vectors(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).alias("vector"))), "unit-vectors")
    nodes = materialize(rows.where("digest is not null").groupBy("label", "digest").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("least"))
        .withColumns({"node": F.monotonically_increasing_id(),
                      "shard": F.concat_ws("/", F.octet_length("unit"), "label")}), "vector-nodes")
    for border in BORDERS:
        groups = materialize(components(search_graph(deal_to_shards(nodes, border, shard_rows))),
                             "vector-groups")
        counted = materialize(count_links(nodes.join(groups, "node")), "vector-links")
        if audit_recall(nodes, counted) >= LEAST_RECALL:
            break
    named = nodes.join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(least, "component").join(counted, "node", "left").select(
        "label", "digest", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(found, ["label", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))

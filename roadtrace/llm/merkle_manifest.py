"""Merkle manifest of a dataset: digests that prove each row, built by a butterfly exchange.

Every row is a leaf. The leaves of a source ascend by id; every 16 consecutive nodes become one,
until one is left, the source's subroot. The subroots, in the order of the sources, become the root
in the same way. A leaf's proof is its siblings on the way up.

Up to 4,096 leaves of a source form a part, and one task hashes the tree below a part's top node.
Above that, parts work in rounds: the parts of an aligned group of 16 swap the top nodes they have
reached, and each hashes the common parent itself. So after the last round every part holds the
root and all siblings above it, and nothing has to be sent down again. Each message is one digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.session import materialize

FANOUT = 16
PART_LEVELS = 3
STEPS = "array<struct<left: string, right: string>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for a null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                          F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    """The nodes of each level of a part from its leaves up, without the top node."""
    levels = []
    while len(leaves) > 1:
        levels.append(leaves)
        leaves = [sha256_hex("".join(leaves[i:i + FANOUT]))
                  for i in range(0, len(leaves), FANOUT)]
    return levels


def climb(leaves: list[str], height: int) -> tuple[list[list[str]], str]:
    """Levels below a part's top node, at least ``height`` of them, and that node. Parts of one
    source have the same height, so that their top nodes stand on one level."""
    levels = levels_of(leaves)
    top = sha256_hex("".join(levels[-1])) if levels else leaves[0]
    while len(levels) < height:
        levels.append([top])
        top = sha256_hex(top)
    return levels, top


def numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the rank of each leaf (source, key, leaf) in its source, and ``n``, the
    source's leaves. A source of any size is spread over range partitions and never sorted whole."""
    order = [F.col("source").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")]
    ranged = materialize(leaves.repartitionByRange(*order)
                         .withColumn("range", F.spark_partition_id()), "ranged-leaves")
    by_source = Window.partitionBy("source")
    ranges = ranged.groupBy("source", "range").count().withColumns({
        "before": F.sum("count").over(by_source.orderBy("range")) - F.col("count"),
        "n": F.sum("count").over(by_source)}).drop("count")
    rank = F.row_number().over(Window.partitionBy("source", "range").orderBy(*order[1:])) - 1
    # A null source is a source too, so the join compares null-safely.
    ranges = ranges.withColumnsRenamed({"source": "s", "range": "r"})
    return ranged.withColumn("rank", rank) \
        .join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))) \
        .select("source", "key", "leaf", "n", (F.col("before") + F.col("rank")).alias("place"))


def parts_of(leaves: DataFrame, part_levels: int) -> DataFrame:
    """One row per part: ``source``, ``part``, ``parts`` of the source, ``height`` (levels that it
    has at least), its ``keys`` and ``leaves`` in order, and ``node``, its top node."""
    size = FANOUT ** part_levels
    rows = numbered(leaves).groupBy(
        "source", F.floor(F.col("place") / size).alias("part")).agg(
        F.ceil(F.first("n") / size).alias("parts"),
        F.array_sort(F.collect_list(F.struct("place", "key", "leaf"))).alias("rows")) \
        .select("source", "part", "parts",
                F.when(F.col("parts") > 1, part_levels).otherwise(0).alias("height"),
                F.col("rows.key").alias("keys"), F.col("rows.leaf").alias("leaves"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [climb(leaves, height)[1] for leaves, height in
                    zip(batch["leaves"].to_pylist(), batch["height"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())],
                                             [*batch.schema.names, "node"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return materialize(rows.mapInArrow(run, f"{kinds}, node string"), "manifest-parts")


def exchange(parts: DataFrame) -> DataFrame:
    """``source``, ``part``, ``steps`` and ``node``, the source's subroot, from parts' top nodes.

    Round r joins groups of 16 nodes, each known to up to 16**r parts. A part asks, for each node of
    its group, the part that stands there where it stands itself; where the last node has fewer
    parts, those take turns.
    """
    state = parts.select("source", "part", "parts", "node", F.array().cast(STEPS).alias("steps"))
    most = parts.agg(F.max("parts")).first()[0] or 0
    width = 1
    while width < most:
        group = F.floor(F.col("part") / (width * FANOUT)) * FANOUT
        nodes = F.ceil(F.col("parts") / width)
        asked = state.where(F.col("parts") > width).select(
            "source", "part", "parts", "steps", F.explode(
                F.sequence(group, F.least(group + FANOUT, nodes) - 1)).alias("index"))
        holders = F.least(F.lit(width), F.col("parts") - F.col("index") * width)
        asked = asked.withColumn("holder", F.col("index") * width + F.col("part") % holders)
        held = state.select(F.col("source").alias("s"), F.col("part").alias("holder"), "node")
        own = F.floor(F.col("part") / width)
        swapped = asked.join(held, F.col("source").eqNullSafe(F.col("s"))
                             & (asked["holder"] == held["holder"])) \
            .groupBy("source", "part", "parts").agg(
                F.first("steps").alias("steps"),
                F.array_sort(F.collect_list(F.struct("index", "node"))).alias("run"))

        def text(keep=None) -> Column:
            run = F.filter("run", keep) if keep else F.col("run")
            return F.array_join(F.transform(run, lambda x: x["node"]), "")

        step = F.struct(text(lambda x: x["index"] < own).alias("left"),
                        text(lambda x: x["index"] > own).alias("right"))
        state = materialize(state.where(F.col("parts") <= width).unionByName(swapped.select(
            "source", "part", "parts", F.sha2(text(), 256).alias("node"),
            F.concat("steps", F.array(step)).alias("steps"))), "manifest-round")
        width *= FANOUT
    return state


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` and its siblings, left and right of the way up, lead to."""
    for left, right in steps:
        leaf = sha256_hex(left + leaf + right)
    return leaf


def steps_within(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Siblings, left and right, on the way from a leaf to its part's top node."""
    steps = []
    for nodes in levels:
        start = place - place % FANOUT
        steps.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + FANOUT])))
        place //= FANOUT
    return steps


def build_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id",
                   source_col: str = "source", part_levels: int = PART_LEVELS) -> DataFrame:
    """The manifest of ``docs``, a small table with one row per part of a source.

    ``source``, ``part``, ``height``, ``keys`` and ``leaves`` (ids and row digests in order),
    ``steps`` (siblings above the part), ``subroot`` and ``root``. A part has up to
    ``16 ** part_levels`` leaves. ``columns`` are those that a row
    digest covers; others may change freely. Null sources form a source, which comes first. Rows
    that repeat an id follow each other by digest. An empty table has an empty manifest.
    """
    leaves = docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("key"),
                         row_digest(columns).alias("leaf"))
    parts = parts_of(leaves, part_levels)
    known = exchange(parts)
    subroots = known.where("part = 0").select(
        F.lit(0).alias("source"), F.col("source").alias("key"), F.col("node").alias("leaf"))
    tops = parts_of(subroots, part_levels)
    above = tops.select("part", "height", "keys", "leaves").join(
        exchange(tops).select("part", "steps", F.col("node").alias("root")), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels, _ = climb(row["leaves"], row["height"])
                higher = [(s["left"], s["right"]) for s in row["steps"]]
                steps = [[{"left": a, "right": b} for a, b in steps_within(levels, i) + higher]
                         for i in range(len(row["keys"]))]
                n = len(steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], batch.schema.field("keys").type.value_type),
                     pa.array(steps, batch.schema.field("steps").type),
                     pa.array([row["root"]] * n, pa.string())], ["s", "upper", "root"])

    kind = dict(leaves.dtypes)["source"]
    above = above.mapInArrow(run, f"s {kind}, upper {STEPS}, root string")
    return materialize(
        parts.drop("node", "parts").join(
            known.select(F.col("source").alias("s"), F.col("part").alias("p"), "steps",
                         F.col("node").alias("subroot")),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
        .join(above, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .select("source", "part", "height", "keys", "leaves",
                F.concat("steps", "upper").alias("steps"), "subroot", "root"), "manifest")


def verify_documents(manifest: DataFrame, docs: DataFrame, columns: list[str],
                     id_col: str = "doc_id") -> DataFrame:
    """Checks a received copy of the documents against their manifest.

    Returns for every row of the manifest ``id_col``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings, from the leaf up, left to right), ``folded_root`` (what the
    received row and the siblings lead to) and ``verified``. A row that was not received has a null
    ``folded_root``. Rows that repeat an id are compared in the order of their digests.
    """
    place = Window.partitionBy("key").orderBy("leaf")
    expected = manifest.select("source", "part", F.posexplode(F.arrays_zip("keys", "leaves"))) \
        .select("source", "part", "pos", "col.keys", "col.leaves") \
        .toDF("source", "part", "place", "key", "leaf").withColumn("copy", F.row_number().over(place))
    received = docs.select(F.col(id_col).alias("key"), row_digest(columns).alias("leaf")) \
        .withColumn("copy", F.row_number().over(place)).toDF("k", "received", "c")
    found = expected.join(received, F.col("key").eqNullSafe(F.col("k"))
                          & (F.col("copy") == F.col("c")), "left") \
        .groupBy("source", "part").agg(F.array_sort(F.collect_list(
            F.struct("place", "received"))).alias("rows")) \
        .select(F.col("source").alias("s"), F.col("part").alias("p"),
                F.col("rows.received").alias("received"))
    rows = manifest.join(found, F.col("source").eqNullSafe(F.col("s"))
                         & (F.col("part") == F.col("p"))).drop("source", "s", "part", "p")
    names = [id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.schema.field("keys").type.value_type
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                levels, _ = climb(row["leaves"], row["height"])
                higher = [(s["left"], s["right"]) for s in row["steps"]]
                tail = "".join(left + right for left, right in higher)
                proofs, folded = [], []
                for place, leaf in enumerate(row["received"]):
                    steps = steps_within(levels, place)
                    proofs.append(sha256_hex("".join(a + b for a, b in steps) + tail))
                    folded.append(None if leaf is None else fold(leaf, steps + higher))
                n = len(proofs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], ids), pa.array(row["leaves"]),
                     *(pa.array([row[c]] * n) for c in ("subroot", "root")), pa.array(proofs),
                     pa.array(folded, pa.string()), pa.array([f == row["root"] for f in folded])],
                    names)

    kind = dict(docs.dtypes)[id_col]
    return rows.mapInArrow(run, f"`{id_col}` {kind}, leaf string, subroot string, root string, "
                                "proof_sha256 string, folded_root string, verified boolean")

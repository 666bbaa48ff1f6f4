"""The manifest against a plain recomputation of its trees."""

import hashlib

from roadtrace.llm import merkle_manifest as mm

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf int, part string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """Root and, for each leaf, its (left, right) siblings level by level."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at - at % 16
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
            where[i] = at // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (mine := sorted((r for r in rows if r[1] == s), key=lambda r: r[0]),
                 *tree([leaf_of(r) for r in mine])) for s in sources}
    root, upper = tree([trees[s][1] for s in sources])
    out = {}
    for s, above in zip(sources, upper):
        mine, subroot, proofs = trees[s]
        for row, proof in zip(mine, proofs):
            steps = proof + above
            folded = leaf_of(received[row[0]]) if row[0] in received else None
            for left, right in steps if folded else []:
                folded = digest(left, folded, right)
            out[row[0]] = (leaf_of(row), subroot, root, digest(*(a + b for a, b in steps)),
                           folded, folded == root)
    return out


def check(spark, rows, received, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = mm.build_manifest(docs, COLUMNS, **options)
    copy = spark.createDataFrame(list(received.values()), SCHEMA)
    found = mm.verify_documents(manifest, copy, COLUMNS).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows, received)


def test_trees_of_every_shape(spark):
    """Small parts, so that a source needs several rounds and its last groups are not full."""
    sizes = {None: 3, "": 1, "a": 17, "é": 256, "hot": 16 * 16 * 17 + 5}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 10007, source, None if n % 50 == 0 else f"Text {n} é", n, "x"))
    received = {r[0]: (*r[:2], r[2].lower(), *r[3:]) if r[2] and r[0] % 5 == 0 else r
                for r in rows if r[0] % 11}
    check(spark, rows, received, part_levels=1)


def test_more_sources_than_one_run(spark):
    rows = [(i, f"s{i % 40}", "a" * 70_000 if i == 3 else "t", None, None) for i in range(300)]
    check(spark, rows, {r[0]: r for r in rows})


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", "x", 0, ""), (1, "a", "x", 0, ""), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mm.verify_documents(mm.build_manifest(docs, COLUMNS), docs, COLUMNS)
    assert [r["verified"] for r in found.collect()] == [True] * 3
    none = docs.where("false")
    assert mm.verify_documents(mm.build_manifest(none, COLUMNS), none, COLUMNS).count() == 0

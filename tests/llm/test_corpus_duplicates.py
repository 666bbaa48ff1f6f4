"""Exact and near duplicates, contamination and recurring lines against plain recomputation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtrace.llm import contamination, line_templates, near_duplicates
from roadtrace.llm.exact_duplicates import exact_duplicates
from roadtrace.llm.graph import components

WORDS = [f"w{i}" for i in range(3000)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.fixture(scope="module")
def texts():
    """Invented texts: families of near copies, exact copies, and odd rows."""
    rng = random.Random(5)
    rows = ["", None, " \n", "one two", "One  TWO", "one two three", "é É"]
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randrange(40, 150))
        rows += [" ".join(edited(rng, base, rng.randrange(8))) for _ in range(15)]
        rows += [" ".join(base).upper(), " ".join(base)]
    rng.shuffle(rows)
    return rows


def exact_components(texts):
    sets = []
    for text in texts:
        words = near_duplicates.split_words(text)
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs.withColumn("band", F.lit("x"))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == exact_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_shared_passage_brings_no_texts_together(spark):
    rng = random.Random(8)
    passage = rng.choices(WORDS, k=60)
    rows = [(i, i, " ".join(passage + rng.choices(WORDS, k=40))) for i in range(40)]
    near = rows[3][2].split()
    near[-1] = "other"
    rows += [(40, 40, " ".join(near)), (41, 3, rows[3][2]), (42, 42, "one two"), (43, 43, "")]
    table = spark.createDataFrame(rows, "id long, component long, text string")
    found = near_duplicates.pairs_across(table.select("id", "component"), table.select("id", "text"))
    assert sorted(map(tuple, found.collect())) == [(3, 40), (40, 41)]


def test_buckets_of_a_group_agree_on_their_pivot(spark):
    # 60 near copies; each but the last differs from the others in two of 20 bands.
    rows = [(i, 1, b if i == 59 or b not in (i % 20, i * 7 % 20) else 1000 + 20 * i + b)
            for i in range(60) for b in range(20)]
    met = near_duplicates.with_pivots(spark.createDataFrame(rows, "id long, copies long, band long"))
    assert {r.pivot for r in met.select("pivot").distinct().collect()} == {59}
    assert met.count() == sum(band < 1000 for _, _, band in rows)


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, None, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 1 << 63, 900, np.uint64) for _ in range(2))
    both = np.maximum(near_duplicates.sketch(a), near_duplicates.sketch(b))
    assert (both == near_duplicates.sketch(np.concatenate([a, b]))).all()
    near, far = np.concatenate([a[:800], b[:100]]), np.concatenate([a[:300], b[:600]])
    sketches = np.stack([near_duplicates.sketch(x) for x in (near, far)])
    size = np.array([900, 900])
    assert near_duplicates.plausible(np.stack([near_duplicates.sketch(a)] * 2), sketches,
                                     size, size).tolist() == [True, False]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("digest", [None, lambda text: F.crc32(text.cast("binary")) % 3])
def test_exact_duplicates(spark, texts, tmp_path, digest):
    rows = list(enumerate(texts + texts[:5]))
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows + rows[:2], "doc_id long, text string").repartition(3) \
        .write.parquet(path)
    options = {"digest": digest} if digest else {}
    found = exact_duplicates(spark.read.parquet(path), **options).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        same = [i for i, t in rows + rows[:2] if (t or "") == (rows[row.doc_id][1] or "")]
        assert (row.keep_id, row.group_size) == (max(same), len(same))
    # Of equal texts exactly one row stays, also where a whole row is repeated.
    assert sum(r.kept for r in found) == len({t or "" for _, t in rows})


def test_exact_duplicates_of_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert exact_duplicates(spark.read.parquet(path)).count() == 0


def test_contamination_finds_planted_items(spark):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(12, 60))), "the answer is " + WORDS[i])
             for i in range(30)] + [(98, None, None), (99, "", "")]
    docs, planted = [(0, None), (1, "")], set()
    for i in range(2, 120):
        words = rng.choices(WORDS, k=rng.randrange(5, 700))
        if i % 3 == 0:
            item = rng.choice(items[:30])
            at = rng.randrange(len(words))
            words[at:at] = f"{item[1].upper()}, {item[2]}.".split()
            planted.add((i, item[0]))
        elif i % 7 == 0:  # the question without its answer
            words += rng.choice(items[:30])[1].split()
        docs.append((i, " ".join(words)))
    frames = (spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, question string, answer string"))
    found, parts = ({(*r[:3], round(r.score, 9), *r[4:]) for r in hits.collect()} for hits in (
        contamination.contaminated_documents(*frames),
        contamination.contaminated_documents(*frames, items_at_once=11)))
    assert {r[:2] for r in found} == planted
    assert found == parts  # scores cover all items, however many are searched at once


def test_recurring_templates_are_dropped(spark):
    rng = random.Random(3)
    own = [" ".join(rng.choices(WORDS, k=12)).replace("w", "v") for _ in range(20)]
    rows = [(i, f"{own[i]}\nPosted by the editor {WORDS[i]} on day {i} of our calendar year\n\nend")
            for i in range(19)] + [(19, None), (20, "")]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(19):
        assert found[i].text == f"{own[i]}\n" and found[i].n_dropped == 2
    assert found[19].text == found[20].text == "" and found[19].n_dropped == 0


def test_long_lines_recur_from_two_documents_on(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    passage, short = (" ".join(rng.choices(words, k=n)) for n in (51, 50))
    rows = [(i, f"{i}\n{passage}\n{short}") for i in range(2)] + [(2, short)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: f"0\n{short}", 1: f"1\n{short}", 2: short}


def plain_recurring_lines(texts):
    """Numbers of the lines to drop from each text, all pairs of lines compared."""
    def tokens(line):
        return tuple("<*>" if any(c.isdigit() for c in t) else t for t in line.split(" ") if t)

    places = {}
    for i, text in enumerate(texts):
        for nr, line in enumerate((text or "").split("\n")):
            places.setdefault(tokens(line), []).append((i, nr))
    places.pop((), None)
    group = {line: {line} for line in places}
    for a in places:
        for b in places:
            if len(a) == len(b) and a[:3] == b[:3] and group[a] is not group[b] \
                    and sum(map(str.__eq__, a, b)) >= 0.75 * len(a):
                group[a] |= group[b]
                for line in group[b]:
                    group[line] = group[a]
    dropped = [set() for _ in texts]
    for lines in [*({line} for line in places), *group.values()]:
        where = [p for line in lines for p in places[line]]
        columns = list(zip(*lines, strict=True))
        fixed = sum(len(set(c)) == 1 and c[0] != "<*>" for c in columns)
        if fixed >= 0.5 * len(columns) and len({i for i, _ in where}) >= (2 if len(columns) > 50 else 6):
            for i, nr in where:
                dropped[i].add(nr)
    return dropped


def test_recurring_lines_equal_comparison_of_all_pairs(spark):
    # Invented lines of few forms, in which some words vary, and very long ones.
    rng = random.Random(8)
    forms = [[w.replace("w", "v") for w in rng.sample(WORDS, n)]
             for n in (1, 2, 4, 5, 8, 9, 12, 20, 51, 60, 3000)]
    forms = [["".join(chr(97 + int(c)) for c in w[1:]) for w in form] for form in forms]

    def line():
        words = list(rng.choice(forms))
        for i in range(3, len(words)):
            if rng.random() < 0.08:
                words[i] = rng.choice(["red", "green", "7", "x1", "blue"])
        return "  ".join(words) if rng.random() < 0.1 else " ".join(words)

    texts = ["\n".join(line() for _ in range(rng.randrange(4))) for _ in range(60)]
    texts += [None, "", "1 2 3 4", *["5 6 7 8"] * 8]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")).collect()}
    for i, gone in enumerate(plain_recurring_lines(texts)):
        lines = (texts[i] or "").split("\n")
        assert found[i].text == "\n".join(t for nr, t in enumerate(lines) if nr not in gone)
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(gone))


def test_recurring_lines_of_empty_table(spark):
    assert line_templates.drop_recurring_lines(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Every stage of the corpus pipeline on small tables of made-up documents."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the road leads over a hill to the old mill and back along the river bank".split(),
         "xx": "zo ka miru tepo lani suke dora fimu neko sola pati rumo".split()}


def sentence(lang, n, start):
    words = WORDS[lang]
    return " ".join(words[(start * 7 + i * i + i * start) % len(words)] + str((start * i) % 13)
                    for i in range(n))


@pytest.fixture(scope="module")
def run_stage(spark, tmp_path_factory):
    def run(name, rows, items=()):
        folder = str(tmp_path_factory.mktemp("docs"))
        spark.createDataFrame(rows, SCHEMA).repartition(3) \
            .write.parquet(os.path.join(folder, "documents.parquet"))
        spark.createDataFrame(list(items), "item_id long, text string") \
            .write.parquet(os.path.join(folder, "benchmark.parquet"))
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        found = dict(pipeline.STAGES)[name](spark, docs, folder)
        if name != "tokenization":
            assert found.columns == docs.columns
        return found.collect()
    return run


def row(i, text, lang="en"):
    return (i, text, lang, None, None)


def ids(rows):
    return sorted(r["doc_id"] for r in rows)


def test_language_stage_drops_texts_without_letters(run_stage):
    rows = [row(i, sentence(lang, 60, i), lang) for i, lang in enumerate(["en", "xx"] * 40)]
    assert ids(run_stage("language_id", rows + [row(900, "12 34 !"), row(901, None)])) == ids(
        [{"doc_id": r[0]} for r in rows])


def test_exact_stage_keeps_the_largest_id(run_stage):
    rows = [row(1, "a"), row(2, "a"), row(3, "b"), row(3, "b"), row(4, None), row(5, "")]
    assert ids(run_stage("exact_dedup", rows)) == [2, 3, 5]


def test_near_stage_keeps_one_of_a_group(run_stage):
    text = sentence("en", 200, 3)
    rows = [row(4, text), row(7, text + " more"), row(8, sentence("xx", 200, 5)), row(9, None)]
    assert ids(run_stage("near_dedup", rows)) == [4, 8, 9]


def test_decontamination_stage_drops_benchmark_passages(run_stage):
    item = ". ".join(sentence("en", 25, i) for i in (4, 5, 6)) + "."
    rows = [row(1, sentence("xx", 80, 1) + " " + item), row(2, sentence("xx", 80, 2)), row(3, None)]
    assert ids(run_stage("decontamination", rows, [(1, item)])) == [2, 3]


def test_tokenization_stage_returns_ids(run_stage):
    found = {r["doc_id"]: r for r in run_stage("tokenization", [row(1, "Hello, Wörld"), row(2, None)])}
    assert found[1]["n_tokens"] > 0 and found[2]["n_tokens"] == 0


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_without_documents(run_stage, name):
    assert run_stage(name, []) == []

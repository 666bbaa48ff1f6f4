"""Personal data, language identification and language-model scores."""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtrace.llm import language_id, personal_data, suffix_tree_lm

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match.split("."))
            or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)
            or kind == 3 and 10 <= len(digits) <= 15)


def test_identifiers_equal_plain_patterns(spark):
    # Made-up identifiers glued together at random.
    rng = random.Random(3)
    parts = ["a", "_", "@", "b.c", ".", "12", "1", ".", "255", "+1", " ", "-", "(", "é😀", "@x.y",
             "4111 1111 1111 1111", "+1 (564) 555-4526", "10.0.0.1", "000", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(13)))) for i in range(3000)]
    rows += [(3000, None), (3001, "1 " * 3000), (3002, "x@y" * 3000)]
    found = personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert [tuple(s) for s in row.spans] == sorted(
            (m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
            for m in re.finditer(pattern, text) if accepted(kind, m[0]))


def test_disclosing_terms_and_sanitised_text(spark):
    # Invented: Zanzobar stands beside one phone number only, "call" beside many.
    rows = [(i, f"v{i} call Zanzobar at +1 (564) 555-4526 x{i} today") for i in range(4)]
    rows += [(i, f"you may call me at +1 (564) 555-{i} now") for i in range(1000, 1040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.join(personal_data.find_personal_data(docs), "doc_id")
    texts = {r[0]: r[1] for r in found.select("doc_id", personal_data.sanitise(
        F.col("text"), F.col("spans"))).collect()}
    assert texts[2] == "v2 call  at [phone] x2 " or texts[2] == "v2 call  at [phone] x2 today"
    assert texts[1005] == "you may call me at [phone] now"


def test_terms_disclose_over_whole_documents(spark):
    # Invented letters: Li at the head, the address at the foot. The last three are near copies.
    rng = random.Random(6)
    words = "we had rain all week and the old road to town was closed so they went by boat".split()

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    letter = prose(150)
    rows = [*enumerate(prose(60) for _ in range(300)),
            *((i, f"Li, {prose(40)} li, {prose(40)} li77@example.org") for i in (300, 301)),
            *((i, f"Quux {letter} {i} q5@example.org") for i in (302, 303, 304))]
    found = {r.doc_id: [rows[r.doc_id][1][s.start:s.end] for s in r.spans if s.kind == 4]
             for r in personal_data.find_personal_data(
                 spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: terms for i, terms in found.items() if terms} == {300: ["Li", "li"], 301: ["Li", "li"]}


@pytest.fixture(scope="module")
def languages(spark):
    """Two invented languages that share no syllables, and odd rows."""
    rng = random.Random(4)
    kinds = {"aa": ["ko", "ra", "mu", "ti"], "bb": ["schl", "ein", "ung", "pf"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(rng.randrange(9, 400))),
             lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame([*rows, (120, None, "aa"), (121, "12 !", "bb"), (122, "kora", None)],
                                 "doc_id long, text string, lang string")


def test_languages_of_held_out_documents(languages):
    network = language_id.fit_language_network(languages, F.col("doc_id") % 4 < 2)
    found = {r.doc_id: r for r in language_id.predict_languages(languages, network).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i in range(120) if i % 4 > 1)
    assert found[120].lang_pred == found[121].lang_pred == "und" and len(found) == 123
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_labels(languages):
    assert language_id.fit_language_network(languages, F.lit(False)) is None
    assert {r.lang_pred for r in language_id.predict_languages(languages, None).collect()} == {"und"}


@pytest.mark.parametrize("frequent", [200_000, 5])
def test_language_model_scores(languages, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT_WORDS", frequent)
    found = {r.doc_id: r for r in suffix_tree_lm.score_texts(
        languages, F.col("doc_id") % 5 > 0).collect()}
    texts = {r.doc_id: (r.text or "").lower().split() + [""] for r in languages.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].n_known == sum(counts[w] > 0 for w in words)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words), total)
        assert found[i].score <= 0


def plain_tree_score(training, text, depth=5):
    """Score of a text under a suffix tree kept in dictionaries."""
    def runs(t):
        led = b"\n" * depth + b" ".join(t.encode().lower().split()) + b"\n"
        return [(led[i - depth:i], led[i]) for i in range(depth, len(led))]

    counts = {}
    for context, symbol in (r for t in training for r in runs(t)):
        for d in range(depth + 1):
            counts.setdefault(context[depth - d:], Counter())[symbol] += 1
    tree = {}

    def chance(context, symbol):
        while context not in tree:
            context = context[1:]
        n, inherited = tree[context]
        return (n[symbol] + 4 * inherited(symbol)) / (n.total() + 4)

    for context, n in sorted(counts.items(), key=lambda c: len(c[0])):
        inherited = (lambda s, c=context[1:]: chance(c, s)) if context else lambda s: 1 / 256
        saved = sum(k * math.log((k + 4 * inherited(s)) / (n.total() + 4) / inherited(s))
                    for s, k in n.items())
        if not context or n.total() > 1 and saved > 8:
            tree[context] = n, inherited
    return sum(math.log10(chance(*r)) for r in runs(text))


@pytest.mark.parametrize("held", [1_000_000, 20])
def test_tree_spells_every_word_and_keeps_rare_contexts(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT_RUNS", held)
    # Made-up prose; "zyxwq" is a rare context, less than one in 10,000 symbols.
    rng = random.Random(5)
    words = ["the", "road", "leads", "over", "hills", "and", "rivers", "to", "town"]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(100)] + ["zyxwqv"] * 12
    # Two held-out texts of unseen words: one of familiar letters, one of garbled ones.
    rows = [*enumerate(texts), (-1, "roads lead townto"), (-2, "r#xds l~qd t%wzto"), (-3, "zyxwqv")]
    found = {r.doc_id: r.score for r in suffix_tree_lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 0).collect()}
    assert found[-2] < found[-1] - 5
    for i, text in [*rows[:2], *rows[-3:]]:
        assert found[i] == pytest.approx(plain_tree_score(texts, text))


def test_language_model_of_empty_table(languages):
    assert suffix_tree_lm.score_texts(languages.where("false"), F.lit(True)).count() == 0


def test_disclosing_terms_equal_plain_ratios(spark):
    # Invented notes of made-up people; a fifth are repeated with one word changed.
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(250)]
    texts = []
    for i in range(150):
        body = rng.choices(words, k=40)
        if i % 3 == 0:
            name = rng.choice(["ann", "bob", "li"])
            body[20:20] = [f"{name}.{rng.randrange(9)}@x{rng.randrange(4)}.org"]
            body[5:5] = [f"of{name}"] * (rng.random() < 0.9)
        texts.append(" ".join(body))
    copies = [t.rsplit(" ", 1)[0] + " changed" for t in texts[::5]]
    source = {**{i: i for i in range(150)}, **{150 + i: 5 * i for i in range(len(copies))}}
    texts += copies

    holders, terms = {}, {}
    for i, text in enumerate(texts):
        for word in text.split(" "):
            if "@" in word:
                name, domain = word.split("@")
                for entity in (word, "@" + domain, *re.findall("[a-z]{3,}", name)):
                    holders.setdefault(entity, set()).add(i)
            else:
                terms.setdefault(word, set()).add(i)
    listed = set().union(*(h for h in holders.values() if len(h) > 1))
    spare = len(listed) - len({source[i] for i in listed})  # near copies beyond the first
    expected = {i: set() for i in range(len(texts))}
    for held in holders.values():
        entity = {source[i] for i in held}
        for term, where in terms.items():
            both = len({source[i] for i in held & where})
            if len(held) < 2 or both < 2:
                continue
            n_term = len(where) - len(where & listed) + len({source[i] for i in where & listed})
            n = len(texts) - spare
            if math.log(n * (both - 1) / n_term / len(entity)) >= 0.8 * math.log(n / len(entity)):
                for i in held & where:
                    expected[i].add(term)
    assert any(expected.values())
    found = personal_data.find_personal_data(spark.createDataFrame(
        [*enumerate(texts)], "doc_id long, text string")).collect()
    for row in found:
        text = texts[row.doc_id]
        assert {text[s.start:s.end] for s in row.spans if s.kind == 4} == expected[row.doc_id]
        if not row.spans:
            assert row.sanitised is None
        else:
            gone = [text[s.start:s.end] for s in row.spans]
            assert row.sanitised.split() == ["[email]" if "@" in w else w for w in text.split()
                                             if "@" in w or w not in gone]


def test_personal_data_of_empty_table(spark):
    assert personal_data.find_personal_data(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_of_a_long_text(spark):
    """Each text is split once: splitting it for each of 40,000 runs would take minutes."""
    start = time.monotonic()
    sizes = spark.range(1).select(F.concat_ws(" ", F.sequence(F.lit(1), F.lit(40_000))).alias("text")) \
        .union(spark.createDataFrame([("one two",), ("",)], "text string")) \
        .select(F.size(personal_data.shingles("text"))).collect()
    assert [r[0] for r in sizes] == [39_996, 1, 1]
    assert time.monotonic() - start < 30

"""Benchmark contamination: test items found in training texts with a BM25 index and block-max WAND.

The test items are indexed, and every passage of every training text is a query. A score is
divided by the item's score for its own text, so a full copy scores 1 whatever its length. Blocks
of items keep each term's highest score: only blocks where a passage's terms could add up to the
threshold are opened, and in these WAND skips the items that can't reach it. A hit counts if the
passage holds the words of the item's question and of its answer in order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.llm.batches import small_batches

K1, B = 1.2, 0.75
THRESHOLD = 0.6
ROUNDING = 1e-4  # of the upper bounds
BLOCK = 4  # neighbouring items that share upper bounds
NGRAM = 5
OVERLAP = 0.75
ITEMS_AT_ONCE = 1_000  # items in one index; further items are searched in further passes
PASSAGE_WORDS = 64  # least length of a passage
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b
              for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(PLAIN).split() if text else []


def ngrams(words: list[bytes]) -> set[tuple]:
    """Runs of five words; of fewer words, the whole sequence; of none, nothing."""
    n = min(NGRAM, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


class ItemStatistics:
    """What scores and passages depend on, over all test items given as (item_id, question, answer)."""

    def __init__(self, items: Iterable[tuple]):
        self.count, total, longest = 0, 0, 0
        self.with_term: Counter = Counter()  # items that hold each word
        for _, question, answer in items:
            words = plain_words(question) + plain_words(answer)
            self.with_term.update(set(words))
            self.count, total, longest = self.count + 1, total + len(words), max(longest, len(words))
        self.mean = total / max(1, self.count) or 1
        # Twice the longest item: passages that overlap by half hold every item whole.
        self.passage = max(PASSAGE_WORDS, 2 * longest)


class ItemIndex:
    """Inverted index of test items, some of those that ``all_items`` describes."""

    def __init__(self, items: list[tuple], all_items: ItemStatistics):
        self.passage, with_term = all_items.passage, all_items.with_term
        self.ids = [item[0] for item in items]
        self.parts = [(ngrams(plain_words(q)), ngrams(plain_words(a))) for _, q, a in items]
        words = [plain_words(q) + plain_words(a) for _, q, a in items]
        self.terms = {t: i for i, t in enumerate(sorted({t for w in words for t in w}))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for item, w in enumerate(words):
            score = {t: math.log(1 + (all_items.count - with_term[t] + 0.5) / (with_term[t] + 0.5))
                     * n * (K1 + 1) / (n + K1 * (1 - B + B * len(w) / all_items.mean))
                     for t, n in Counter(w).items()}
            own = sum(score.values())
            for t, s in score.items():
                postings[self.terms[t]].append((item, s / own))
        self.postings = postings
        # Upper bounds: a term's highest score in each block of items; the last row is for words
        # that no item has.
        self.most = np.zeros((len(postings) + 1, -(-len(items) // BLOCK)), np.float32)
        for term, p in enumerate(postings):
            for item, s in p:
                self.most[term, item // BLOCK] = max(self.most[term, item // BLOCK], s)

    def bounds(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Term of each word, and for each passage and block the most that an item can score.

        Passage i covers halves i and i + 1; a text of one half is one passage.
        """
        absent, half = len(self.postings), self.passage // 2
        terms = np.fromiter(map(self.terms.get, words, repeat(absent)), np.int64, len(words))
        once = np.unique(terms + np.arange(len(words)) // half * (absent + 1))
        halves, once = np.divmod(once, absent + 1)
        cuts = np.flatnonzero(np.diff(halves, prepend=-1))
        most = np.add.reduceat(self.most[once], cuts, axis=0)
        return terms, most[:-1] + most[1:] if len(most) > 1 else most

    def search(self, terms: list[int], block: int) -> Iterator[tuple[int, float]]:
        """Items of a block that score at least ``THRESHOLD`` for distinct query terms, by WAND."""
        end = (block + 1) * BLOCK
        lists = []  # next item, its place among the term's postings, term
        for t in terms:
            at = bisect_left(self.postings[t], (block * BLOCK,))
            if at < len(self.postings[t]) and self.postings[t][at][0] < end:
                lists.append((self.postings[t][at][0], at, t))
        while lists:
            lists.sort()
            bounds = accumulate(float(self.most[t, block]) for _, _, t in lists)
            item = next((entry[0] for entry, bound in zip(lists, bounds, strict=True)
                         if bound >= THRESHOLD - ROUNDING), None)
            if item is None:
                return  # no item left can reach the threshold
            score, left = 0.0, []
            for _, at, t in lists:
                postings = self.postings[t]
                while at < len(postings) and postings[at][0] < item:
                    at += 1
                if at < len(postings) and postings[at][0] == item:
                    score += postings[at][1]
                    at += 1
                if at < len(postings) and postings[at][0] < end:
                    left.append((postings[at][0], at, t))
            lists = left
            if score >= THRESHOLD:
                yield item, score

    def find(self, text: str) -> Iterator[tuple]:
        """(item_id, first word, score, question share, answer share) of each item in a text: its
        passage with the largest shares."""
        if not (words := plain_words(text)):
            return
        terms, most = self.bounds(words)
        best: dict[int, tuple] = {}
        there, of = set(), -1
        for i, block in np.argwhere(most >= THRESHOLD - ROUNDING).tolist():
            start = i * (self.passage // 2)
            end = min(start + self.passage, len(words))
            distinct = sorted(set(terms[start:end].tolist()) - {len(self.postings)})
            for item, score in self.search(distinct, block):
                if of != i:
                    of, there = i, {tuple(words[j:j + n]) for n in range(1, NGRAM + 1)
                                    for j in range(start, end - n + 1)}
                shares = tuple(len(part & there) / len(part) if part else 1.0
                               for part in self.parts[item])
                if min(shares) >= OVERLAP:
                    best[item] = max(best.get(item, ((),)), (shares, -start, score))
        for item, (shares, start, score) in sorted(best.items()):
            yield self.ids[item], -start, score, *shares


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text",
                           items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Test items that occur in the documents, one row per document row and item.

    ``items`` has ``item_id``, ``question`` and ``answer``; an item without words is ignored, and
    an item without answer needs its question alone. Returns ``id_col``, ``item_id``,
    ``first_word`` (where the passage begins), ``score``, ``question_share`` and ``answer_share``.
    Null and empty texts hold nothing. Other columns are ignored. ``items_at_once`` bounds the memory
    of an index and changes no result.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, item_id {items.schema['item_id'].dataType.simpleString()}, "
              "first_word long, score double, question_share double, answer_share double")
    names = [part.split()[0] for part in schema.split(", ")]

    def usable() -> Iterator[tuple]:
        for row in items.select("item_id", "question", "answer").toLocalIterator():
            if plain_words(row.question) or plain_words(row.answer):
                yield tuple(row)

    all_items, rows = ItemStatistics(usable()), usable()
    found = spark.createDataFrame([], schema)
    while block := list(islice(rows, items_at_once)):
        index = spark.sparkContext.broadcast(ItemIndex(block, all_items))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                columns = defaultdict(list)
                at = []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    for hit in index.value.find(text) if text else ():
                        at.append(i)
                        for name, value in zip(names[1:], hit, strict=True):
                            columns[name].append(value)
                if at:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)),
                         *(pa.array(columns[name]) for name in names[1:])], names)

        found = found.unionByName(docs.select(id_col, text_col).mapInArrow(run, schema))
    return found


def split_items(benchmark: DataFrame) -> DataFrame:
    """Test items given as one ``text``: the last sentence is the answer, the rest the question."""
    cut = r"(?s)^(.*[.?!])\s+(.+)$"
    whole = ~F.col("text").rlike(cut)
    return benchmark.where("text is not null").select(
        "item_id", F.when(whole, F.col("text")).otherwise(F.regexp_extract("text", cut, 1))
        .alias("question"), F.regexp_extract("text", cut, 2).alias("answer"))

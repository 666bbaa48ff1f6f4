"""Byte-level BPE, token files and archives: exact round trips, also of damaged files."""

import gzip
import os
import struct
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadtrace.llm import bpe, records, warc

# Invented texts, odd characters and a spelled-out special token among them.
TEXTS = ["The  cat's 12 mats.\n\n sat", "", None, "naïve 中文 \x1c\x85　 x", " " * 40 + "a" * 3000,
         "one<|endoftext|>two", "The  cat's 12 mats.\n\n sat", "don't\t\r\n'll 1²3 é"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, token_ids int")


def test_bpe_equals_library_and_round_trips(docs):
    file = bpe.default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = bpe.decode_texts(bpe.encode_texts(docs, file), file).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.decoded == text
    assert len(rows) == len(TEXTS)
    assert sorted(bpe.round_trip_texts(docs, file).collect()) == sorted(rows)


def test_bpe_of_empty_table(docs):
    file = bpe.default_tokenizer("byte_bpe_50k.json")
    assert bpe.encode_texts(docs.where("false"), file).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    file = bpe.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    out = str(tmp_path / "tokens")
    records.write_token_files(docs.repartition(3), file, out, end_id=2)
    start = 0
    for row in sorted(records.read_token_files(spark, out).collect()):
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)


def test_token_files_of_empty_table_and_null_ids(spark, docs, tmp_path):
    file = bpe.default_tokenizer("word_bpe_49k.json")
    records.write_token_files(docs.where("false"), file, str(tmp_path / "none"), end_id=2)
    assert records.read_token_files(spark, str(tmp_path / "none")).count() == 0
    nulls = docs.withColumn("doc_id", F.lit(None).cast("long"))
    records.write_token_files(nulls, file, str(tmp_path / "nulls"), end_id=2)
    found = records.read_token_files(spark, str(tmp_path / "nulls")).collect()
    assert [r.doc_id for r in found] == [None] * len(TEXTS)


def test_damaged_record_is_reported():
    good = records.frame(b"payload")
    assert records.unframe(good, 0) == b"payload"
    for at in range(len(good)):
        bad = bytearray(good)
        bad[at] ^= 1
        with pytest.raises((records.BadRecord, struct.error)):
            records.unframe(bytes(bad), 0)


def pages(spark):
    # Made-up pages: a repeated long payload, a repeated short one, a null and an empty one.
    long = "<p>" + "é" * 200
    return spark.createDataFrame(
        [(3, "http://a/ b", long), (1, "http://b", long), (2, None, long), (4, "u", "hi"),
         (5, "u", "hi"), (6, "u", None), (7, "u", "")], "page_id long, url string, html string")


def test_archives_round_trip(spark, tmp_path):
    out = str(tmp_path / "archives")
    rows = warc.read_archives(spark, out, warc.write_archives(pages(spark), out)).collect()
    kinds = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert kinds == {1: ("response", None, 403), 2: ("revisit", 1, 403), 3: ("revisit", 1, 403),
                     4: ("response", None, 2), 5: ("response", None, 2),
                     6: ("response", None, 0), 7: ("response", None, 0)}
    assert len({r.payload_digest for r in rows if r.page_id < 4}) == 1


@pytest.mark.parametrize("packed", [True, False])
def test_reader_salvages_records_after_damage(tmp_path, packed):
    # Archives deliberately corrupted for the test.
    built = [warc.build_record(i, "u", b"page %d" % i, sha256(b"page %d" % i).hexdigest(), None)
             for i in range(5)]
    built = [gzip.compress(r) for r in built] if packed else built
    broken = bytearray(built[1])
    broken[-8] ^= 0xFF
    data = built[0] + bytes(broken) + built[2] + b"junk WARC/1.1 junk" + built[3] + built[4][:-9]
    path = tmp_path / "a.warc"
    path.write_bytes(data)

    class File:
        def __init__(self):
            self.raw = open(path, "rb")
            self.seek, self.read = self.raw.seek, self.raw.read

        def size(self):
            return os.path.getsize(path)

    found = list(warc.Archive(File()).records())
    assert [r.get("page_id") for r in found] == [0, None, 2, None, 3, None]
    assert sum(r["size"] for r in found) == len(data)
    assert all(r["damage"] for r in found if r["record_type"] == "gap")

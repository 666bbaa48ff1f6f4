"""Byte-level BPE: encodes texts into token ids and decodes ids back into texts.

The vocabulary is a ``tokenizer.json`` file with a byte-level BPE model. Each pre-token is merged
with a priority queue of merge ranks over a doubly linked list of symbols. Decoding concatenates
the vocabulary's byte strings.

Texts repeat their words, so every Python worker remembers the ids of the pre-tokens
and space-separated pieces it has seen, up to a fixed number; a forgotten one is merged again.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from roadtrace.llm.batches import small_batches
from roadtrace.llm.memo import Memo

ENCODED_SCHEMA = "{id} {id_type}, n_tokens long, token_ids binary"
CACHED = 250_000

# The split pattern of byte-level BPE vocabularies, with white space as Unicode defines it.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A pre-token always begins at a space that a non-space follows, whatever stands before it.
PIECE_CUT = re.compile(r" (?=\S)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary, from the text of its ``tokenizer.json``."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model, pre, added = data["model"], data["pre_tokenizer"], data["added_tokens"]
        if model["type"] != "BPE" or data["normalizer"] or pre["type"] != "ByteLevel" \
                or pre["add_prefix_space"] or not pre.get("use_regex", True) \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("not a plain byte-level BPE vocabulary")
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        vocab = model["vocab"]
        self.first = [vocab[s] for s in symbols]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items()}
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.strings |= {t["id"]: t["content"].encode() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") \
            if added else None
        self.tokens = Memo(self.merge, CACHED)
        self.bare = Memo(self.piece, CACHED)
        self.spaced = Memo(lambda rest: self.piece(" " + rest), CACHED)
        self.memos = (self.tokens, self.bare, self.spaced)

    def merge(self, token: str) -> bytes:
        """Ids of one pre-token: its pairs merge in order of rank, the leftmost first."""
        ids = [self.first[b] for b in token.encode("utf-8")]
        n, rank_of = len(ids), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of the pair that begins at each symbol, -1 for none.
        rank_at = [rank_of(pair, -1) for pair in zip(ids, ids[1:], strict=False)] + [-1]
        queue = [rank << 32 | i for i, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if rank_at[i] != rank:
                continue  # stale: one of the pair has merged since
            j = after[i]
            ids[i], ids[j], rank_at[i], rank_at[j] = self.merged[rank], -1, -1, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank_at[i] = rank = rank_of((ids[i], ids[k]), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0:
                rank_at[h] = rank = rank_of((ids[h], ids[i]), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | h)
        return array("I", [i for i in ids if i >= 0]).tobytes()

    def piece(self, piece: str) -> bytes:
        """Ids of a part of a text that begins and ends at bounds of pre-tokens."""
        tokens = PRE_TOKEN.findall(piece)
        # A piece that is one pre-token is remembered as a piece already.
        return self.merge(tokens[0]) if len(tokens) == 1 else \
            b"".join(map(self.tokens.__getitem__, tokens))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        for memo in self.memos:
            memo.trim()
        out: list[bytes] = []
        for part in self.added_cut.split(text) if self.added_cut else [text]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                head, *rest = PIECE_CUT.split(part)
                out.append(self.bare[head])
                out.extend(map(self.spaced.__getitem__, rest))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of ids as :meth:`encode` returns them."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())) \
            .decode("utf-8", "replace")


_LOADED: dict[int, ByteBpe] = {}


def load_bpe(spec: str) -> ByteBpe:
    """The vocabulary of ``spec``, parsed once in each Python process."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(spec)
    return _LOADED[key]


def default_tokenizer(name: str) -> str:
    """Path of the vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_spec(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The text of a vocabulary file (a few megabytes), sent to every executor once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_batches(bpe: ByteBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows as (id, n_tokens, token_ids)."""
    for batch in small_batches(batches, *bpe.memos):
        ids = [bpe.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array(ids, pa.binary())], [batch.schema.names[0], "n_tokens", "token_ids"])


def decode_batches(bpe: ByteBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded`` to the rows of :func:`encode_batches`."""
    for batch in small_batches(batches, *bpe.memos):
        texts = [bpe.decode(x) if x else "" for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def encoded_schema(df: DataFrame, id_col: str) -> str:
    return ENCODED_SCHEMA.format(id=id_col, id_type=df.schema[id_col].dataType.simpleString())


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Added tokens that a text spells
    out get their own ids. One row per input row, repeated rows too; a null or empty text has no
    tokens; null ids stay null. Other columns are left out.
    """
    spec = read_spec(docs.sparkSession, tokenizer_file)
    return docs.select(id_col, text_col).mapInArrow(
        lambda batches: encode_batches(load_bpe(spec.value), batches), encoded_schema(docs, id_col))


def decode_texts(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the text that ``token_ids`` stands for, to encoded documents.

    Takes and keeps the columns of :func:`encode_texts`. Null ids decode to an empty text, bytes
    that are no UTF-8 to replacement characters; an id outside the vocabulary is an error.
    """
    spec = read_spec(encoded.sparkSession, tokenizer_file)
    return encoded.select(id_col, "n_tokens", "token_ids").mapInArrow(
        lambda batches: decode_batches(load_bpe(spec.value), batches),
        encoded_schema(encoded, id_col) + ", decoded string")


def round_trip_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """:func:`encode_texts` and :func:`decode_texts` in one pass, by one Python worker a task."""
    spec = read_spec(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        return decode_batches(bpe, encode_batches(bpe, batches))

    return docs.select(id_col, text_col).mapInArrow(
        run, encoded_schema(docs, id_col) + ", decoded string")

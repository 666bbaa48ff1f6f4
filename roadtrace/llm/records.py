"""Token-id files: length-delimited binary records with masked checksums, and an offset index.

A folder of token files holds, in ascending id order of the documents:

- ``part-*.rec``: one record per document. A record is the payload's length (8 bytes), the masked
  checksum of those 8 bytes (4), the payload, and the payload's masked checksum (4). The payload
  is the token ids, 2 bytes each where the vocabulary fits, else 4. All integers are little-endian.
- ``part-*.idx``: for each record its document id (signed, 8 bytes; the smallest value stands for
  a null id), its offset in the ``.rec`` file (8) and the number of tokens before it there (8), so
  that records can be read in any order.
- ``manifest``: a Parquet table with one row per pair of files. It names only files of tasks that
  ended well, so what lost or repeated tasks leave behind is never read.

The checksum is CRC-32, rotated right by 15 bits with a constant added: so a checksum stored in
the data it covers does not look like one.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MASK = 0xA282EAD8
NO_ID = -(1 << 63)
INDEX = np.dtype([("id", "<i8"), ("offset", "<u8"), ("tokens_before", "<u8")])
MANIFEST = "shard long, file string, records long, tokens long, width int"
CACHED = 1_000_000
WORD_END = re.compile(rb"(?<=[a-z0-9])[.,](?=\s|$)")


class BadRecord(ValueError):
    """A record whose length or payload does not match its checksum."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def unframe(data: bytes, offset: int) -> bytes:
    """Payload of the record at ``offset``, after both checks."""
    head = data[offset:offset + 12]
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise BadRecord(f"length at byte {offset}")
    end = offset + 12 + struct.unpack("<Q", head[:8])[0]
    payload, check = data[offset + 12:end], data[end:end + 4]
    if len(check) < 4 or struct.unpack("<I", check)[0] != masked_crc(payload):
        raise BadRecord(f"payload at byte {offset}")
    return payload


class WordEncoder:
    """Encodes texts by their words, for tokenizers that ignore case and drop white space.

    Such a tokenizer's ids of a text are those of its words in turn; a full stop or comma at the
    end of a word of letters and digits counts as a word. The ids of words met before are kept, up
    to a fixed number of words; a text's new words are encoded in one call.
    """

    def __init__(self, spec: str, width: int):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = f"<u{width}"
        self.words: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Adds the ids of ``words``, cut from the ids of the words in a row."""
        found = self.tokenizer.encode(b" ".join(words).decode("utf-8"), add_special_tokens=False)
        ends = np.cumsum([len(w.decode("utf-8")) + 1 for w in words])
        word_of = np.searchsorted(ends, [start for start, _ in found.offsets], side="right")
        cuts = np.searchsorted(word_of, np.arange(len(words) + 1)) * np.dtype(self.dtype).itemsize
        ids, cuts = np.array(found.ids, self.dtype).tobytes(), cuts.tolist()
        self.words.update(zip(words, (ids[i:j] for i, j in zip(cuts, cuts[1:], strict=False)),
                              strict=True))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian integers; a null text has none."""
        data = text.encode("utf-8") if text else b""
        if b"<|" not in data:  # special tokens do depend on case
            data = WORD_END.sub(rb" \g<0>", data.lower())
        words = data.split()
        if len(self.words) > CACHED:
            self.words.clear()
        if new := set(words).difference(self.words):
            self.learn(list(new))
        return b"".join(map(self.words.__getitem__, words))


_ENCODERS: dict[tuple[int, int], WordEncoder] = {}


def load_encoder(spec: str, width: int) -> WordEncoder:
    """The encoder of a ``tokenizer.json`` text, built once in each Python process."""
    key = (hash(spec), width)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(spec, width)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer_file: str, out_dir: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text, ends it with ``end_id`` and writes the token files to ``out_dir``.

    ``out_dir`` is a new folder that all executors reach: a path or a URI that Arrow's file
    systems know. The tokenizer must ignore case and drop white space. Documents are dealt out by ranges of
    ``id_col`` (a whole number), ties by text; null ids come first. A null or empty text gives the
    end id alone; repeated rows give a record each; an empty table gives no files. Other columns
    are ignored. Returns the manifest.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    width = 2 if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    spec = spark.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(spec.value, width)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(out_dir)
        name = f"part-{shard:06d}-{uuid.uuid4().hex}"
        index, offset, tokens, out = [], 0, 0, None
        for batch in batches:
            for key, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}.rec")
                record = frame(ids := encoder.encode(value) + end)
                out.write(record)
                index.append((NO_ID if key is None else key, offset, tokens))
                offset, tokens = offset + len(record), tokens + len(ids) // width
        if out is not None:
            out.close()
            with store.open_output_stream(f"{folder}/{name}.idx") as f:
                f.write(np.array(index, INDEX).tobytes())
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "file": name, "records": len(index), "tokens": tokens,
                  "width": width}],
                pa.schema([("shard", pa.int64()), ("file", pa.string()), ("records", pa.int64()),
                           ("tokens", pa.int64()), ("width", pa.int32())]))

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id", "text").sortWithinPartitions("id", "text")
    manifest = os.path.join(out_dir, "manifest")
    ordered.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record of a folder of token files, found by its index entry and checked.

    Returns ``doc_id``, ``start`` (tokens of all records before it), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). A damaged record is an error that
    names its file and offset.
    """
    manifest = spark.read.parquet(os.path.join(out_dir, "manifest"))
    # One row per file: the running total is over as many rows as there are files.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", "width", F.coalesce(before, F.lit(0)).alias("start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("token_ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{folder}/{row['file']}"
                with store.open_input_stream(f"{path}.idx") as f:
                    index = np.frombuffer(f.read(), INDEX)
                with store.open_input_file(f"{path}.rec") as f:
                    for entries in np.array_split(index, len(index) // 1000 + 1):
                        yield pa.RecordBatch.from_pylist(
                            list(read_entries(f, entries, row, path)), schema)

    return files.repartition(max(1, manifest.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, token_ids binary")


def read_entries(file, entries: np.ndarray, row: dict, path: str) -> Iterator[dict]:
    """The records of neighbouring index entries, as rows."""
    for entry in entries:
        file.seek(offset := int(entry["offset"]))
        size = struct.unpack("<Q", file.read(8))[0]
        file.seek(offset)
        try:
            payload = unframe(file.read(min(size, file.size()) + 16), 0)
        except (BadRecord, struct.error) as e:
            raise BadRecord(f"{path}.rec, record at byte {offset}: {e}") from e
        ids = np.frombuffer(payload, f"<u{row['width']}").astype("<u4")
        yield {"doc_id": None if entry["id"] == NO_ID else int(entry["id"]),
               "start": row["start"] + int(entry["tokens_before"]),
               "n_tokens": len(ids), "token_ids": ids.tobytes()}

"""WARC archives of web pages: a writer with revisit records, and a reader that salvages damage.

Every record is a gzip member of its own. The reader checks each member and record. Where a check
fails, it looks for the next place where a valid record begins, a gzip member or a version line,
goes on from there and reports the bytes in between as a gap.
"""

from __future__ import annotations

import gzip
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100  # shorter payloads are stored each time
READ_BYTES = 1 << 20
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "file string, records long"
RECORD_FIELDS = [("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64()),
                 ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                 ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                 ("payload_digest", pa.string()), ("payload", pa.binary()), ("damage", pa.string())]
RECORDS = ("file string, offset long, size long, record_type string, page_id long, url string, "
           "refers_to long, payload_bytes long, payload_digest string, payload binary, "
           "damage string")


class Damaged(ValueError):
    """A place where no valid record begins."""


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to``, which leaves the payload out."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    fields |= {"WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
               "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Archive:
    """An archive file read from any offset, in parts of bounded size."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(min(size, max(0, self.size - offset)))

    def record_at(self, offset: int) -> tuple[dict, int]:
        """The record at ``offset`` and its size in the file; :class:`Damaged` if there is none."""
        start = self.read(offset, 8)
        if start.startswith(b"\x1f\x8b"):
            data, size = self.member(offset)
            record, used = parse_record(data)
            if data[used:].strip():
                raise Damaged("data after the record")
            return record, size
        if not start.startswith(b"WARC/1."):
            raise Damaged("no record")
        head = self.read(offset, READ_BYTES)
        length = re.search(rb"\r\ncontent-length: *(\d+)\r\n", head.lower())
        whole = head.find(b"\r\n\r\n") + 8 + int(length[1]) if length else 0
        if whole > self.size - offset:
            raise Damaged("record longer than its file")
        return parse_record(self.read(offset, whole))

    def member(self, offset: int) -> tuple[bytes, int]:
        """Content and size of the gzip member at ``offset``, its checksum verified."""
        unpack, parts, at = zlib.decompressobj(31), [], offset
        while not unpack.eof:
            if not (data := self.read(at, READ_BYTES)):
                raise Damaged("gzip member cut short")
            at += len(data)
            try:
                parts.append(unpack.decompress(data))
            except zlib.error as e:
                raise Damaged(str(e)) from e
        return b"".join(parts), at - len(unpack.unused_data) - offset

    def starts(self, offset: int) -> Iterator[int]:
        """Places from ``offset`` on that look like the start of a record."""
        while offset < self.size:
            data = self.read(offset, READ_BYTES)
            for match in RECORD_START.finditer(data):
                yield offset + match.start()
            offset += max(len(data) - 8, 1) if offset + len(data) < self.size else len(data)

    def records(self) -> Iterator[dict]:
        """All valid records in order, and a ``gap`` for each run of bytes between them."""
        offset = 0
        while offset < self.size:
            try:
                record, size = self.record_at(offset)
            except Damaged as e:
                damage, size, record = str(e), self.size - offset, None
                for start in self.starts(offset + 1):
                    try:
                        self.record_at(start)
                    except Damaged:
                        continue
                    size = start - offset
                    break
                record = {"record_type": "gap", "damage": damage}
            yield record | {"offset": offset, "size": size}
            offset += size


def parse_record(data: bytes) -> tuple[dict, int]:
    """A record from its bytes, checked against its lengths and digests, and the bytes it takes."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip()
              for name, _, value in (line.partition(":") for line in lines[1:])}
    if not found or not lines[0].startswith("WARC/1.") or \
            not fields.get("content-length", "").isdigit():
        raise Damaged("no record header")
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) < length or rest[length:length + 4] != b"\r\n\r\n":
        raise Damaged("record of another length than stated")
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha256:") and stated[7:] != sha256(block).hexdigest():
        raise Damaged("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    digest = sha256(payload).hexdigest()
    stated = fields.get("warc-payload-digest", "")
    if not revisit and stated.startswith("sha256:") and stated[7:] != digest:
        raise Damaged("payload digest differs")

    def page(name: str) -> int | None:
        match = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(match[1]) if match else None

    return {"record_type": fields.get("warc-type"), "page_id": page("warc-record-id"),
            "url": fields.get("warc-target-uri"), "refers_to": page("warc-refers-to"),
            "payload_bytes": int(size[1]) if size and revisit else len(payload),
            "payload_digest": stated.removeprefix("sha256:") if revisit else digest,
            "payload": None if revisit else payload}, len(head) + 8 + length


def write_archives(pages: DataFrame, out_dir: str) -> DataFrame:
    """Writes one record per page (``page_id``, ``url``, ``html``) to archives in ``out_dir``.

    ``out_dir`` is a new folder that all executors reach: a path or a URI that Arrow's file
    systems know. Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with
    the smallest id is a response and the others are revisits of it. A null html is an empty
    payload; pages without id can only be revisits or singles; rows that repeat the smallest id
    are all responses. Returns the list of files, also kept as the Parquet table ``files``: only
    archives named there are complete.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, records = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                refers_to = row["first"] if row["first"] != row["page_id"] else None
                out.write(gzip.compress(build_record(
                    row["page_id"], row["url"], row["payload"], row["digest"], refers_to), 1))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])

    rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "first") \
        .mapInArrow(run, FILES).write.parquet(os.path.join(out_dir, "files"))
    return pages.sparkSession.read.parquet(os.path.join(out_dir, "files"))


def read_archives(spark: SparkSession, out_dir: str, files: DataFrame) -> DataFrame:
    """Every record of the archives named in ``files`` (column ``file``), and every damaged gap.

    A gap has record type ``gap``, its offset and size in the file, and what was wrong there. A
    revisit's payload size and digest are those of the page it refers to.
    """
    schema = pa.schema(RECORD_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{folder}/{name}") as file:
                    rows, held = [], 0
                    for record in Archive(file).records():
                        rows.append(record | {"file": name})
                        held += len(record.get("payload") or b"")
                        if held > READ_BYTES * 8 or len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, RECORDS)

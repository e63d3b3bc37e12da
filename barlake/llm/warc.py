"""Web archives: pages written as WARC files, and a reader that splits them.

Every record is a gzip member of its own. So a reader may start at any byte: a
task takes a byte range, looks for gzip's magic number, accepts a candidate only
if it decodes to a WARC header, and owns the records that start in its range,
reading the last one to its end beyond it. From one record the next follows
directly; after damage the search starts again.

Among pages with equal payloads of at least ``least_bytes`` only the one with
the largest id is stored in full; the others are revisit records that name it.

Defined results: a NULL page is an empty payload. A NULL id has no page to refer
to it and never is a revisit's target, but may itself be a revisit. Rows that
repeat id and payload are stored as often as they occur. An empty table gives no
files and no rows. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.filesystem import resolve, write_file

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
INFLATE_BYTES = 4 << 10
BATCH_BYTES = 8 << 20
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DDL = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, " \
             "payload_bytes bigint, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
    body = http.encode() + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")))
    if refers_to is not None:
        fields += [("WARC-Profile", UNCHANGED), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(level=1, wbits=31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, root: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z",
               id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one archive per task under ``root``, which all executors must share,
    and return their paths and sizes."""
    rows = pages.select(pages[id_column].cast("bigint").alias("page_id"), pages[url_column].alias("url"),
                        F.coalesce(pages[payload_column].cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    full = (rows.where(F.octet_length("payload") >= least_bytes)
            .groupBy("digest").agg(F.max("page_id").alias("stored")))
    same = F.coalesce(F.col("page_id") == F.col("stored"), F.lit(False))
    marked = rows.join(full, "digest", "left").select(
        "page_id", "url", "payload", F.when(~same, F.col("stored")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*row, date) for batch in batches
                   for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        first = next(records, None)
        if first is not None:
            path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            size = write_file(path, _chain(first, records))
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [size]})

    spark = pages.sparkSession
    files = marked.mapInArrow(write, "path string, length bigint").collect()  # one row per file
    return spark.createDataFrame(files, "path string, length bigint")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


class _Window:
    """A file's bytes from some offset on, read as far as needed; ``at`` is the
    place of the next byte in ``data``."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.before, self.data, self.at = file, start, b"", 0
        file.seek(start)

    @property
    def offset(self) -> int:
        return self.before + self.at

    def more(self) -> bool:
        """Read on, letting go of what lies before the next byte."""
        new = self.file.read(READ_BYTES)
        self.before, self.data, self.at = self.offset, self.data[self.at:] + new, 0
        return bool(new)


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The gzip member at the window's next byte and its length, or None if
    there is no sound member with a WARC record."""
    packed, size, out, checked = zlib.decompressobj(wbits=31), 0, [], False
    try:
        while not packed.eof:
            part = window.data[window.at + size:window.at + size + INFLATE_BYTES]
            if not part:
                if not window.more():
                    return None
                continue
            out.append(packed.decompress(part))
            size += len(part)
            if not checked and sum(map(len, out)) >= 7:
                checked = True
                if not b"".join(out).startswith(b"WARC/1."):
                    return None
    except zlib.error:
        return None
    return (b"".join(out), size - len(packed.unused_data)) if checked else None


def records_in(path: str, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that start at bytes ``start`` to ``end``."""
    store, inner = resolve(path)
    with store.open_input_file(inner) as file:
        window = _Window(file, start)
        while window.offset < end:
            found = window.data.find(GZIP_MAGIC, window.at)
            if found < 0:
                window.at = max(window.at, len(window.data) - 2)  # the magic number may lie across two reads
                if not window.more():
                    return
                continue
            window.at = found
            if window.offset >= end:
                return
            member = _member(window)
            window.at += member[1] if member else 1
            if member:
                yield member[0]


def _parse(record: bytes) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in re.findall(r"^([^:\r\n]+): *([^\r\n]*)", head.decode("utf-8", "replace"), re.M)}
    body = body[:int(fields.get("content-length", 0))]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = {k: re.search(r"<urn:page:(\d+|-\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to")}
    page_id, refers_to = (int(m[1]) if m else None for m in number.values())
    kind = fields.get("warc-type")
    if kind == "revisit":
        length = re.search(rb"(?i)content-length: *(\d+)", http)
        size, digest, payload = int(length[1]) if length else None, fields.get("warc-payload-digest", ""), None
    else:
        size, digest = len(payload), payload_digest(payload)
    return page_id, fields.get("warc-target-uri"), kind, refers_to, digest.removeprefix("sha1:"), size, payload


def read_warc(files: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``files`` (path, length). A revisit has no
    payload; its size and digest are those of the page it repeats."""
    names = [part.split()[0] for part in RECORD_DDL.split(", ")]
    kinds = dict(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())))
    if not with_payload:
        names.remove("payload")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in held], kinds[n]) for i, n in enumerate(names)})

        for part in batches:
            for path, start, end in zip(*(c.to_pylist() for c in part.columns)):
                for record in records_in(path, start, end):
                    row = _parse(record)
                    held.append(row if with_payload else row[:-1])
                    size += 200 + (len(record) if with_payload else 0)
                    if size > BATCH_BYTES:
                        yield batch()
                        held, size = [], 0
        if held:
            yield batch()

    last = F.greatest(F.col("length") - 1, F.lit(0))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(split_bytes))).alias("start"))
    ranges = ranges.select("path", "start", (F.col("start") + split_bytes).alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        read, ", ".join(part for part in RECORD_DDL.split(", ") if part.split()[0] in names))


def round_trip(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Write all pages as archives and read every record's description back."""
    return read_warc(write_warc(pages, root), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

"""WARC archives of web pages: written by tasks, read back in byte ranges.

Every record is a gzip member of its own. A reading task gets a range of bytes, looks for the gzip magic,
accepts a candidate only if it unpacks to a WARC header, and owns the records that start in its range,
also when they end in the next. Pages with the payload of another page become revisit records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import few, salted_lookup, stored
from tessera.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK = 1 << 20


def _record(page_id: int | None, url: str | None, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One gzip member holding the WARC record of a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    content = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub('[^!-~]+', '%20', url or '') or f'urn:page:{name}'}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        f"Content-Length: {len(content)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + _END + content + _END) + packer.flush()


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """``(page_id, url, payload, refers_to)``: the page whose equal payload stands for this one, or null."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least, F.sha2("payload", 256)))
    groups = rows.where("digest is not null").groupBy("digest").agg(
        F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = stored(groups, "warc-copies")
    # Few groups are sent to the pages, so that the pages themselves need not move.
    found = (rows.join(F.broadcast(groups), "digest", "left") if few(groups)
             else salted_lookup(rows, groups, ["digest"], F.col("page_id")))
    return found.select(
        "page_id", "url", "payload", F.when(F.col("last_id") != F.col("page_id"), F.col("last_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages (page_id, url, html)``; returns ``(path, length)`` of the archives.

    ``folder`` lies on storage shared by all executors and defaults to a new one of this run. Of equal
    payloads of at least ``revisit_bytes``, the page with the largest id is stored in full. A null page is
    an empty one. Only files of completed tasks are listed; one left by a lost executor is never read.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(root)
                path = f"pages-{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{root}/{path}", compression=None, buffer_size=_BLOCK)
            for page_id, url, payload, refers_to in zip(*(batch.column(k) for k in range(4))):
                out.write(_record(page_id.as_py(), url.as_py(), refers_to.as_py(), payload.as_py(), date))
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{path}"], "length": [length]})

    return stored(_revisits(pages, revisit_bytes).mapInArrow(write, "path string, length bigint"), "warc-files")


class _Source:
    """Reads parts of a file through one block held in memory."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        self.start, self.block, self.last = 0, b"", False

    def read(self, offset: int, size: int) -> bytes:
        at = offset - self.start
        if at < 0 or at + size > len(self.block) and not self.last:
            size_read = max(size, _BLOCK)
            self.start, self.block, at = offset, self.file.read_at(size_read, offset), 0
            self.last = len(self.block) < size_read
        return self.block[at:at + size]


def _unpack(source: _Source, offset: int, most: int | None = None) -> tuple[bytes, int] | None:
    """Content of the gzip member at ``offset`` and where it ends; at most ``most`` bytes; None if it is not whole."""
    unpacker, parts, size = zlib.decompressobj(31), [], 4096
    while not unpacker.eof:
        block = source.read(offset, size)
        if not block:
            return None
        try:
            parts.append(unpacker.decompress(block, most or 0))
        except zlib.error:
            return None
        if most:
            break
        offset += len(block) - len(unpacker.unused_data)
        size = min(size * 2, _BLOCK)
    return b"".join(parts), offset


def _next_record(source: _Source, offset: int, end: int) -> int | None:
    """Where the first record at or after ``offset`` starts, if before ``end``."""
    size = 64
    while offset < end:
        window = source.read(offset, min(size, end - offset + len(MAGIC) - 1))
        if len(window) < len(MAGIC):
            return None
        size = min(size * 4, _BLOCK)
        at = window.find(MAGIC)
        if at < 0:
            offset += max(len(window) - len(MAGIC) + 1, 1)
            continue
        offset += at
        if offset < end and (_unpack(source, offset, 5) or (b"",))[0] == b"WARC/":
            return offset
        offset += 1
    return None


def records(path: str, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records of ``path`` that start in the byte range from ``start`` up to ``end``."""
    source = _Source(path)
    at = _next_record(source, start, end)
    while at is not None:
        found = _unpack(source, at)
        if found:
            yield found[0]
        at = _next_record(source, found[1] if found else at + 1, end)


def _parsed(record: bytes) -> tuple:
    head, _, content = record.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = content[:int(fields["Content-Length"])].partition(_END)
    page, refers_to = (re.search(r"urn:page:(-?\d+)", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        payload = None
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return page and int(page[1]), fields["WARC-Target-URI"], size, digest, kind, refers_to and int(refers_to[1]), payload


def read_archives(files: DataFrame, range_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives ``(path, length)``, read in ranges of ``range_bytes``.

    Returns ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)``. A revisit has
    the size and digest of the full payload but no payload of its own. Records cut off at the end of a
    damaged archive are skipped.
    """
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][:6 + with_payload]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(columns, types)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for record in records(part["path"], part["start"], part["start"] + range_bytes):
                    rows.append(_parsed(record)[:len(columns)])
                    held += len(record) if with_payload else 256
                    if held >= 4 * _BLOCK:
                        yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema)

    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    names = {"int64": "bigint", "string": "string", "binary": "binary"}
    return spread.mapInArrow(read, ", ".join(f"{f.name} {names[str(f.type)]}" for f in schema))

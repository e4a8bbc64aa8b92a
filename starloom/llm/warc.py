"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own; repeated payloads
become revisit records. The index sorts captures by reversed-host URL key into
compressed blocks, kept in index files, and a sparse directory holds each block's
first key. A lookup searches the directory, then the block, and then reads only
the record's byte range from its archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_CAPTURES = 3_000  # captures in a compressed index block, at least
DIRECTORY_BLOCKS = 100_000  # blocks in the directory, at most: blocks grow with the archive
KEY_CHARACTERS = 200  # of a key kept in the directory
RESPONSE, REVISIT = "response", "revisit"
RETURNED_BYTES = 8 << 20  # payloads held by a reading task before it passes them on

_CAPTURES = "key string, page_id long, archive string, at long, size long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed (``com,example)/path?query``), so a site's pages sort together.

    Scheme, port, a leading ``www.`` and letter case are dropped. NULL and texts that
    are no URL keep their own text behind ``-``.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        host = ""
    if not host:
        return f"-{url or ''}".lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return (",".join(reversed(re.sub(r"^www\d*\.", "", host).split("."))) + ")" + path).lower()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 written: datetime | None = None) -> bytes:
    """One gzip member with the WARC record of a page: an HTTP response, or for a revisit the headers only."""
    header = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": json.dumps(url)[1:-1] if url else "",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    if refers_to is not None:
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        header["X-Refers-To-Page"] = refers_to
        block = b""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in header.items()), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; a response must match its digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == RESPONSE and headers["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
        raise ValueError(f"the record of page {headers['X-Page-ID']} does not match its digest")
    return headers, payload


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else re.sub("^(file:)?/+", "file:///", path))


def write_archives(pages: DataFrame, root: str) -> DataFrame:
    """Write every page's record below ``root``; returns the stored captures.

    Of pages with equal payloads the one with the smallest ``page_id`` is the
    response and the others revisit it. NULL html is an empty payload. Each task
    writes archives under names of their own, and only those of finished tasks are
    listed in the captures, so retries leave no duplicates.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    payload = F.sha2("html", 256)
    first = pages.groupBy(payload.alias("payload")).agg(F.min("page_id").alias("first"))
    marked = pages.withColumn("payload", payload).join(first, "payload").select(
        "page_id", "url", "html", F.expr("nullif(first, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, at, out = f"{root}/archives/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                if out is None and batch.num_rows:
                    system, path = _file_system(archive)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)
                rows = []
                for page in batch.to_pylist():
                    record = write_record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"])
                    out.write(record)
                    rows.append((url_key(page["url"]), page["page_id"], archive, at, len(record)))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [[]] * 5,
                                                 names=["key", "page_id", "archive", "at", "size"])
        finally:
            if out is not None:
                out.close()

    marked.mapInArrow(write, _CAPTURES).write.parquet(f"{root}/captures")
    return pages.sparkSession.read.schema(_CAPTURES).parquet(f"{root}/captures")


def _order(key: str | None, page_id: int | None) -> tuple[bytes, bool, int]:
    """Index order, the same as Spark's: by the key's bytes, then the page, NULL first."""
    return (key or "").encode(), page_id is not None, page_id or 0


def write_index(captures: DataFrame, root: str, block_captures: int = BLOCK_CAPTURES) -> None:
    """Sort captures into compressed blocks below ``root`` and write the sparse directory."""
    block = max(block_captures, -(-captures.count() // DIRECTORY_BLOCKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at, out, held = f"{root}/index/{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def flush() -> pa.RecordBatch:
            nonlocal at, out, held
            if out is None:
                system, path = _file_system(name)
                system.create_dir(path.rpartition("/")[0])
                out = system.open_output_stream(path, compression=None)
            data = zlib.compress("\n".join(map(json.dumps, held)).encode())
            out.write(data)
            row = {"key": held[0][0], "page_id": held[0][1], "file": name, "at": at, "size": len(data)}
            at, held = at + len(data), []
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("at", pa.int64()),
                ("size", pa.int64())]))

        try:
            for batch in batches:
                for capture in zip(*(column.to_pylist() for column in batch.columns)):
                    held.append(capture)
                    if len(held) == block:
                        yield flush()
            if held:
                yield flush()
        finally:
            if out is not None:
                out.close()

    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(pack, "key string, page_id long, file string, at long, size long").write.parquet(f"{root}/directory"))


class CaptureIndex:
    """Looks captures up: directory in memory, one index block at a time, ranges of archives."""

    def __init__(self, directory: list[tuple]):
        self.blocks = sorted(directory, key=lambda row: _order(row[0], row[1]))
        self.first = [_order(key, page) for key, page, *_ in self.blocks]
        self._block, self._captures, self._keys = -1, [], []

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "CaptureIndex":
        """The directory has at most ``DIRECTORY_BLOCKS`` rows and one for each writing task."""
        return cls([tuple(row) for row in spark.read.parquet(f"{root}/directory").collect()])

    def find(self, key: str, page_id: int | None) -> tuple | None:
        """(archive, offset, size) of a page's capture, or None."""
        wanted = _order(key, page_id)
        at = bisect_right(self.first, wanted) - 1
        if at < 0:
            return None
        if at != self._block:
            _, _, name, start, size = self.blocks[at]
            system, path = _file_system(name)
            with system.open_input_file(path) as file:
                data = zlib.decompress(file.read_at(size, start)).decode()
            self._block, self._captures = at, [json.loads(line) for line in data.split("\n")]
            self._keys = [_order(c[0], c[1]) for c in self._captures]
        place = bisect_right(self._keys, wanted) - 1
        return tuple(self._captures[place][2:]) if place >= 0 and self._keys[place] == wanted else None


def look_up(requests: DataFrame, root: str) -> DataFrame:
    """Captures of the requested pages (``url``, ``page_id``), read from the archives.

    Returns ``page_id``, ``url_key``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (empty for a revisit), one row for
    each request found. Requests are sorted as the index is, so a task reads each of
    its blocks once; their ranges are then read in archive order.
    """
    spark = requests.sparkSession
    shared = spark.sparkContext.broadcast(CaptureIndex.open(spark, root))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch["url"].to_pylist()), pa.string()),
                                              batch["page_id"]], names=["key", "page_id"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, page, *place) for key, page in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist())
                    if (place := shared.value.find(key, page))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["key", "page_id", "archive", "at", "size"])

    def packed(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("page_id", pa.int64()), ("url_key", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload", pa.binary())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for capture in batch.to_pylist():
                if capture["archive"] != name:
                    if file:
                        file.close()
                    name = capture["archive"]
                    system, path = _file_system(name)
                    file = system.open_input_file(path)
                headers, payload = read_record(file.read_at(capture["size"], capture["at"]))
                refers_to = headers.get("X-Refers-To-Page")
                rows.append({"page_id": int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None,
                             "url_key": capture["key"], "payload_bytes": int(headers["X-Payload-Length"]),
                             "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                             "record_type": headers["WARC-Type"], "refers_to": int(refers_to) if refers_to else None,
                             "payload": payload})
                held += len(payload)
                if held > RETURNED_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
            yield packed(rows)
        if file:
            file.close()

    wanted = requests.select(F.col("url").cast("string").alias("url"), F.col("page_id").cast("long").alias("page_id"))
    places = (wanted.mapInArrow(keyed, "key string, page_id long").repartitionByRange("key", "page_id")
              .sortWithinPartitions("key", "page_id").mapInArrow(found, _CAPTURES))
    return places.repartitionByRange("archive", "at").sortWithinPartitions("archive", "at").mapInArrow(
        read, "page_id long, url_key string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")

"""Web archives packaged as ZIP files.

A package holds the stored members ``archive/data.warc.gz``, one gzip member per
WARC record, and ``indexes/index.jsonl``, a line with place and length of each
record.  The reader never extracts: it finds the central directory from the
file's end, ZIP64 records included, reads the index, and then fetches single
records by their byte range, spread over all tasks.

Paths may be in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.tables import full_text, saved

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Equal payloads of at least this many bytes are archived once.
LEAST_REVISIT = 1000
_PAGE = "urn:page:"


@dataclass(frozen=True)
class Member:
    name: str
    start: int
    size: int
    stored: bool


def _tail(file: pa.NativeFile) -> tuple[int, int]:
    """Place and size of the central directory."""
    size = file.size()
    at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - at, at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = at + end - 20
    if locator >= 0 and (found := file.read_at(20, locator))[:4] == b"PK\6\7":
        record = file.read_at(56, struct.unpack_from("<Q", found, 8)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    return start, length


def members(file: pa.NativeFile) -> list[Member]:
    """The members of an open ZIP file, from its central directory."""
    start, length = _tail(file)
    directory, at, found = file.read_at(length, start), 0, []
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, only the fields that are full above
                values = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                size, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (size, packed, header))
            extra = extra[4 + width:]
        local = struct.unpack_from("<HH", file.read_at(30, header), 26)
        found.append(Member(name, header + 30 + sum(local), packed, method == 0))
        at += 46 + name_length + extra_length + comment_length
    return found


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one package per partition into ``folder`` and return their ``path``.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the page with the largest
    id is a response; the others are revisits that refer to it.  Rows that share
    that id are all responses.  Null pages have an empty payload.  The name of a
    package holds the task attempt; only packages of finished tasks are returned."""
    body = full_text(F.col(html))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("html"), F.sha1(body).alias("digest"))
    kept = rows.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1")
    rows = rows.join(kept.select("digest", "response"), "digest", "left")
    refers = F.when(F.col("page_id") != F.col("response"), F.col("response"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.wacz"
        index, at = [], 0
        with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for page, address, text, digest, other in zip(*batch.columns):
                        payload, other = text.as_py().encode(), other.as_py()
                        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                        headers = {
                            "WARC-Type": "response" if other is None else "revisit",
                            "WARC-Record-ID": f"<{_PAGE}{'' if page.as_py() is None else page}>",
                            "WARC-Target-URI": None if address.as_py() is None else " ".join(address.as_py().split()),
                            "WARC-Payload-Digest": f"sha1:{digest}",
                            "WARC-Refers-To": None if other is None else f"<{_PAGE}{other}>",
                            "Content-Type": "application/http; msgtype=response",
                        }
                        record = gzip.compress(_record(headers, head + payload if other is None else head), 1, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return saved(rows.select("page_id", "url", "html", "digest", refers.alias("refers")).mapInArrow(write, "path string"), "packages")


def _parse(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (headers.get(k, "").removeprefix(f"<{_PAGE}").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if headers["WARC-Type"] == "revisit":  # the payload is elsewhere; the headers describe it
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return int(page) if page else None, size, digest, headers["WARC-Type"], int(refers) if refers else None


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages at ``path``: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.

    Members that are compressed once more by the ZIP file are refused, as their
    records cannot be read by range."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                found = {m.name: m for m in members(file)}
                data, index = found[DATA], found[INDEX]
                if not (data.stored and index.stored):
                    raise ValueError(f"{path}: members are not stored")
                entries = [json.loads(x) for x in file.read_at(index.size, index.start).splitlines()]
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path] * len(entries), pa.string()),
                "start": pa.array([data.start + e["offset"] for e in entries], pa.int64()),
                "length": pa.array([e["length"] for e in entries], pa.int64())})

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        path, file = None, None
        for batch in batches:
            rows = []
            for here, start, length in zip(*[c.to_pylist() for c in batch.columns]):
                if here != path:
                    store, name = fs.FileSystem.from_uri(here)
                    path, file = here, store.open_input_file(name)
                rows.append(_parse(file.read_at(length, start)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = packages.select("path").mapInArrow(locate, "path string, start long, length long")
    places = saved(places, "record-places").repartitionByRange(parts, "path", "start").sortWithinPartitions("path", "start")
    return places.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

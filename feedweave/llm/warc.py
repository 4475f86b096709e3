"""Web archives: WARC records in ZIP packages, read by range.

A package is a ZIP file whose members are stored without compression:
``archive/data.warc.gz``, where each record is a gzip member of its own, and
``indexes/index.cdxj`` with a line for each record that gives its place.  The
reader finds the members through the central directory, also that of a ZIP64
file, lists the places in the indexes, deals them over all tasks and reads each
record by its own range.  Nothing is extracted and no archive is read whole, so
archives may have any size.

Pages with the same payload are stored once; the others are revisit records
that refer to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.binary_files import write_files
from feedweave.session import new_run_dir
from feedweave.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 16 << 20
#: Bytes of an index that are read at a time.
INDEX_BYTES = 4 << 20
#: Neighbouring records of so many bytes are read by one task, one after another.
RUN_BYTES = 8 << 20
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)")
#: Payloads under so many bytes are always stored.
LEAST_SHARED = 100
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the payload's
    length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP package of compressed records with their index keys.  Its comment
    is one newline, which is left to the writer of the file."""
    lines, offset = [], 0
    for key, data in records:
        lines.append(f"{key} {json.dumps({'offset': offset, 'length': len(data), 'filename': DATA})}\n")
        offset += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(DATA, b"".join(data for _, data in records))
        z.writestr(INDEX, "".join(lines))
        z.comment = b"\n"
    return out.getvalue()[:-1]


class Package:
    """Reads a ZIP package through ``read(offset, length)``."""

    def __init__(self, read: Callable[[int, int], bytes], size: int) -> None:
        self.read = read
        tail_at = max(0, size - 65557)
        tail = bytes(read(tail_at, size - tail_at))
        end = tail.rfind(b"PK\x05\x06")
        while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
            end = tail.rfind(b"PK\x05\x06", 0, end)
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
            locator = bytes(read(tail_at + end - 20, 20))
            if locator[:4] == b"PK\x06\x07":
                end64 = bytes(read(struct.unpack_from("<Q", locator, 8)[0], 56))
                count, length, start = struct.unpack_from("<QQQ", end64, 32)
        self.members = dict(self._directory(bytes(read(start, length)), count))

    @staticmethod
    def _directory(data: bytes, count: int) -> Iterator[tuple[str, tuple[int, int, int]]]:
        """Name, method, size and local header's place of each member."""
        at = 0
        for _ in range(count):
            method, = struct.unpack_from("<H", data, at + 10)
            packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", data, at + 20)
            header, = struct.unpack_from("<I", data, at + 42)
            name = data[at + 46:at + 46 + n_name].decode()
            extra, here = data[at + 46 + n_name:at + 46 + n_name + n_extra], 0
            while here + 4 <= len(extra):
                kind, length = struct.unpack_from("<HH", extra, here)
                if kind == 1:  # the 64-bit values of those fields that are full
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, here + 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                here += 4 + length
            yield name, (method, packed, header)
            at += 46 + n_name + n_extra + n_comment

    def member(self, name: str) -> tuple[int, int]:
        """Place and length of a stored member's data."""
        method, size, header = self.members[name]
        if method != 0:
            raise ValueError(f"{name} is compressed, so it cannot be read by range")
        n_name, n_extra = struct.unpack("<HH", bytes(self.read(header + 26, 4)))
        return header + 30 + n_name + n_extra, size

    def places(self) -> Iterator[tuple[int, int]]:
        """Place and length of every record that the indexes list."""
        starts: dict[str, int] = {}
        for index in self.members:
            if index.startswith("indexes/") and index.endswith((".cdxj", ".cdx")):
                for line in self._lines(*self.member(index)):
                    if "{" in line:
                        entry = json.loads(line[line.index("{"):])
                        file = entry["filename"]
                        if file not in starts:  # some writers leave the folder out
                            starts[file] = self.member(file if file in self.members else f"archive/{file}")[0]
                        yield starts[file] + int(entry["offset"]), int(entry["length"])

    def _lines(self, start: int, size: int) -> Iterator[str]:
        rest = b""
        for at in range(start, start + size, INDEX_BYTES):
            *lines, rest = (rest + bytes(self.read(at, min(INDEX_BYTES, start + size - at)))).split(b"\n")
            yield from (line.decode() for line in lines)
        yield rest.decode()


def by_range(path: str) -> Callable[[int, int], bytes]:
    """``read(offset, length)`` of a file on any file system that Arrow knows,
    such as a shared folder, HDFS or an object store."""
    system, name = FileSystem.from_uri(quote(path, safe=":/@"))
    file = system.open_input_file(name)
    return lambda offset, length: file.read_at(length, offset)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def describe(data: bytes) -> dict:
    """The row of ``SCHEMA`` for a compressed record."""
    fields, block = parse_record(data)
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = CONTENT_LENGTH.search(http) if revisit else None
    return {
        "page_id": page_number(fields["WARC-Record-ID"]),
        "payload_bytes": (int(size[1]) if size else None) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page_number(fields.get("WARC-Refers-To", "")),
        "url": fields.get("WARC-Target-URI")}


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with their payload's digest and, where a page with a smaller id
    has the same payload of ``LEAST_SHARED`` bytes or more, the smallest such
    id as ``refers_to``.  A null payload is an empty one."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    later = shared.distinct().join(first.where("last > refers_to").drop("last"), "digest").where("page_id > refers_to")
    return pages.join(later, ["page_id", "digest"], "left")


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page into packages of a bounded size."""
    def packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page_id, digest, url, html, refers_to in zip(*(
                    batch.column(c) for c in ("page_id", "digest", "url", "html", "refers_to")), strict=True):
                page = page_id.as_py()
                payload = html.as_buffer().to_pybytes()
                data = gzip.compress(record(page, url.as_py(), payload, digest.as_py(), refers_to.as_py(), date), 6, mtime=0)
                held.append((f"page:{page}", data))
                size += len(data)
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"package": pa.array([package(held)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"package": pa.array([package(held)], pa.binary())})

    write_files(with_revisits(pages).mapInArrow(packages, "package binary"), folder)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record: size and digest of its full payload, its type,
    and for a revisit the page that holds the payload.

    The folder may hold packages of other writers too; ``page_id`` is null for
    records that are not named by a page.  Repeated pages give repeated rows,
    and the package of an empty table gives none.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for some in batched(Package(by_range(path), size).places(), 10_000):
                    at, length = zip(*some, strict=True)
                    yield pa.RecordBatch.from_pydict({
                        "path": [path] * len(some), "at": pa.array(at, pa.int64()), "length": pa.array(length, pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, read = None, None
        for batch in batches:
            found = []
            for path, at, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    opened, read = path, by_range(path)
                found.append(describe(read(at, length)))
            yield pa.RecordBatch.from_pylist(found, schema=target)

    target = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 1")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // (4 * RUN_BYTES)
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    listed = files.mapInArrow(places, "path string, at long, length long")
    runs = listed.repartition(tasks, "path", F.floor(F.col("at") / RUN_BYTES)).sortWithinPartitions("path", "at")
    return runs.mapInArrow(records, SCHEMA)


def page_number(name: str) -> int | None:
    """The page that a record's name stands for, or None."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    folder = new_run_dir(spark, "web_archives")
    write_packages(read_table(spark, tables_dir, "pages"), folder)
    return read_packages(spark, folder)

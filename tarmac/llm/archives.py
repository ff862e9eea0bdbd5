"""Write web pages as WARC records in ZIP packages, and read records back by range.

A package is a ZIP archive with two stored (uncompressed) members: the WARC data,
whose records are separate gzip members, and an index of record offsets. The reader
finds the central directory from the end of the package, ZIP64 included, locates the
members and cuts single records out by offset; nothing is extracted.

Spark writes and reads the packages, so they can live in any store it supports. Its
text writer ends a file with a line feed; the package declares that byte as its ZIP comment.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import scratch_table
from tarmac.session import new_run_dir, read_table, spread

DATA, INDEX = "archive/data.warc.gz", "indexes/index.json"
#: Payload bytes after which a package is closed. A task holds one package in memory.
PACKAGE_BYTES = 16 << 20
NO_SIZE, NO_COUNT = 0xFFFFFFFF, 0xFFFF
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


# --- ZIP packages ---------------------------------------------------------------------------------

def pack(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    """A ZIP archive of stored members (less than 4 GB in all)."""
    body, directory = bytearray(), bytearray()
    for name, data in members.items():
        common = struct.pack("<HHHHHIIIHH", 20, 0x800, 0, 0, 0x21, zlib.crc32(data), len(data), len(data), len(name), 0)
        directory += b"PK\1\2" + struct.pack("<H", 20) + common + struct.pack("<HHHII", 0, 0, 0, 0, len(body)) + name.encode()
        body += b"PK\3\4" + common + name.encode() + data
    end = struct.pack("<HHHHIIH", 0, 0, len(members), len(members), len(directory), len(body), len(comment))
    return bytes(body + directory) + b"PK\5\6" + end + comment


def stored_members(package: memoryview) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member, from the central directory (32- or 64-bit)."""
    tail = bytes(package[-(22 + NO_COUNT):])
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    at += len(package) - len(tail)
    count, _, start = struct.unpack_from("<HII", package, at + 10)
    if NO_COUNT == count or NO_SIZE in struct.unpack_from("<II", package, at + 12):
        if at < 20 or package[at - 20:at - 16] != b"PK\6\7":
            raise ValueError("ZIP64 locator missing")
        count, _, start = struct.unpack_from("<QQQ", package, struct.unpack_from("<Q", package, at - 12)[0] + 32)
    found = {}
    for _ in range(count):
        if package[start:start + 4] != b"PK\1\2":
            raise ValueError("broken central directory")
        method, = struct.unpack_from("<H", package, start + 10)
        packed, size, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", package, start + 20)
        header, = struct.unpack_from("<I", package, start + 42)
        name = bytes(package[start + 46:start + 46 + name_size]).decode()
        extra, start = bytes(package[start + 46 + name_size:start + 46 + name_size + extra_size]), start + 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, present only for fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                size, packed, header = (next(wide) if x == NO_SIZE else x for x in (size, packed, header))
            extra = extra[4 + length:]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", package, header + 26)
            found[name] = header + 30 + own_name + own_extra, size
    return found


# --- WARC records -----------------------------------------------------------------------------------

def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC 1.1 response, or a revisit that keeps the HTTP headers and names the response it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = record.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


# --- Spark jobs -------------------------------------------------------------------------------------

def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    data, index, size = [], [], 0

    def close() -> pa.RecordBatch:
        members = {DATA: b"".join(data), INDEX: json.dumps(index).encode()}
        return pa.RecordBatch.from_pydict({"package": pa.array([pack(members, b"\n")[:-1]], pa.binary())})

    at = 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
            payload = (html.as_py() or "").encode()
            record = gzip.compress(make_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py()), 6, mtime=0)
            data.append(record)
            index.append([page_id.as_py(), at, len(record)])
            at, size = at + len(record), size + len(payload)
            if size >= PACKAGE_BYTES:
                yield close()
                data, index, size, at = [], [], 0, 0
    if data:
        yield close()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as WARC packages under `path`, which must not exist.

    Of pages with equal payloads of at least `min_revisit_bytes`, the largest page_id is the response
    and the others revisit it. A NULL html is an empty payload. Rows without a page_id are refused; a page
    given twice with the same html is written twice.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html.cast("binary"), 256)
    digests = scratch_table(pages.select("page_id", digest.alias("digest"), F.octet_length(html).alias("size")), "warc-digests")
    latest = digests.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    revisits = digests.join(latest.filter("n > 1"), "digest").filter("page_id < latest").select("page_id", "latest")
    revisits = scratch_table(revisits.distinct(), "warc-revisits")
    rows = pages.select(F.when(F.col("page_id").isNull(), F.raise_error(F.lit("a page needs a page_id"))).otherwise(F.col("page_id")).alias("page_id"), "url", "html")
    rows = spread(rows).join(revisits, "page_id", "left").withColumnRenamed("latest", "refers_to")
    packages = rows.mapInArrow(_packages, "package binary")
    packages.select(F.col("package").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            package = memoryview(content.as_buffer())
            members = stored_members(package)
            (start, _), (index_at, index_size) = members[DATA], members[INDEX]
            rows = []
            for page_id, offset, size in json.loads(bytes(package[index_at:index_at + index_size])):
                warc, http, payload = parse_record(gzip.decompress(package[start + offset:start + offset + size]))
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"record of page {page_id} does not match its digest")
                refers_to = warc.get("WARC-Refers-To")
                rows.append((page_id, warc.get("WARC-Target-URI"), int(http["Content-Length"]), digest, warc["WARC-Type"],
                             int(refers_to.rpartition(":")[2][:-1]) if refers_to else None))
            yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.string() if n in ("url", "payload_digest", "record_type") else pa.int64())
                                              for n, c in zip(names, zip(*rows))})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all packages under `path`: RECORD, one row each; no packages give no rows."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

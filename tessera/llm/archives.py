"""Web archives (WARC) and a two-level index of their captures."""

from __future__ import annotations

import hashlib
import time
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Payloads under this size are always stored in full.
LEAST_SHARED = 100
#: Captures per compressed index block.
BLOCK_LINES = 500

_CAPTURE = "key string, file string, offset bigint, length bigint"
_BLOCK = "first_key string, last_key string, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's captures sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return f"){url}"
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(row: dict, refers_to: int | None, date: str) -> bytes:
    """One capture as a gzip member: WARC headers, HTTP headers and, unless it was seen before, the payload."""
    payload = b"" if refers_to is not None else (row["html"] or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode() + payload
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http;msgtype=response",
               f"Content-Length: {len(block)}"]
    if row["page_id"] is not None:
        headers.append(f"X-Page-ID: {row['page_id']}")
    if refers_to is not None:
        headers += [f"X-Refers-To-Page-ID: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a capture per row of ``pages`` (page_id, url, html) to WARC files; returns the index's block directory.

    Of captures with equal payloads of at least LEAST_SHARED bytes, the one with the
    smallest page_id holds the payload and the others refer to it; without ids, each holds
    its own. A null payload is empty. Every row gets a record, repeated rows too.

    Tasks write files under names of their own and report where each record stands. Files
    that a lost or repeated task leaves behind are in no index and do no harm.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                         F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = (pages.where((F.col("bytes") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("owner"), F.count("*").alias("captures")).where("captures > 1").drop("captures"))
    pages = pages.join(stored(shared, "shared-payloads"), "digest", "left")

    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                owner = row["owner"]
                # The owner's own row holds the payload; were it there twice, both would.
                record = _record(row, None if owner is None or owner == row["page_id"] else owner, date)
                out.write(record)
                rows.append((url_key(row["url"]), name, at, len(record)))
                at += len(record)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(("key", "file", "offset", "length"), row)) for row in rows])
        if out:
            out.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        name, at, out, lines = f"{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def block() -> pa.RecordBatch:
            nonlocal at, out, lines
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            packed = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
            out.write(packed)
            entry = {"first_key": lines[0][0], "last_key": lines[-1][0], "file": name, "offset": at, "length": len(packed)}
            at, lines = at + len(packed), []
            return pa.RecordBatch.from_pylist([entry])
        for batch in batches:
            for row in batch.to_pylist():
                lines.append((row["key"].replace("\t", "%09").replace("\n", "%0A"), row["file"], row["offset"], row["length"]))
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if out:
            out.close()
    captures = stored(pages.mapInArrow(write, _CAPTURE), "captures")
    return stored(captures.orderBy("key", "file", "offset").mapInArrow(index, _BLOCK), "capture-blocks")


def _parsed(record: bytes) -> dict:
    """A capture's page id, URL, type, payload and what its headers say of the payload."""
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    revisit, page, refers = headers["WARC-Type"] == "revisit", headers.get("X-Page-ID"), headers.get("X-Refers-To-Page-ID")
    return {"page_id": page and int(page), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "payload_bytes": size if revisit else len(rest),
            "payload_digest": headers["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(rest).hexdigest(),
            "refers_to": refers and int(refers), "payload": None if revisit else rest}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(blocks: DataFrame, folder: str, key: str | None = None, payloads: bool = True) -> DataFrame:
    """Read captures back through the index: all of them, or those whose ``url_key`` is ``key``.

    The directory tells which compressed blocks to read, and their lines which byte
    ranges of the archives. A block is searched by halving, as its lines are sorted.
    """
    if key is not None:
        blocks = blocks.where((F.col("first_key") <= key) & (F.col("last_key") >= key))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with system.open_input_file(f"{root}/{entry['file']}") as file:
                    lines = zlib.decompress(file.read_at(entry["length"], entry["offset"])).decode().split("\n")
                if key is not None:
                    lines = lines[bisect_left(lines, key + "\t"): bisect_left(lines, key + "\n")]
                wanted: dict[str, list[tuple[int, int]]] = {}
                for line in lines:
                    _, name, offset, length = line.split("\t")
                    wanted.setdefault(name, []).append((int(offset), int(length)))
                for name, ranges in wanted.items():
                    with system.open_input_file(f"{root}/{name}") as file:
                        found = [_parsed(file.read_at(length, offset)) for offset, length in sorted(ranges)]
                    if not payloads:
                        found = [{**row, "payload": None} for row in found]
                    yield pa.RecordBatch.from_pylist(found, _RECORD)
    blocks = blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism)
    return blocks.mapInArrow(read, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
                                   "refers_to bigint, payload binary")

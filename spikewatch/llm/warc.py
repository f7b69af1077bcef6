"""Web archives with every payload stored once.

Small headers (page, address, payload digest and size) are shuffled by
digest to find the first page with each payload.  That page becomes a
``response`` record; every later one becomes a ``revisit`` record that
refers to it.  Tasks write gzip members, one for each record, to shared
storage under names of their own; only the archives listed in the manifest
that Spark commits belong to the result, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.common import open_store, shared_file_folder
from spikewatch.sources.store import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROWS = 2000


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For every page whose payload an earlier page has: ``page_id``, ``refers_to`` and ``refers_url``.

    The earlier page is the one with the smallest id.  Payloads below
    ``min_bytes`` are never referred to.
    """
    headers = pages.select("page_id", "url", F.unhex(F.sha1("payload")).alias("digest"), F.octet_length("payload").alias("size"))
    headers = headers.where(F.col("size") >= min_bytes)
    originals = headers.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.min_by("url", "page_id").alias("refers_url"), F.count("*").alias("pages")
    )
    return (
        headers.select("page_id", "digest")
        .join(originals.where("pages > 1"), "digest")
        .where("page_id > refers_to")
        .select("page_id", "refers_to", "refers_url")
    )


def _header_value(text: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, refers_url: str | None, date: str) -> bytes:
    """One record with fresh headers; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _header_value(url or f"urn:page:{page_id}"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        head |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to),
            "WARC-Refers-To-Target-URI": _header_value(refers_url or f"urn:page:{refers_to}"),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(file) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_warc(file) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of every record in an open, unpacked archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        head = _headers(file)
        length, start = int(head["content-length"]), file.tell()
        file.readline()
        http = _headers(file)
        yield head, http, file.read(length - (file.tell() - start))


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every page; returns the stored manifest, one ``path`` for each archive.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null html is an
    empty payload, a null url is replaced by a name made of the page id.
    Pages without an id can't be referred to or found again and are left
    out; a repeated page id is archived as often as it occurs.  Further
    columns are not read.  An empty table gives no archive.
    """
    spark = pages.sparkSession
    folder = shared_file_folder(spark, "archives")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    )
    revisits = resolve_revisits(pages, min_bytes).dropDuplicates(["page_id"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, n = None, "", 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    files, local = open_store(path)
                    out = files.open_output_stream(local, compression=None)
                out.write(gzip.compress(warc_record(*(c[at].as_py() for c in batch.columns), date), 6, mtime=0))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    joined = pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to", "refers_url")
    return stored(joined.mapInArrow(write, "path string, records long"), "archive-manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """What the archives say of every page.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload``, which is null for revisits, or for all
    records without ``payloads``; its digest is checked either way.
    """

    def rows(path: str) -> Iterator[tuple]:
        files, local = open_store(path)
        with files.open_input_stream(local, compression=None) as raw, gzip.open(raw) as file:
            for head, http, payload in read_warc(file):
                revisit = head["warc-type"] == "revisit"
                digest = head["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{path}: damaged payload of page {head['page-id']}")
                refers_to = int(head["refers-to-page-id"]) if revisit else None
                yield int(head["page-id"]), int(http["content-length"]), digest, head["warc-type"], refers_to, payload if payloads and not revisit else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

        def made(part: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                part: list[tuple] = []
                for row in rows(path):
                    part.append(row)
                    if len(part) == ROWS:
                        yield made(part)
                        part = []
                if part:
                    yield made(part)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    # A task for each archive; without the number Spark would put these few rows into one task.
    found = manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(read, schema)
    return found if payloads else found.drop("payload")

"""Write pages as WARC archives and read archives back, damaged ones included.

Archives are files of gzip members, one per record, as web crawlers write them. The
reader checks every record. Where a check fails it looks for the next gzip member or
version line that starts a valid record, goes on from there, and reports the bytes in
between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.session import scratch_dir

#: Payloads of at least this many bytes are stored once; later copies become revisit records.
MIN_REVISIT_BYTES = 1000
#: Records in an archive file. Reading holds one file's compressed bytes in memory.
RECORDS_PER_FILE = 20_000
_VERSION = b"WARC/1.1\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PADDING = re.compile(rb"[\x00\r\n]*")
_DATE = "2026-01-01T00:00:00Z"


class Record(NamedTuple):
    """A valid record (``headers`` set) or a gap of bytes that belong to none (``headers`` is None)."""

    offset: int
    length: int
    headers: dict[str, str] | None
    block: bytes


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(kind: str, name: str, url: str | None, payload: bytes, original: bytes | None, refers_to: str | None) -> bytes:
    """One uncompressed record. ``original`` is the payload that a revisit stands for."""
    full = payload if original is None else original
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(full)}\r\n\r\n".encode()
    block = http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: {_digest(full)}",
        f"WARC-Block-Digest: {_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return _VERSION + "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _plain_record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """End, headers and block of the record at ``at``, or None if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        return None
    headers = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        key, colon, value = line.partition(b":")
        if not colon:
            return None
        headers[key.decode("latin-1").strip().lower()] = value.decode(errors="replace").strip()
    size = headers.get("content-length", "")
    end = head + 4 + int(size) if size.isascii() and size.isdigit() else len(data) + 1
    if end > len(data) or data[end : end + 4] != b"\r\n\r\n" or not {"warc-type", "warc-record-id"} <= headers.keys():
        return None
    block = data[head + 4 : end]
    if headers.get("warc-block-digest", _digest(block)) != _digest(block):
        return None
    return end + 4, headers, block


def _member(data: bytes, at: int) -> tuple[int, bytes] | None:
    """End and content of the gzip member at ``at``, or None if it is cut off or its checksum fails."""
    reader, parts, view = zlib.decompressobj(31), [], memoryview(data)
    place = at
    try:
        while not reader.eof and place < len(data):
            parts.append(reader.decompress(view[place : place + 65_536]))
            place += 65_536
    except zlib.error:
        return None
    return (min(place, len(data)) - len(reader.unused_data), b"".join(parts)) if reader.eof else None


def salvage(data: bytes) -> Iterator[Record]:
    """Valid records and gaps of an archive, in order; offsets of records in a member are those of the member."""
    at, gap = 0, -1
    while at < len(data):
        padding = _PADDING.match(data, at).end() if gap < 0 else at
        if padding > at:
            at = padding
            continue
        found: list[Record] = []
        end = at
        if data.startswith(b"\x1f\x8b\x08", at):
            if member := _member(data, at):
                end = member[0]
                found = [r._replace(offset=at, length=end - at) for r in salvage(member[1]) if r.headers is not None]
        elif record := _plain_record(data, at):
            end = record[0]
            found = [Record(at, end - at, *record[1:])]
        if found:
            if gap >= 0:
                yield Record(gap, at - gap, None, b"")
                gap = -1
            yield from found
            at = end
        else:
            gap = at if gap < 0 else gap
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap >= 0:
        yield Record(gap, len(data) - gap, None, b"")


def _compressed(content: bytes) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to gzip archives in ``folder``.

    A null ``html`` is an empty payload; a null id is written as ``None``. Of rows with equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes the one with the largest id keeps it and the others refer
    to it. Spark's text writer stores the members, so files appear only once complete.
    It ends every row with a zero byte, which stands for the last byte of the member: the
    highest of its size, zero below 16 MiB. Larger records are followed by an empty member.
    """
    content = F.coalesce(F.col("html").cast("string"), F.lit(""))
    # Small pages have no copies to find; their own ids spread them over the join's tasks.
    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), content.alias("html")).withColumn(
        "digest",
        F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1("html")).otherwise(F.col("page_id").cast("string")),
    )
    owners = (
        known.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "owner")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for page, url, html, owner in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = html.encode()
                again = owner is not None and owner != page
                record = build_record(
                    "revisit" if again else "response",
                    str(page),
                    url,
                    b"" if again else payload,
                    payload if again else None,
                    str(owner) if again else None,
                )
                member = _compressed(record)
                members.append((member if not member[-1] else member + _compressed(b""))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    joined = known.join(owners, "digest", "left").select("page_id", "url", "html", "owner")
    (
        joined.mapInArrow(build, "member binary")
        .select(F.col("member").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record and every gap of the archive files in ``folder``.

    Columns: ``path, offset, length, valid, type, name, refers_to, url, payload_bytes,
    payload_digest`` (hexadecimal SHA-1) and ``payload``. Length and digest of a revisit
    are those of the full payload it stands for. Gaps have nulls after ``valid``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        schema = pa.schema(
            [
                ("path", pa.string()),
                ("offset", pa.int64()),
                ("length", pa.int64()),
                ("valid", pa.bool_()),
                ("type", pa.string()),
                ("name", pa.string()),
                ("refers_to", pa.string()),
                ("url", pa.string()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for k in range(batch.num_rows):
                path, rows, size = batch.column(0)[k].as_py(), [], 0
                for record in salvage(batch.column(1)[k].as_py()):
                    rows.append([path, record.offset, record.length, record.headers is not None, *_described(record)])
                    size += len(record.block)
                    if size > 8 << 20:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    return (
        spark.read.format("binaryFile")
        .load(folder)
        .where("length > 0")
        .select("path", "content")
        .mapInArrow(
            read,
            "path string, offset long, length long, valid boolean, type string, name string, refers_to string,"
            " url string, payload_bytes long, payload_digest string, payload binary",
        )
    )


def _described(record: Record) -> list:
    headers = record.headers
    if headers is None:
        return [None] * 7
    kind = headers.get("warc-type")
    http, blank, payload = record.block.partition(b"\r\n\r\n")
    if not blank or not http.startswith(b"HTTP/"):
        http, payload = b"", record.block
    if kind == "revisit":
        size = re.search(rb"(?i)content-length:\s*(\d+)", http)
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if re.fullmatch("[A-Z2-7]{32}", stated) else None
        length = int(size[1]) if size else None
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()

    def name(key: str) -> str | None:
        value = headers.get(key)
        return value and value.strip("<>").removeprefix("urn:page:")

    return [kind, name("warc-record-id"), name("warc-refers-to"), headers.get("warc-target-uri"), length, digest, payload]


def _page(column: str) -> Column:
    return F.col(column).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = scratch_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return (
        read_archives(spark, folder)
        .where("valid")
        .select(
            _page("name").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            F.col("type").alias("record_type"),
            _page("refers_to").alias("refers_to"),
        )
    )

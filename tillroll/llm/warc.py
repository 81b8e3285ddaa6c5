"""WARC archives: write pages as compressed records, and salvage records from damaged files.

Every record is a gzip member of its own.  Pages with equal payloads are stored once; the
others become revisit records, which keep the HTTP headers and refer to the stored one.

The reader checks each record (gzip checksum, version line, length, block digest).  After a
failed check it searches for the next valid member or version line, goes on from there and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace

VERSION = b"WARC/1.1"
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:tillroll:pages")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = """archive string, start long, end long, problem string, record_type string, record_id string,
    target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"""


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: object) -> str:
    return f"urn:uuid:{uuid.uuid5(_NAMESPACE, str(page))}"


def _header(value: object) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", str(value))


def build_record(page: object, url: str | None, payload: bytes, payload_digest: str, original: object, date: str) -> bytes:
    """One uncompressed record; a revisit of page ``original`` unless that is None."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if original is None else http
    lines = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<{record_id(page)}>"),
             ("WARC-Date", date), ("WARC-Target-URI", _header(url or "")), ("X-Page-ID", _header(page)),
             ("WARC-Payload-Digest", f"sha1:{payload_digest}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
             ("Content-Type", "application/http; msgtype=response")]
    if original is not None:
        lines += [("WARC-Refers-To", f"<{record_id(original)}>"), ("X-Refers-To-Page", _header(original)),
                  ("WARC-Profile", REVISIT_PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*lines, ("Content-Length", len(block))])
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + _END


def compress(record: bytes) -> bytes:
    """A gzip stream whose last byte is zero (an empty member follows a record over 16 MB)."""
    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()

    packed = member(record)
    return packed if packed[-1] == 0 else packed + member(b"")


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, per_archive: int = 2000, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to archives below ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the largest page id
    is stored and the others revisit it.  A null payload is empty; a null URL is written as
    an empty one.  Rows that repeat the stored page id are stored too.  An archive holds at
    most ``per_archive`` records.  Other columns are not read.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    large = rows.where(F.length("payload") >= least_bytes)
    stored = large.groupBy("sha1").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("held")).where("held > 1")
    joined = rows.join(bounded_broadcast(stored.select("sha1", "original")), "sha1", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sha1, number, link, body, original = (column[row].as_py() for column in batch.columns)
                if original == number or len(body) < least_bytes:
                    original = None
                named = base64.b32encode(bytes.fromhex(sha1)).decode()
                # The writer ends each row with the zero byte that is left out here.
                packed = compress(build_record(number, link, body, named, original, date))[:-1]
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["value"])

    records = joined.select("sha1", "page", "url", "payload", "original").mapInArrow(run, "value binary")
    (records.select(F.col("value").cast("string")).write.option("lineSep", "\u0000")
     .option("maxRecordsPerFile", per_archive).text(path))


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    """Read the record at ``at``; returns its end and fields, or raises ValueError."""
    line = _VERSION_LINE.match(data, at)
    split = data.find(b"\r\n\r\n", at) if line else -1
    if split < 0:
        raise ValueError("no version line" if not line else "headers without an end")
    fields = {}
    for header in data[line.end():split].split(b"\r\n"):
        name, _, value = header.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start = split + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != _END:
        raise ValueError("wrong content length")
    block = data[start:end]
    named = fields.get("warc-block-digest", "")
    if named.startswith("sha1:") and named[5:] != digest(block):
        raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return end + 4, {
        "record_type": fields.get("warc-type"), "record_id": fields.get("x-page-id") or fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("x-refers-to-page") or fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(length[1]) if revisit and length else len(payload), "payload": None if revisit else payload}


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``at``; returns its content and end, or raises ValueError."""
    unpacker, parts = zlib.decompressobj(31), []
    try:
        # In small steps, as the unpacker copies whatever follows the member.
        while at < len(data) and not unpacker.eof:
            parts.append(unpacker.decompress(data[at:at + (1 << 16)]))
            at += 1 << 16
    except zlib.error as error:
        raise ValueError(f"bad gzip member: {error}") from None
    if not unpacker.eof:
        raise ValueError("gzip member without an end")
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Yield the records of an archive in order, and a ``problem`` for every gap between them.

    ``start`` and ``end`` are byte positions in the archive as stored.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        found: list[dict] = []
        try:
            if _MEMBER.match(data, at):
                content, end = _member(data, at)
                inner = 0
                while inner < len(content):
                    inner, fields = _parse(content, inner)
                    found.append(fields)
            else:
                end, fields = _parse(data, at)
                found.append(fields)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            ahead = [m.start() for m in (_MEMBER.search(data, at + 1), _VERSION_LINE.search(data, at + 1)) if m]
            at = min(ahead, default=len(data))
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        for fields in found:
            yield {"start": at, "end": end, **fields}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives below ``path``, gzipped by record or plain, damaged or not.

    Returns ``RECORD_FIELDS``: a row per record, and a row with ``problem`` set per
    quarantined gap.  An archive is read as a whole, so it must fit into a task's memory.
    """
    names = [f.split()[0] for f in RECORD_FIELDS.replace("\n", " ").split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": archive} | row)
                    held += len(row.get("payload") or b"")
                    if held > 1 << 23 or len(rows) >= 5000:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, RECORD_FIELDS)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"start": pa.int64(), "end": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row.get(name) for row in rows], kinds.get(name, pa.string())) for name in names], names)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) and list what reads back.

    Returns per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (the page that a revisit repeats).
    """
    spark = pages.sparkSession
    path = path or f"{new_workspace(spark, 'archives')}/warc"
    write_archives(pages, path)
    return read_archives(spark, path).where("problem is null").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))

"""Web archives: writing pages as WARC records and reading damaged archives back.

Every record is a gzip member of its own. The reader checks each member, its record
length and its digest; where a check fails it looks for the next valid member or
version line, goes on with the records after it, and reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_ID = "urn:page:"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


# Spark's text writer puts a separator between rows; an empty member adds nothing to an archive.
_SEPARATOR = _member(b"").decode("latin-1")


def record(kind: str, page: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has no payload and names the record that holds it."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body += b"" if kind == "revisit" else payload
    target = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or f"{_ID}{page}")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page is None else page}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for each page (page_id, url, html) to gzip archives under `path`.

    Of pages with an equal payload of at least 100 bytes the one with the smallest
    page_id is a response, the others revisit it. A null html is an empty payload. Rows
    with a null page_id are always responses, as are rows that repeat the smallest page_id.
    Other columns are ignored. The files go through Spark's text writer and so to any store.
    """
    payload = F.encode(F.coalesce(pages["html"], F.lit("")), "utf-8")
    rows = pages.select(pages["page_id"].cast("long"), pages["url"].cast("string"), payload.alias("payload"))
    hashed = rows.withColumn("digest", F.sha2("payload", 256))
    first = hashed.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy(
        F.col("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    joined = hashed.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([
                _member(record("response" if to is None else "revisit", page, url, data, digest, to, date))
                for page, url, data, digest, to in rows], pa.binary())], ["value"])

    joined.mapInArrow(packed, "value binary").select(F.col("value").cast("string")).write.option(
        "encoding", "ISO-8859-1").option("lineSep", _SEPARATOR).option(
        "maxRecordsPerFile", records_per_file).text(path)


@dataclass
class Found:
    """A record read from an archive, or a gap: bytes from `start` to `end` that hold none."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def _unpack(data: memoryview, start: int) -> tuple[bytes, int]:
    """Content of the gzip member at `start` and where it ends."""
    opened, parts, at = zlib.decompressobj(31), [], start
    while not opened.eof:
        if at >= len(data):
            raise ValueError("member is cut short")
        parts.append(opened.decompress(data[at:at + 16_384]))
        at += 16_384
    return b"".join(parts), min(at, len(data)) - len(opened.unused_data)


def _parse(data: bytes | memoryview, start: int) -> Found:
    """The record at `start`, after checks of its header, length and digest."""
    head_end = bytes(data[start:start + 65_536]).find(b"\r\n\r\n")
    head = bytes(data[start:start + max(0, head_end)]).decode("utf-8", "replace").split("\r\n")
    if head_end < 0 or not head[0].startswith(_VERSION.decode()):
        raise ValueError("no record header")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1:])}
    length = headers.get("content-length", "")
    body_start = start + head_end + 4
    if not length.isdigit() or body_start + int(length) + 4 > len(data):
        raise ValueError("record is cut short")
    body, end = bytes(data[body_start:body_start + int(length)]), body_start + int(length) + 4
    if bytes(data[end - 4:end]) != b"\r\n\r\n":
        raise ValueError("record length is wrong")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(body).hexdigest():
        raise ValueError("digest differs")
    if headers.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    return Found(start, end, headers, body)


def salvage(content: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed by record or plain, and the gaps between them."""
    data, at, gap, problem = memoryview(content), 0, None, None
    while at < len(data):
        try:
            if content.startswith(_MEMBER, at):
                inner, end = _unpack(data, at)
                found = _parse(inner, 0) if inner else None
                if found and found.end != len(inner):
                    raise ValueError("more than a record in a member")
                found = found and Found(at, end, found.headers, found.payload)
            else:
                found = _parse(data, at)
                end = found.end
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            later = [i for i in (content.find(_MEMBER, at + 1), content.find(_VERSION, at + 1)) if i > 0]
            at = min(later, default=len(data))
            continue
        if gap is not None and found:
            yield Found(gap, at, problem=problem)
            gap = None
        if found:
            yield found
        at = end
    if gap is not None:
        yield Found(gap, len(data), problem=problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives under `path`.

    Columns: file, start and end (byte offsets), problem (null for records), page_id,
    record_type, refers_to, payload_bytes and payload_digest of the full payload, payload
    (null for revisits and gaps). An empty folder gives no rows. A file is read by one task.
    """
    names = ["file", "start", "end", "problem", "page_id", "record_type", "refers_to",
             "payload_bytes", "payload_digest", "payload"]

    def number(value: str | None) -> int | None:
        found = re.fullmatch(rf"<{_ID}(-?\d+)>", value or "")
        return int(found[1]) if found else None

    def row(file: str, x: Found) -> tuple:
        if x.problem:
            return file, x.start, x.end, x.problem, None, None, None, None, None, None
        kind, h = x.headers.get("warc-type"), x.headers
        whole = kind != "revisit"
        size = len(x.payload) if whole else int(h.get("warc-payload-length", 0))
        digest = hashlib.sha256(x.payload).hexdigest() if whole else h.get("warc-payload-digest", "")[7:]
        return (file, x.start, x.end, None, number(h.get("warc-record-id")), kind,
                number(h.get("warc-refers-to")), size, digest, x.payload if whole else None)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                 pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            for file, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for found in salvage(content):
                    rows.append(row(file, found))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(
        opened, "file string, start long, end long, problem string, page_id long, record_type string, "
                "refers_to long, payload_bytes long, payload_digest string, payload binary")

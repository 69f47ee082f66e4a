"""WARC archives: write pages with revisit records, read damaged files back.

Every record is a gzip member of its own. Spark's text writer stores them, so
archives reach any file system Spark can write and failed tasks leave nothing
behind. That writer puts a separator after every row; the separator is one zero
byte, which is also the last byte of a gzip member whose record is shorter than
16 MiB. A row is therefore a member without that byte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.exact_dedup import elect

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_CHUNK = 1 << 16

RECORDS = ("file string, start long, length long, problem string, record_type string, record_id string, "
           "refers_to string, uri string, payload_digest string, payload_bytes long, payload binary")


class Damaged(ValueError):
    """Bytes at some place are not a whole, valid record."""


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, payload: bytes, uri: str | None = None, refers_to: str | None = None,
                 date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response, or a revisit of ``refers_to`` without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # control characters and spaces would break the header line
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member_row(record: bytes) -> bytes:
    """Gzip member of ``record`` without its last byte, a zero."""
    member = gzip.compress(record, 5, mtime=0)
    if member[-1]:  # 16 MiB or more; an empty member ends with the zero
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
               payload_column: str = "html", min_revisit_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Archive every row of ``pages`` below ``path``, a new folder.

    Of equal payloads with ``min_revisit_bytes`` or more, the row with the
    largest id holds the payload and the others are revisits of it. A null id
    counts as smallest; rows that repeat the largest id all hold the payload. A
    null payload is empty. ``pages`` is read more than once.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(uri_column).alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    order = F.struct(F.col("id").isNull().alias("missing"), F.bitwise_not("id").alias("id"))
    first = F.bitwise_not(F.col("winner.id"))
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(first)
    chosen = elect(rows, "digest", order).select(
        "id", "uri", "payload", F.when(revisit, first).alias("response"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for page, uri, body, response in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    out.append(member_row(record_bytes(
                        f"urn:page:{'' if page is None else page}", body, uri,
                        None if response is None else f"urn:page:{response}")))
                yield pa.record_batch([pa.array(out, pa.binary())], ["member"])

    (chosen.mapInArrow(members, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and the place after it."""
    if not data.startswith(_VERSION, at):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise Damaged("header without end")
    head = _fields(data[at:body])
    if not head.get("content-length", "").isdigit():
        raise Damaged("no content length")
    end = body + int(head["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("block of another length")
    block = data[body:end]
    expected = head.get("warc-block-digest", "").partition(":")
    if expected[0] == "sha1" and expected[2] != base32_sha1(block):
        raise Damaged("block of another digest")
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if head.get("warc-type") == "revisit":
            declared = _fields(http).get("content-length", "")
            size = int(declared) if declared.isdigit() else None
    clean = lambda name: head[name].strip("<>") if name in head else None
    return {"record_type": head.get("warc-type"), "record_id": clean("warc-record-id"),
            "refers_to": clean("warc-refers-to"), "uri": head.get("warc-target-uri"),
            "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": size, "payload": payload}, end + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member that starts at ``at``, the place after it and what is wrong with it.

    A damaged member has the content that comes before the damage.
    """
    unzip, out, fed = zlib.decompressobj(31), [], at
    while not unzip.eof and fed < len(data):
        before = unzip.copy()
        try:
            out.append(unzip.decompress(data[fed:fed + _CHUNK]))
        except zlib.error:
            try:
                for i in range(fed, len(data)):  # an error takes the output of its call with it
                    out.append(before.decompress(data[i:i + 1]))
            except zlib.error:
                return b"".join(out), i, "broken gzip member"
        fed = min(fed + _CHUNK, len(data))
    return b"".join(out), fed - len(unzip.unused_data), None if unzip.eof else "gzip member without end"


def _place_after(data: bytes, at: int, size: int) -> int:
    """Place after the bytes of a gzip member that hold the first ``size`` bytes of its content."""
    unzip = zlib.decompressobj(31)
    while size > 0:
        size -= len(unzip.decompress(data[at:at + _CHUNK], size))
        at = min(at + _CHUNK, len(data)) - len(unzip.unconsumed_tail)
    return at


def _next_start(data: bytes, at: int) -> int:
    return min((i for i in (data.find(_MEMBER, at), data.find(_VERSION, at)) if i >= 0), default=len(data))


def _records_inside(content: bytes) -> tuple[list[dict], int]:
    """Records of a member's content, a row with ``problem`` for every gap, and the place after the last record."""
    rows, at, end = [], 0, 0
    while 0 <= at < len(content):
        try:
            record, at = parse_record(content, at)
            rows.append(record)
            end = at
        except Damaged as error:
            if not rows or "problem" not in rows[-1]:
                rows.append({"problem": str(error)})
            at = content.find(_VERSION, at + 1)
    return rows, end


def salvage(data: bytes) -> Iterator[dict]:
    """Records of one archive in order, and a row with ``problem`` for every gap.

    Where a check fails, the next gzip member or version line that starts a
    valid record ends the gap. That holds inside a gzip member as well, whose
    gaps have the place of the member; of a broken one, the records before the
    damage stay. Compressed and plain records may be mixed.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                content, end, broken = _inflate(data, at)
                found, kept = _records_inside(content)
                if not kept and (broken or found):
                    raise Damaged(broken or found[0]["problem"])
                if broken:  # what follows the last record is a gap of its own
                    end = _place_after(data, at, kept - 1)  # with the last byte, its checksum would be read
                    found = found[:-1] if "problem" in found[-1] else found
            else:
                record, end = parse_record(data, at)
                found, broken = [record], None
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(data, at + 1)
            continue
        if gap is not None and found:
            yield {"start": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in found:
            yield {"start": at, "length": end - at, **row}
        at = end
        if broken:
            gap, problem, at = end, broken, _next_start(data, end)
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all archives of a folder, whole or damaged.

    One row per record, with a null ``problem``, and one per quarantined byte
    range, whose ``problem`` says what failed there. ``start`` and ``length``
    place it in ``file``; records of one gzip member share them. Without
    ``payloads`` the column of that name is null. A file is read by one task.
    """
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                        *((name, pa.string()) for name in ("problem", "record_type", "record_id", "refers_to",
                                                           "uri", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"file": file.as_py()} | ({} if payloads else {"payload": None}))
                    size += len(rows[-1].get("payload") or b"") + 500
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORDS)

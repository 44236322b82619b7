"""WARC archives of web pages: a distributed writer and a sequential record reader.

Writer: one gzip member per record, so that archives can be cut and joined at
record borders. Pages with equal payloads are stored once: the one with the
smallest id is a ``response``, the others are ``revisit`` records that name it
and carry only the HTTP head.

Archives are written with Spark's text sink, which works on any file system a
session can reach. Each row becomes one archive of about ``ARCHIVE_BYTES``. The
sink puts a separator after every row. A gzip member ends with the high byte of
its size, which is zero below 16 MiB, so rows leave that last zero byte out and
the separator supplies it. Larger records are followed by an empty gzip member,
which ends in zero as well.

Reader: walks each archive member by member, decompresses step by step, frames
the block by ``Content-Length`` and verifies the SHA-1 digests that a record
has. It takes records of every type, also those that hold no HTTP message.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sinks.tables import work_root

ARCHIVE_BYTES = 32 << 20
_READ_STEP = 1 << 16
_BATCH_BYTES = 4 << 20
_GZIP = 31  # window bits that select the gzip container
_ID_PREFIX = "urn:page:"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(text: str | None) -> str:
    """A header value may not hold line breaks."""
    return " ".join((text or "").split())


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One gzip member; a revisit when ``first_id`` names another page with the same payload."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = first_id is not None
    block = head if revisit else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_ID_PREFIX}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
             f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID_PREFIX}{first_id}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    member = _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    return member if member.endswith(b"\0") else member + _gzip(b"")


def _groups(items: Iterator, size_of, limit: int = _BATCH_BYTES) -> Iterator[list]:
    """Lists of consecutive items of about ``limit`` bytes together."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_of(item)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_from: int = 0, date: str | None = None,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` below ``path``, which must not exist yet.

    An archive ends once it has ``archive_bytes``, so only a single larger page makes a larger one.

    A NULL payload is stored as an empty one. Payloads below ``revisit_from``
    bytes are always stored in full. Rows that repeat the smallest id are all
    responses; a row without an id is a revisit if a row with an id has its payload.
    """
    when = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    repeated = (rows.where(F.col("size") >= revisit_from).groupBy("digest", "size")
                .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = rows.join(repeated, ["digest", "size"], "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = (record_bytes(*(v.as_py() for v in row), when)
                   for batch in batches for row in zip(*(batch.column(i) for i in range(4)), strict=True))
        for group in _groups(written, len, archive_bytes):
            yield pa.RecordBatch.from_pydict({"value": pa.array([b"".join(group)[:-1]], pa.binary())})

    (marked.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def members(content: bytes) -> Iterator[bytes]:
    """The decompressed gzip members of ``content``, one at a time; empty members are skipped."""
    view, at = memoryview(content), 0
    while at < len(view):
        unpacker, parts, start = zlib.decompressobj(_GZIP), [], at
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError(f"the gzip member at byte {start} is cut off")
            step = view[at:at + _READ_STEP]
            parts.append(unpacker.decompress(step))
            at += len(step)
        at -= len(unpacker.unused_data)
        if data := b"".join(parts):
            yield data


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _check(expected: str | None, data: bytes, what: str) -> None:
    if expected and expected.startswith("sha1:") and expected != f"sha1:{_digest(data)}":
        raise ValueError(f"the {what} digest does not match")


def parse_record(data: bytes) -> dict:
    """Columns of one record; raises ValueError if its framing or a SHA-1 digest does not hold.

    The payload is the HTTP body, or the whole block where the record holds no
    HTTP message. Without a digest in the record, ``payload_digest`` is worked
    out from the payload; it is NULL for a revisit without one.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("no WARC head")
    fields = _fields(head)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("the block does not have its stated length")
    block = rest[:length]
    _check(fields.get("warc-block-digest"), block, "block")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    if revisit:
        size = _fields(http_head).get("content-length", "")
        size = int(size) if size.isdecimal() else None
    else:
        size = len(payload)
        _check(digest, payload, "payload")
        digest = digest or _digest(payload)
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest and digest.removeprefix("sha1:"), "payload_bytes": size,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives below ``path``; ``payload`` is NULL for revisits or when not asked for."""
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORD_SCHEMA.split(", ")])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for k, data in enumerate(members(content.as_py())):
                    try:
                        row = parse_record(data)
                    except (KeyError, ValueError) as e:
                        raise ValueError(f"{name}, record {k}: {e}") from e
                    if not with_payload:
                        row["payload"] = None
                    yield row

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(parsed(batches), lambda row: 500 + len(row["payload"] or b"")):
            yield pa.RecordBatch.from_pylist(group, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, then read the archives back and report each page's record."""
    path = f"{work_root(spark)}/llm/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)

    def page(col: str) -> F.Column:
        return F.substring(F.col(col), len(_ID_PREFIX) + 1, 20).try_cast("long")

    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))

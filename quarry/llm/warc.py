r"""Web pages in WARC archives, and back.

A page is a response record: the page as a server sent it, behind HTTP headers.
A page whose content an earlier one has is a revisit record, which names that
response and has no content of its own.  Long pages come in chunked transfer
framing, and a record whose block is longer than a segment goes on in
continuation records, which name the first one as their origin.

Reading takes archives from any writer.  Segments are grouped by their origin,
wherever they are stored, put in order and checked for gaps and for the total
length that the last one states; then the chunks are taken out of their framing
and the digest is compared.  What is wrong with a record stands beside it.

Spark's own text writer ends every record with the two line breaks that the
format asks for, so archives appear only when a task's work is committed.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import run_folder

# Content in an archive, before it is compressed.
ARCHIVE_BYTES = 32 << 20
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Shorter content is stored again: a revisit record would take as much room.
LEAST_SHARED = 100
# Content that more than one row in so many has is looked up in every task.
HOT_SHARE = 1000
BATCH_BYTES = 4 << 20
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_END = b"\r\n\r\n"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_READ = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
         "payload_bytes long, payload_digest string, problem string")
_SEGMENT = "origin string, number int, total long, head binary, block binary"


def _headed(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _records(page: dict, date: str, segment: int, chunk: int) -> Iterator[bytes]:
    """A page's records, each without the line breaks behind it."""
    payload, size = page["payload"], page["size"]
    name = f"<urn:page:{'' if page['key'] is None else page['key']}:{page['row']}>"
    url = page["url"] and _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", page["url"])
    common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url}
    digest = {"WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
    http = {"Content-Type": "text/html; charset=utf-8"}
    if page["first_row"] is not None and page["first_row"] != page["row"]:
        origin = f"<urn:page:{'' if page['first_key'] is None else page['first_key']}:{page['first_row']}>"
        block = _headed("HTTP/1.1 200 OK", http | {"Content-Length": size})
        yield _headed("WARC/1.1", {"WARC-Type": "revisit", **common, **digest, "WARC-Profile": SAME_CONTENT,
                                   "WARC-Refers-To": origin, "Content-Length": len(block)}) + block
        return
    if size > chunk:
        parts = [payload[i:i + chunk] for i in range(0, size, chunk)]
        body = b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"
        block = _headed("HTTP/1.1 200 OK", http | {"Transfer-Encoding": "chunked"}) + body
    else:
        block = _headed("HTTP/1.1 200 OK", http | {"Content-Length": size}) + payload
    segments = range(0, len(block), segment)
    for i, at in enumerate(segments):
        part = block[at:at + segment]
        fields = {"WARC-Type": "response", **common, **digest}
        if i:
            fields = {"WARC-Type": "continuation", **common, "WARC-Record-ID": f"{name[:-1]}:{i + 1}>",
                      "WARC-Segment-Origin-ID": name}
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = i + 1
        if i and i == len(segments) - 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _headed("WARC/1.1", fields | {"Content-Length": len(part)}) + part


def _with_first(held: DataFrame, rows: int, files: int) -> DataFrame:
    """``held`` in ``files`` partitions, with key and row of the first page that
    has the same content, where several have."""
    folder = run_folder(held.sparkSession, "shared-pages")
    order = F.struct(F.col("key").isNull().alias("none"), "key", "row")
    held.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").write.parquet(folder)
    shared = held.sparkSession.read.parquet(folder)
    # At most HOT_SHARE groups are so large; their pages needn't meet in a task.
    hot = F.col("n") * HOT_SHARE > rows
    known = shared.filter(hot).select(F.col("digest").alias("hot_digest"), F.col("first").alias("hot_first"))
    others = shared.filter(~hot).select(F.col("digest").alias("other_digest"), F.col("first").alias("other_first"))
    met = held.join(F.broadcast(known), F.col("digest") == F.col("hot_digest"), "left")
    alone = F.col("hot_first").isNotNull() | (F.col("size") < LEAST_SHARED)
    met = met.withColumn("meet", F.when(alone, F.col("row").cast("string")).otherwise(F.col("digest")))
    met = met.repartition(files, "meet").join(others, F.col("meet") == F.col("other_digest"), "left")
    first = F.coalesce("hot_first", "other_first")
    return met.select(*held.columns, first["key"].alias("first_key"), first["row"].alias("first_row"))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html",
    segment: int = SEGMENT_BYTES, chunk: int = CHUNK_BYTES,
) -> None:
    """Writes a record for every row of ``pages`` to archives in ``folder``.

    Of rows with equal ``body`` of at least ``LEAST_SHARED`` bytes the one with
    the smallest integral ``key`` is the response (of equal keys any one, null
    last), and the others revisit it.  A null body is empty, a null URL is left
    out, and characters that can't stand in a header are percent-encoded.  An
    empty table gives archives without records.
    """
    spark, held = pages.sparkSession, run_folder(pages.sparkSession, "pages")
    payload = F.coalesce(F.col(f"`{body}`").cast("binary"), F.lit(b""))
    # Rows are numbered once and for all, so that equal ones can be told apart.
    pages.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{url}`").cast("string").alias("url"),
                 payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"),
        F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(held)
    rows = spark.read.parquet(held)
    n, size = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    placed = _with_first(rows, n, max(1, -(-(size or 0) // ARCHIVE_BYTES)))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, held = [], 0
            for page in zip(*(c.to_pylist() if n != "payload" else c for n, c in zip(batch.schema.names, batch.columns))):
                page = dict(zip(batch.schema.names, page))
                page["payload"] = page["payload"].as_py()
                for record in _records(page, date, segment, chunk):
                    made.append(record)
                    held += len(record)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])
                    made, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    placed.mapInArrow(framed, "value binary").select(F.col("value").cast("string")).write.text(
        folder, compression="gzip", lineSep="\r\n\r\n")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Archives without their compression, be it of each record or of all."""
    for batch in batches:
        for value in batch.column(0):
            data = value.as_py()
            yield gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data


def parse(data: bytes) -> Iterator[tuple[dict[str, str], int, int]]:
    """Header fields (names in lower case) and the block's start and end, for
    each record of an archive.  Raises ``ValueError`` where none begins."""
    at = 0
    while at < len(data):
        end = data.find(_HEADER_END, at)
        if end < 0 or data[at:at + 5] != b"WARC/":
            raise ValueError(f"no record at {at}")
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(_HEADER_END)
        stop = start + int(fields["content-length"])
        if stop > len(data):
            raise ValueError(f"cut record at {at}")
        yield fields, start, stop
        at = stop
        while data[at:at + 2] == b"\r\n":
            at += 2


def unchunked(data: bytes) -> bytes:
    """Content out of its chunked transfer framing; ``ValueError`` if broken."""
    parts, at = [], 0
    while True:
        size = _CHUNK_SIZE.match(data, at)
        if size is None:
            raise ValueError("broken chunk")
        at, length = size.end(), int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        if data[at + length:at + length + 2] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(data[at:at + length])
        at += length + 2


def _decoded(fields: dict[str, str], block: bytes, problem: str | None) -> tuple:
    """A row of ``_READ``."""
    kind, end = fields.get("warc-type"), block.find(_HEADER_END)
    digest = (fields.get("warc-payload-digest") or "").removeprefix("sha256:") or None
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http") and end >= 0:
        http = {k.strip().lower(): v.strip().lower() for k, _, v in (
            line.partition(":") for line in block[:end].decode("latin-1").split("\r\n"))}
        payload = block[end + len(_HEADER_END):]
        if kind == "revisit":
            payload, size = None, int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        elif http.get("transfer-encoding") == "chunked" and problem is None:
            try:
                payload = unchunked(payload)
            except ValueError as error:
                problem = str(error)
    if payload is not None:
        found, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if problem is None and digest is not None and len(digest) == len(found) and digest != found:
            problem = "another digest"
        digest = found
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            payload, size, digest, problem)


_TYPES = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
_SEGMENT_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]


def _batches(rows: Iterator[tuple], types: list[pa.DataType], schema: str, content: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few megabytes of ``content``, a column's number."""
    names = [c.split()[0] for c in schema.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[content] or b"") + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _joined(segments: list[dict]) -> tuple:
    """The record that segments, in the order of their numbers, make up.  One
    that is stored twice counts once."""
    parts = {s["number"]: s for s in reversed(segments)}
    order = [parts[n] for n in sorted(parts)]
    block, problem = b"".join(s["block"] for s in order), None
    if [s["number"] for s in order] != list(range(1, len(order) + 1)) or order[-1]["total"] is None:
        problem = "missing segment"
    elif order[-1]["total"] != len(block):
        problem = "another total length"
    head = next((s["head"] for s in order if s["number"] == 1), None)
    fields = next(parse(head))[0] if head else {"warc-record-id": segments[0]["origin"]}
    return _decoded(fields, block, problem)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder``, continuations joined to their origins:
    ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload``
    with its size and SHA-256, and ``problem``, null for sound records.  A revisit
    has no payload; size and digest are those of the page that it refers to.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((
            _decoded(fields, data[a:b], None) for data in _contents(batches) for fields, a, b in parse(data)
            if "warc-segment-number" not in fields), _TYPES, _READ, 4)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for data in _contents(batches):
                for fields, a, b in parse(data):
                    if "warc-segment-number" in fields:
                        number, total = int(fields["warc-segment-number"]), fields.get("warc-segment-total-length")
                        head = None
                        if number == 1:
                            head = _headed("WARC/1.1", fields | {"content-length": 0})
                        yield (fields.get("warc-segment-origin-id", fields.get("warc-record-id")), number,
                               total and int(total), head, data[a:b])
        yield from _batches(found(), _SEGMENT_TYPES, _SEGMENT, 4)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_joined(v.as_py()) for batch in batches for v in batch.column(0)), _TYPES, _READ, 4)

    # A record's segments make up one value, so they are never many.
    grouped = files.mapInArrow(segments, _SEGMENT).groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "total", "head", "block", "origin"))).alias("segments"))
    return files.mapInArrow(whole, _READ).unionAll(grouped.select("segments").mapInArrow(joined, _READ))


def page_key(record_id: Column | str) -> Column:
    """The key of the page behind a record id that ``write_archives`` made."""
    name = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.regexp_extract(name, "^<urn:page:([^:]*):", 1).try_cast("long")

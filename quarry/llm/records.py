r"""Token ids in binary files of length-delimited records, with an index.

A record is

    length of the payload      8 bytes
    masked CRC-32 of those 8   4 bytes
    payload                    key (8 bytes), bytes per id (1 byte), the ids
    masked CRC-32 of it        4 bytes
    "\n"                       1 byte

with little-endian integers; a checksum is masked by rotating it 15 bits to
the right and adding 0xA282EAD8, so that checksums of data that holds
checksums stay meaningful.  Files are in ascending key order, by name and
inside.  The index, a Parquet table beside them, has each record's file,
offset and length, so that a reader can fetch records in any order, and the
number of its ids with their CRC-32.  It is made by reading the files back, which
verifies every checksum.

Spark's own writer and reader move the bytes: files appear only when a task's
work is committed, and any store that Spark reaches will do.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, slices, with_end

MASK_DELTA = 0xA282EAD8
FILE_BYTES = 32 << 20
# Text or records that a task handles at a time.
BATCH_BYTES = 4 << 20
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<qB")
_CHECK = struct.Struct("<I")
_RECORD = "file string, offset long, length long, key long, ids binary"


def masked(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray, wide: bool) -> bytes:
    """One record without its line end."""
    payload = _KEY.pack(key, 4 if wide else 2) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked(length)) + payload + _CHECK.pack(masked(payload))


def parse(data: bytes | memoryview, offset: int = 0, only: bool = False) -> Iterator[tuple[int, int, int, bytes]]:
    """Offset, length, key and ids (little-endian unsigned 32-bit) of the
    records from ``offset`` on, or of that one only.  Raises ``ValueError`` on
    a wrong checksum or a cut record."""
    while offset < len(data):
        if offset + _HEAD.size > len(data):
            raise ValueError(f"cut record at {offset}")
        size, check = _HEAD.unpack_from(data, offset)
        if masked(data[offset:offset + 8]) != check:
            raise ValueError(f"wrong length checksum at {offset}")
        start, end = offset + _HEAD.size, offset + _HEAD.size + size
        payload = data[start:end]
        if end + _CHECK.size > len(data) or masked(payload) != _CHECK.unpack_from(data, end)[0]:
            raise ValueError(f"wrong payload checksum at {offset}")
        key, width = _KEY.unpack_from(payload)
        ids = np.frombuffer(payload, dtype=f"<u{width}", offset=_KEY.size).astype("<u4").tobytes()
        yield offset, end + _CHECK.size + 1 - offset, key, ids
        if only:
            return
        offset = end + _CHECK.size + 1


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
) -> None:
    """Encodes every text, adds ``end_id`` to each and writes the records
    below ``folder``: ``data`` and ``index``.

    ``key`` is integral and not null.  Null and empty texts give records of the
    end id alone; rows with equal keys have a record each, in no fixed order.
    No rows give no records.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    files = max(1, -(-size // FILE_BYTES))
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    placed = rows.repartitionByRange(files, "key").sortWithinPartitions("key")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(tokenizer)
        wide = max(end_id, codes.library.get_vocab_size()) > 0xFFFF
        for batch in batches:
            for a, b in slices(batch.column(1), BATCH_BYTES):
                ids, starts = with_end(*codes.encode(batch.column(1)[a:b]), end_id)
                made = [frame(k, ids[s:e], wide) for k, s, e in zip(
                    batch.column(0)[a:b].to_pylist(), starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    framed = placed.mapInArrow(frames, "value binary")
    # The text writer adds the line end and otherwise writes bytes as they are.
    framed.select(F.col("value").cast("string")).write.text(f"{folder}/data", lineSep="\n")
    read_records(spark, folder).select(
        "file", "offset", "length", "key", (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32")).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder`` with its ``file``, ``offset``,
    ``length``, ``key`` and ``ids``; a file is one task's work."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                name, found = path.as_py(), parse(memoryview(data.as_buffer()))
                for _, part in itertools.groupby(found, lambda r: r[0] // BATCH_BYTES):
                    columns = zip(*((name, *r) for r in part))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                        pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["file", "offset", "length", "key", "ids"])

    return _files(spark, folder).mapInArrow(records, _RECORD)


def read_some(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records that ``wanted``, rows of the index in any order, names:
    its columns and ``ids``."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [next(parse(r.as_py(), only=True))[3] for r in batch.column("record")]
            kept = batch.select([n for n in batch.schema.names if n != "record"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(ids, pa.binary())], [*kept.schema.names, "ids"])

    cut = F.substring("content", F.col("offset").cast("int") + 1, F.col("length").cast("int"))
    found = wanted.join(_files(spark, folder).withColumnRenamed("path", "file"), "file").select(
        *wanted.columns, cut.alias("record"))
    schema = ", ".join(f"`{n}` {t}" for n, t in wanted.dtypes)
    return found.mapInArrow(fetch, f"{schema}, ids binary")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/data").select(
        "path", "content")

"""Benchmark passages in documents, by winnowing.

Of every ``SPAN`` consecutive hashes of ``GRAM`` words the smallest is kept, in
documents and benchmark items alike.  A shared run of ``GRAM + SPAN - 1`` words
holds the same hashes on both sides, so the same one is kept there: no shared
window of that length is missed.  Documents' and items' kept hashes are
joined, and each match is extended word by word, to the left and the right,
as far as a window that holds it can reach.

An item shorter than a window is one window as a whole; documents are searched
for it at every position.

A fixed-size bitmap of the items' hashes goes to every task, so that documents
send only hashes that an item may have.  It is a filter: with a benchmark so
large that it fills up, more rows travel and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, grams, scan_words
from quarry.workspace import run_folder

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
REACH = WINDOW - GRAM
BITMAP_BITS = 24

_ANCHORS = "row long, n_words long, at long, length int, gram long, before array<long>, after array<long>"


def _kept(values: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which positions hold the smallest value of some ``SPAN`` consecutive
    valid ones; equal values are all kept."""
    n = len(values) - SPAN + 1
    if n <= 0:
        return np.zeros(len(values), dtype=bool)
    least, whole = values[:n].copy(), valid[:n].copy()
    for i in range(1, SPAN):
        np.minimum(least, values[i:n + i], out=least)
        whole &= valid[i:n + i]
    keep = np.zeros(len(values), dtype=bool)
    for i in range(SPAN):
        keep[i:n + i] |= whole & (values[i:n + i] == least)
    return keep


def _anchors(texts: pa.Array, lengths: list[int] | None, bitmap: np.ndarray | None) -> Iterator[dict]:
    """Columns of anchor rows, a block of texts at a time; ``row`` counts from
    the first text.  ``lengths``: those of the short items to search for; None
    if the texts are the items themselves."""
    for words in scan_words(texts, ALPHANUMERIC):
        hashes = words.hashes()
        first = np.cumsum(words.counts) - words.counts
        last = (first + words.counts)[words.row]
        at = np.arange(len(hashes)) - first[words.row]
        count = words.counts[words.row]
        found = []
        for length in [GRAM, *(range(1, WINDOW) if lengths is None else lengths)]:
            gram = grams(hashes, length)
            position = np.arange(len(gram))
            valid = position + length <= last[:len(gram)]
            if length == GRAM and not any(f[1] for f in found) and not found:
                keep = _kept(gram, valid)
                short = False
            else:
                keep, short = valid, True
                if lengths is None:
                    keep = valid & (count[:len(gram)] == length)
            if bitmap is not None:
                bit = _bit(gram, length)
                keep = keep & ((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
            found.append((position[keep], short, length, gram[keep]))
        for position, short, length, gram in found:
            sides = []
            for step in (-1, 1):
                # Words beyond the text's edge equal nothing on the other side.
                edge = np.uint64(lengths is None)
                start = position - 1 if step < 0 else position + length
                index = start[:, None] + step * np.arange(REACH)[None, :]
                inside = (index >= first[words.row[position]][:, None]) & (index < last[position][:, None])
                near = np.where(inside, hashes[np.clip(index, 0, max(0, len(hashes) - 1))], edge)
                sides.append(near.astype(np.uint64).view(np.int64).ravel())
            yield {"row": words.first + words.row[position], "n_words": count[position], "at": at[position],
                   "length": np.full(len(position), -length if short else length, dtype=np.int32),
                   "gram": gram.view(np.int64), "before": sides[0], "after": sides[1]}
        yield {"row": words.first + np.arange(len(words.counts)), "n_words": words.counts, "at": None}


def _bit(gram: np.ndarray, length: int) -> np.ndarray:
    return ((gram >> np.uint64(64 - BITMAP_BITS)) ^ np.uint64(length)).astype(np.int64)


def _anchor_rows(rows: DataFrame, text: str, lengths: list[int] | None, bitmap: np.ndarray | None) -> DataFrame:
    """For each row of ``rows`` its key, one row without an anchor that has
    its number of words, and one for each anchor.  ``row`` is unique for each
    input row; the result is written, so the numbers stay."""
    key_type = dict(rows.dtypes)[rows.columns[0]]
    schema = f"key {key_type}, {_ANCHORS}"
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in _anchors(batch.column(1), lengths, shared.value):
                n, row = len(part["row"]), pa.array(part["row"], pa.int64())
                columns = [batch.column(0).take(row), pa.array(part["row"] + base, pa.int64()),
                           pa.array(part["n_words"], pa.int64())]
                if part["at"] is None:
                    columns += [pa.nulls(n, t) for t in (
                        pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
                else:
                    edges = pa.array(np.arange(n + 1, dtype=np.int32) * REACH)
                    columns += [pa.array(part["at"], pa.int64()), pa.array(part["length"]), pa.array(part["gram"]),
                                *(pa.ListArray.from_arrays(edges, pa.array(part[s])) for s in ("before", "after"))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row", "n_words", "at", "length", "gram",
                                                           "before", "after"])
            base += batch.num_rows

    folder = run_folder(rows.sparkSession, "benchmark-anchors")
    rows.select(F.col(rows.columns[0]).alias("key"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(
        find, schema).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """The bits of all anchors' hashes: at most 2 ** BITMAP_BITS of them, in
    pieces of 4 KB."""
    bit = F.shiftrightunsigned("gram", 64 - BITMAP_BITS).bitwiseXOR(F.abs("length").cast("long"))
    pieces = anchors.select(bit.alias("bit")).groupBy(F.shiftright("bit", 15).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    for p in pieces:
        out[p.piece * 4096:(p.piece + 1) * 4096] = np.frombuffer(p.bits, dtype=np.uint8)
    return out


def _run(own: Column, other: Column) -> Column:
    """How many words from the start of both arrays are equal."""
    same = F.zip_with(own, other, lambda a, b: a == b)
    stop = F.array_position(same, F.lit(False))
    return F.when(stop == 0, F.lit(REACH)).otherwise(stop - 1).cast("long")


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Two tables: every row of ``docs`` as ``key``, ``row`` and ``n_words``,
    and the hits as ``row``, ``start``, ``end`` (word positions, end excluded)
    and ``item``.

    A hit is a run of words that holds a window of an item: ``WINDOW``
    consecutive words, or all words of a shorter item.  Null and empty texts
    have no words and no windows.  Rows with equal keys are apart by ``row``;
    items with equal texts each hit.
    """
    wanted = _anchor_rows(items.select(F.col(f"`{item_key}`"), F.col(f"`{item_text}`").alias("text")),
                          "text", None, None).filter("at is not null")
    # Lengths of short items: at most WINDOW - 1 different ones.
    lengths = sorted(-r.length for r in wanted.filter("length < 0").select("length").distinct().collect())
    found = _anchor_rows(docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").alias("text")),
                         "text", lengths, _bitmap(wanted))
    theirs = wanted.select("length", "gram", F.col("key").alias("item"), F.col("before").alias("item_before"),
                           F.col("after").alias("item_after")).distinct()
    met = found.filter("at is not null").join(theirs, ["length", "gram"])
    whole = F.col("length") < 0
    left = F.when(whole, F.lit(0)).otherwise(_run(F.col("before"), F.col("item_before")))
    right = F.when(whole, F.lit(0)).otherwise(_run(F.col("after"), F.col("item_after")))
    hits = met.select("row", "item", (F.col("at") - left).alias("start"),
                      (F.col("at") + F.abs("length") + right).alias("end"), whole.alias("whole"))
    hits = hits.filter(F.col("whole") | (F.col("end") - F.col("start") >= WINDOW)).drop("whole").distinct()
    rows = found.filter("at is null").select(F.col("key").alias(key), "row", "n_words")
    return rows, hits


def count_hit_words(hits: DataFrame) -> DataFrame:
    """``row`` with ``n_hit``, the words covered by its hits, each once."""
    runs = hits.groupBy("row", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    new = runs.select("row", F.greatest(F.lit(0), F.col("end") - reached).alias("new"))
    return new.groupBy("row").agg(F.sum("new").alias("n_hit"))

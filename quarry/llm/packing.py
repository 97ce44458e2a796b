"""Packing token sequences of any length into windows of a fixed length.

A document longer than a window is first cut into full windows.  What is left
of each document is packed best-fit decreasing: longest first, each into the
open window with the least room that still holds it.  A segment tree over the
possible amounts of room finds that window in a few steps.

Each task packs the documents it reads, pool by pool.  A pool of thousands of
documents fills its windows almost wholly, its memory is bounded, and nothing
is moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, slices, with_end

WINDOW = 2048
POOL_TOKENS = 4 << 20


class _Room:
    """Open windows by remaining room; ``tight`` takes the fullest that still
    has ``need``."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def tight(self, need: int) -> tuple[int, int] | None:
        node = self.leaves + need
        while not self.filled[node]:
            # Up until there is a subtree to the right, then into it.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each length (1 to ``window``) the number of its window and its
    offset there; and how many windows there are."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, used = _Room(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = room.tight(need)
        if found is None:
            found, used = (window, used), used + 1
        free, at = found
        where[i], offset[i] = at, window - free
        if free > need:
            room.add(free - need, at)
    return where, offset, used


def _pack(starts: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The pieces of documents whose ids lie at ``starts``: their document,
    start in it, length, window and offset there."""
    sizes = np.diff(starts)
    pieces = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(window, sizes[row] - start)
    where, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    rest = length < window
    where[rest], offset[rest], used = best_fit(length[rest], window)
    where[~rest] = used + np.arange(int((~rest).sum()))
    return {"row": row, "start": start, "length": length, "where": where, "offset": offset}


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """One row for each piece of a document: ``key``, ``start`` (its ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``, its place in that window.

    Every id, the ``end_id`` after each text too, is in exactly one piece.
    Pieces fill a window from 0 without gaps.  Null and empty texts are an end
    id alone; null keys and repeated rows are packed like others.
    """
    kind = dict(docs.dtypes)[key]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(tokenizer)
        first = TaskContext.get().partitionId() << 33
        pool: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            keys = pa.concat_arrays([k for k, _, _ in pool])
            ids = np.concatenate([i for _, i, _ in pool])
            sizes = np.concatenate([np.diff(s) for _, _, s in pool])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            p = _pack(starts, window)
            begins = starts[p["row"]] + p["start"]
            # Pieces lie in the order of their documents, so their ids do too.
            edges = np.append(begins, len(ids)).astype(np.int32) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(begins), [
                None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(p["row"])), pa.array(p["start"]), pa.array(p["length"]), binary,
                 pa.array(sizes[p["row"]]), pa.array(first + p["where"]), pa.array(p["offset"])],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for a, b in slices(batch.column(1), POOL_TOKENS):
                pool.append((batch.column(0)[a:b], *with_end(*codes.encode(batch.column(1)[a:b]), end_id)))
                held += len(pool[-1][1])
                if held >= POOL_TOKENS:
                    out = packed()
                    first += int(out.num_rows)
                    pool, held = [], 0
                    yield out
        if pool:
            yield packed()

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("key", key)

"""Near-duplicate documents by SimHash and exact comparison in tiles.

Every document gets a 64-bit fingerprint in which a bit is set if more than
half of its shingles' hashes have it set.  All pairs of different fingerprints
that differ in at most ``radius`` bits are found exactly:

- Cut the 64 bits into ``radius + 1`` blocks: fingerprints within the radius
  agree in at least one whole block.  So fingerprints only meet those with an
  equal block, and none is missed.
- Within such a group, fingerprints sorted by population count are compared
  tile by tile with exclusive-or and bit counts; tile pairs whose population
  counts differ by more than the radius are skipped.
- Groups above ``GROUP`` fingerprints are cut into chunks, and every pair of
  chunks is a task's work of its own.

Of each task's links a spanning forest is kept, so equal classes cost a link
for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import NULL, SPACED, scan_words
from quarry.operators.graph import connected_components
from quarry.workspace import run_folder

SHINGLE = 3
RADIUS = 3
SEED = 42
TILE = 1024
GROUP = 16384


def fingerprint_texts(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: XXH64 of its runs of ``shingle`` lower-cased
    words joined by spaces, repeats included.  A text of fewer words has one
    run of all its words; a text without words, or null, has fingerprint 0."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for words in scan_words(texts, SPACED):
        if not len(words.starts):
            continue
        # The words again, with exactly one space after each.
        lengths = words.ends - words.starts + 1
        keep = words.data != 0
        spaced = np.zeros(int(lengths.sum()), dtype=np.uint8)
        stops = np.cumsum(lengths)
        letters = np.ones(len(spaced), dtype=bool)
        letters[stops - 1] = False
        spaced[letters] = words.data[keep]
        spaced[spaced == NULL] = 0
        spaced[stops - 1] = ord(" ")
        begins, data = stops - lengths, spaced.tobytes()
        # The last word of each word's run; runs don't cross into the next row.
        row_end = np.cumsum(words.counts)[words.row] - 1
        index = np.arange(len(begins))
        last = index + shingle - 1
        first_of_row = np.concatenate([[True], words.row[1:] != words.row[:-1]])
        whole = (last <= row_end) | first_of_row
        last = np.minimum(last, row_end)[whole]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(data[s:e], SEED) for s, e in zip(
            begins[whole].tolist(), (stops[last] - 1).tolist())], dtype=np.uint64)
        rows = words.row[whole]
        edges = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        sizes = np.diff(np.append(edges, len(rows)))
        value = np.zeros(len(edges), dtype=np.uint64)
        for bit in range(32):
            # Two bits at a time, each with 32 bits of room to add up.
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x100000001), edges)
            for place, count in ((bit, ones & np.uint64(0xFFFFFFFF)), (bit + 32, ones >> np.uint64(32))):
                value |= (2 * count.astype(np.int64) > sizes).astype(np.uint64) << np.uint64(place)
        out[words.first + rows[edges]] = value
    return out


def tile_links(values: np.ndarray, other: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius`` bits, reduced to a spanning forest: for each
    position of ``values`` (followed by ``other``) that isn't the first of its
    class, a position linked to it by a chain of pairs.  With ``other``, only
    pairs between both are compared."""
    n = len(values)
    every = values if other is None else np.concatenate([values, other])
    weight = np.bitwise_count(every).astype(np.int64)
    parent = np.arange(len(every))
    left = np.argsort(weight[:n], kind="stable")
    right = left if other is None else n + np.argsort(weight[n:], kind="stable")
    for i in range(0, len(left), TILE):
        rows = left[i:i + TILE]
        low = weight[rows[0]] - radius
        high = weight[rows[-1]] + radius
        for j in range(i if other is None else 0, len(right), TILE):
            columns = right[j:j + TILE]
            if weight[columns[0]] > high:
                break
            if weight[columns[-1]] < low:
                continue
            near = np.bitwise_count(every[rows][:, None] ^ every[columns][None, :]) <= radius
            if other is None and i == j:
                np.fill_diagonal(near, False)
            if near.any():
                _unite(parent, rows, columns, near)
    while True:
        up = parent[parent]
        if (up == parent).all():
            break
        parent = up
    child = np.flatnonzero(parent != np.arange(len(every)))
    return child, parent[child]


def _unite(parent: np.ndarray, rows: np.ndarray, columns: np.ndarray, near: np.ndarray) -> None:
    """Merges the classes that a tile's pairs link."""
    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = int(parent[x])
        return x

    hit_rows = np.flatnonzero(near.any(axis=1))
    roots = np.array([root(int(c)) for c in columns])
    for r in hit_rows:
        own = root(int(rows[r]))
        for other in np.unique(roots[near[r]]).tolist():
            top = root(other)
            low, high = min(own, top), max(own, top)
            parent[high] = low
            own = low
        roots[near[r]] = own


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a`` and ``b``: node numbers whose chains connect exactly the
    fingerprints within ``radius`` bits of each other.  ``prints`` has distinct
    ``fingerprint`` (bigint) and ``node`` (bigint)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(
        F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    keyed = prints.select("fingerprint", "node", F.explode(keys).alias("key")).select(
        "fingerprint", "node", "key.block", "key.bits")
    sizes = keyed.groupBy("block", "bits").count().filter("count > 1")
    keyed = keyed.join(sizes, ["block", "bits"])
    chunks = F.ceil(F.col("count") / GROUP).cast("int")
    keyed = keyed.withColumn("chunks", chunks).withColumn(
        "chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    meets = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("meets")
    sent = keyed.select("fingerprint", "node", "block", "bits", "chunk", meets).select(
        "fingerprint", "node", "chunk", "block", "bits",
        F.least("chunk", "meets").alias("low"), F.greatest("chunk", "meets").alias("high"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups lie together; a group cut by the end of a batch is kept."""
        rest = None
        for batch in batches:
            frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            marks = frame[["block", "bits", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (marks[1:] != marks[:-1]).any(axis=1)]))
            rest = frame.iloc[starts[-1]:]
            yield forest(frame.iloc[:starts[-1]], starts)
        if rest is not None:
            yield forest(rest, np.array([0, len(rest)]))

    def forest(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        value = frame["fingerprint"].to_numpy().view(np.uint64)
        node, chunk = frame["node"].to_numpy(), frame["chunk"].to_numpy()
        low, high = frame["low"].to_numpy(), frame["high"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for s, e in zip(starts[:-1], starts[1:]):
            if low[s] == high[s]:
                order, (child, up) = np.arange(s, e), tile_links(value[s:e], None, radius)
            else:
                inside = chunk[s:e] == low[s]
                order = s + np.concatenate([np.flatnonzero(inside), np.flatnonzero(~inside)])
                child, up = tile_links(value[s:e][inside], value[s:e][~inside], radius)
            if len(child):
                found.append((node[order[child]], node[order[up]]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pd.DataFrame({"a": a, "b": b})

    grouped = sent.repartition("block", "bits", "low", "high").sortWithinPartitions("block", "bits", "low", "high")
    return grouped.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS,
) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component``, the smallest
    ``key`` that links within ``radius`` bits reach, one row for each row of
    ``docs``.

    ``key`` is integral.  Rows with equal texts, repeated rows too, always
    share a component.  A null key never names a component: its row gets that
    of its equals, or null if all their keys are null.  Empty and null texts
    have fingerprint 0, which links like any other.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = fingerprint_texts(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value)], ["key", "fingerprint"])

    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
        prints, "key long, fingerprint long").write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("node"))
    classes = connected_components(near_links(distinct.filter("node is not null"), radius), "a", "b")
    classes = distinct.join(classes, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return marked.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")

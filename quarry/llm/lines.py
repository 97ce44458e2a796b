"""Repeated passages, found by overlapping windows of three lines and of fifty
words.

Three consecutive lines are hashed as one window, and so are fifty consecutive
words, wherever in a line they start.  Where a window occurs more than once in
all documents, every occurrence but the first covers text to remove;
overlapping windows merge, so a passage of any length above two lines or 49
words goes as a whole and its first occurrence stays.

Most windows occur once and never leave their task.  A window of lines is first
sent as a hash alone; of the runs of 25 words inside a window of words, the one
with the smallest hash stands for it, and these are few.  Only windows whose hash
or run occurs twice are compared.  Whole texts that an earlier row has are found
by one hash each.  Rows that lose nothing are passed on where they are.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sharding import without
from quarry.llm.words import LINES as LINE_BREAKS
from quarry.llm.words import SPACED, Words, give_back, grams, mixed, scan_words, text_buffers
from quarry.workspace import run_folder, scratch_folder

LINES = 3
WORDS = 50
RUN = 25
# Repeated runs are marked in a table of so many bits, whatever the corpus's
# size.  Where two runs share a bit, more windows than needed are compared.
MARKS = 1 << 27
BUCKET = 1 << 15
# Of so many copies at most the windows are left out; those of further ones are
# compared like others, with the same result.
COPIES = 1 << 20
# So many texts are cut before the next ones become Python objects.
AT_ONCE = 500


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each window of ``WORDS`` words in one text, the first
    word of the run that stands for it, and the hashes of all runs."""
    at = np.flatnonzero(words.row[:-WORDS + 1] == words.row[WORDS - 1:])
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    runs = words.spans(RUN)
    inside = np.lib.stride_tricks.sliding_window_view(runs, WORDS - RUN + 1)
    return at, at + inside.argmin(axis=1)[at], runs


def _line_windows(words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """The lines that aren't blank, without white space at their ends, the first
    one of each window of ``LINES`` lines in one text, and the windows' hashes."""
    filled = np.flatnonzero((words.data != 0) & (words.data != ord(" ")))
    starts = np.append(filled, len(words.data))[np.searchsorted(filled, words.starts)]
    ends = np.append(-1, filled)[np.searchsorted(filled, words.ends)] + 1
    some = starts < words.ends
    lines = dataclasses.replace(words, starts=starts[some], ends=ends[some], row=words.row[some])
    at = np.flatnonzero(lines.row[:-LINES + 1] == lines.row[LINES - 1:])
    return lines, at, grams(lines.hashes(), LINES)[at]


def _marks(hashes: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits in which those of all ``hash`` are set."""
    bit = F.pmod("hash", F.lit(MARKS))
    marks = hashes.groupBy(F.floor(bit / BUCKET).alias("bucket")).agg(
        F.expr(f"bitmap_construct_agg(pmod(hash, {BUCKET}L))").alias("bits"))
    out = np.zeros((MARKS // BUCKET, BUCKET // 8), dtype=np.uint8)
    for r in marks.toLocalIterator():
        out[r.bucket] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.int64) % MARKS
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _repeated(rows: DataFrame, others: Batches) -> np.ndarray:
    """The marks of all windows of lines, and runs that stand for windows of
    words, in two places or more of the rows that ``others`` lets through."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in others(batches):
            for words in scan_words(batch.column(2), SPACED):
                _, chosen, hashes = _windows(words)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.unique(chosen)].view(np.int64))], ["hash"])
            for words in scan_words(batch.column(2), LINE_BREAKS):
                yield pa.RecordBatch.from_arrays([pa.array(_line_windows(words)[2].view(np.int64))], ["hash"])

    return _marks(rows.mapInArrow(runs, "hash long").groupBy("hash").count().filter("count > 1"))


def _copies(rows: DataFrame) -> DataFrame:
    """``row`` of each text of ``WORDS`` words or more that an earlier row has,
    and the bytes where it starts and ends."""
    text = F.col("text")
    # Reads no further than the last word that counts.
    blank = r" \t\n\x0B\f\r"
    enough = text.rlike(rf"\A[{blank}]*+(?:[^{blank}]++[{blank}]++){{{WORDS - 1}}}[^{blank}]")
    whole = rows.filter(enough).select(
        "key", "row", F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
        F.lit(0).alias("first"), F.octet_length(text).alias("last"))
    place = F.struct("key", "row")
    kept = whole.groupBy("a", "b").agg(F.min(place).alias("kept"), F.max(place).alias("other")).filter("kept <> other")
    folder = run_folder(rows.sparkSession, "copied-texts")
    whole.join(kept, ["a", "b"]).filter("row <> kept.row").select("row", "first", "last").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _shared_windows(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """For each row of ``key``, ``row`` and ``text`` the windows that may occur
    elsewhere: two hashes, and the bytes (``words``) or the lines where they start
    and end."""
    share = int(min(1.0, COPIES / max(1, copies.count())) * 1_000_000)
    known = copies.filter(F.pmod("row", F.lit(1_000_000)) < share).select("row").distinct().toArrow()["row"].to_numpy()
    left_out = rows.sparkSession.sparkContext.broadcast(np.sort(known))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, known = batch.column(1).to_numpy(), left_out.value
            at = np.searchsorted(known, row)
            found = known[np.minimum(at, len(known) - 1)] == row if len(known) else np.zeros(len(row), bool)
            yield batch.filter(pa.array(~found))

    shared = rows.sparkSession.sparkContext.broadcast(_repeated(rows, others))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in others(batches):
            _, offsets = text_buffers(batch.column(2))
            for words in scan_words(batch.column(2), SPACED):
                at, chosen, runs = _windows(words)
                marked = _marked(shared.value, runs[chosen])
                at, run = at[marked], runs[chosen[marked]]
                whole = words.spans(WORDS)[at]
                row = words.first + words.row[at]
                before = offsets[row] - offsets[words.first]
                yield found(batch, row, whole, run, words.starts[at] - before, words.ends[at + WORDS - 1] - before, True)
            for words in scan_words(batch.column(2), LINE_BREAKS):
                lines, at, whole = _line_windows(words)
                marked = _marked(shared.value, whole)
                at, whole = at[marked], whole[marked]
                row = words.first + lines.row[at]
                # Line breaks before a place, less those before its text.
                breaks = np.append(0, np.cumsum(words.data == 0))
                before = breaks[offsets[row] - offsets[words.first]]
                yield found(batch, row, whole, mixed(lines.hashes()[at]), breaks[lines.starts[at]] - before,
                            breaks[lines.starts[at + LINES - 1]] - before, False)

    def found(batch: pa.RecordBatch, row: np.ndarray, a: np.ndarray, b: np.ndarray, first: np.ndarray,
              last: np.ndarray, words: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(a.view(np.int64)),
             pa.array(b.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
             pa.array(np.full(len(row), words))], ["key", "row", "a", "b", "first", "last", "words"])

    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(windows, f"key {kind}, row long, a long, b long, first int, last int, words boolean")


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each span, which one number holds; those that overlap
    become one."""
    if not len(spans):
        return []
    spans = np.sort(spans)
    first, reached = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.flatnonzero(first[1:] > reached[:-1]) + 1
    return list(zip(first[np.append(0, new)].tolist(), reached[np.append(new, len(spans)) - 1].tolist()))


def _cut(text: str, lines: np.ndarray, words: np.ndarray) -> tuple[str, int]:
    """``text`` without the given lines and the given bytes, and how many
    lines went: also those of which the bytes leave nothing but blanks."""
    gone = {i for first, last in _merged(lines) for i in range(first, last + 1)}
    spans = _merged(words)
    kept, start, n = [], 0, 0
    body = text.encode().split(b"\n")
    for i, line in enumerate(body):
        end = start + len(line)
        while n < len(spans) and spans[n][1] < start:
            n += 1
        parts, at, k = [], start, n
        while k < len(spans) and spans[k][0] <= end:
            parts.append(line[at - start:max(at, spans[k][0]) - start])
            at = min(end, spans[k][1])
            # The blanks after a passage go with it.
            at = end - len(line[at - start:].lstrip())
            k += 1
        rest = b"".join([*parts, line[at - start:]])
        if i not in gone and (k == n or rest.strip()):
            kept.append(rest)
        start = end + 1
    return b"\n".join(kept).decode(), len(body) - len(kept)


def _shorter(text: Column, lines: Column, words: Column) -> Column:
    """``_cut`` for each row; a null text stays null."""
    kind = pa.struct([("text", pa.string()), ("removed", pa.int64())])

    def some(texts: pa.Array, lines: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else dict(zip(
            ("text", "removed"), _cut(t.as_py(), a.values.to_numpy(), b.values.to_numpy())))
            for t, a, b in zip(texts, lines, words)], kind)

    def cut(texts: pa.Array, lines: pa.Array, words: pa.Array) -> pa.Array:
        # A worker keeps the room that its Python objects took.
        parts = [some(*(c[at:at + AT_ONCE] for c in (texts, lines, words))) for at in range(0, max(1, len(texts)), AT_ONCE)]
        give_back()
        return pa.concat_arrays(parts)

    # Else a filter on the shorter text would cut every text again.
    return F.arrow_udf(cut, "text string, removed long").asNondeterministic()(text, lines, words)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, and ``lines`` and
    ``removed_lines``, how many lines it had and lost (columns of these names
    are replaced).

    The first occurrence is the one in the row with the smallest ``key``, then
    the highest up.  Lines are compared without white space at their ends, and
    blank lines belong to no window; those inside a removed passage go with
    it.  Words are compared with A-Z lower-cased and any white space character
    equal to any other, so line breaks may differ; a line that loses only some
    of its words is not a removed one.  A text with neither three lines that
    aren't blank nor fifty words stays as it is, as do null and empty texts.
    A passage that overlaps its own repeat keeps its first period: of a word sixty
    times in a row one stays.  Rows equal in key and text are one document delivered twice: they get equal
    results.  A null key comes first.
    """
    docs = without(docs, "lines", "removed_lines")
    own = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    texts = docs.select(F.col(f"`{key}`").alias("key"), own.alias("row"), F.col(f"`{text}`").alias("text"))
    copies = _copies(texts)
    folder = run_folder(docs.sparkSession, "covered-passages")
    # Windows take nearly as much room as the texts.
    with scratch_folder(docs.sparkSession, "shared-windows") as windows:
        _shared_windows(texts, copies).write.parquet(windows)
        seen = docs.sparkSession.read.parquet(windows)
        place = F.struct("key", "row", "first")
        repeated = seen.groupBy("a", "b", "words").agg(F.min(place).alias("kept"), F.max(place).alias("other")).filter(
            "kept <> other").select("a", "b", "words", "kept")
        later = seen.join(repeated, ["a", "b", "words"]).filter(
            ~(F.col("row").eqNullSafe(F.col("kept.row")) & (F.col("first") == F.col("kept.first"))))
        span = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
        later = later.select("row", "first", "last", "words").unionByName(copies.withColumn("words", F.lit(True)))
        later.groupBy("row").agg(
            F.collect_set(F.when(~F.col("words"), span)).alias("__lines"),
            F.collect_set(F.when(F.col("words"), span)).alias("__words")).withColumnRenamed("row", "__row").write.parquet(folder)
    covered = docs.sparkSession.read.parquet(folder)

    # Only rows that may lose text move to where their passages are.  They always
    # move: joined in place, each task would need two Python workers at once.
    marks = docs.sparkSession.sparkContext.broadcast(_marks(covered.select(F.col("__row").alias("hash"))))
    may_lose = F.arrow_udf(lambda row: pa.array(_marked(marks.value, row.to_numpy())), "boolean")("__own")
    docs = docs.withColumn("__own", own)
    cut = docs.filter(may_lose).join(covered.hint("merge"), F.col("__own") == F.col("__row"), "left").withColumn(
        "__cut", _shorter(F.when(F.col("__row").isNotNull(), F.col(f"`{text}`")), F.col("__lines"), F.col("__words")))
    body = F.col(f"`{text}`")
    total = F.when(body.isNull(), 0).otherwise(F.octet_length(body) - F.octet_length(F.replace(body, F.lit("\n"), F.lit(""))) + 1)

    def result(rows: DataFrame, shorter: Column, removed: Column) -> DataFrame:
        return rows.select(*[shorter.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "__own"],
                           total.cast("long").alias("lines"), removed.cast("long").alias("removed_lines"))

    return result(docs.filter(~may_lose), body, F.lit(0)).unionAll(result(
        cut, F.when(F.col("__row").isNotNull(), F.col("__cut.text")).otherwise(body), F.coalesce("__cut.removed", F.lit(0))))

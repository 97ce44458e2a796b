"""Ranked search: for each query the documents with the highest scores.

Documents are indexed in blocks.  A block's posting lists say which of its
documents hold a term and how much each contributes to a score, its impact.  A
range-maximum sparse table over the lists answers at once which document in any
interval has the highest impact of a term.  The sum of these maxima over a query's
terms is a bound: no document of the interval scores higher.

A search starts with the whole block as one interval and always takes those
with the highest bounds.  An interval is split at the document with the largest
impact in it, which is scored; short intervals are scored outright.  The search
ends when no bound can beat the best documents found, so the result is exact.

A document of ``n`` terms, ``N`` documents with ``L`` terms in all, and a term in
``df`` of them make these integers (``//`` rounds down):

    weight     floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm       25 + 75 * n * N // L
    impact     1000000000 * tf // (1000 * tf + 8 * norm)

A score is the sum of weight times impact over the query's terms, each as often
as the query has it.  Terms are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, scan_words
from quarry.workspace import run_folder

# Text and documents in a block of the index.
BLOCK_BYTES = 16 << 20
BLOCK_DOCS = 1 << 15
# Terms of the queries that are sent to every task at a time, and queries whose
# intervals are held at a time.
QUERY_TERMS = 1 << 20
QUERIES = 256
# Intervals that each query takes at a time, and the length scored outright.
TAKEN = 4
SHORT = 32
BITMAP_BITS = 24
NO_KEY = -(1 << 63)

_INDEX = ("keys binary, sizes binary, terms array<long>, df array<long>, docs binary, tf binary, "
          "n_docs long, n_words long")


def _bit(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _index_block(keys: np.ndarray, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray) -> tuple:
    """A row of ``_INDEX`` from documents' keys and numbers of words, and each
    word's document and hash.  Documents are put in order of length, since equal
    lengths have like impacts, and then of their keys."""
    order = np.lexsort((keys, sizes))
    place = np.empty(len(order), dtype=np.uint16)
    place[order] = np.arange(len(order))
    docs = place[docs]
    by_doc = np.argsort(docs, kind="stable")
    by_term = by_doc[np.argsort(terms[by_doc], kind="stable")]
    docs, terms = docs[by_term], terms[by_term]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    tf = np.diff(np.append(at, len(docs))).astype(np.uint32)
    names, df = np.unique(terms[at], return_counts=True)
    return (keys[order].tobytes(), sizes[order].astype(np.int64).tobytes(), names.view(np.int64), df,
            docs[at].tobytes(), tf.tobytes(), int(np.count_nonzero(sizes)), int(sizes.sum()))


def _index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The index of ``docs`` (key and text) for the terms whose bits are in
    ``wanted``; other words only count towards lengths."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], [], []]
        count = size = 0

        def finished() -> pa.RecordBatch:
            row = _index_block(*(np.concatenate(h) for h in held))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (
                pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(),
                pa.int64(), pa.int64()))], [c.split()[0] for c in _INDEX.split(", ")])

        for batch in batches:
            keys = batch.column(0).fill_null(NO_KEY).to_numpy()
            for words in scan_words(batch.column(1), ALPHANUMERIC):
                hashes = words.hashes()
                for first in range(0, len(words.counts), BLOCK_DOCS):
                    rows = slice(first, min(first + BLOCK_DOCS, len(words.counts)))
                    n = rows.stop - rows.start
                    if count and (count + n > BLOCK_DOCS or size > BLOCK_BYTES):
                        yield finished()
                        held, count, size = [[], [], [], []], 0, 0
                    a, b = np.searchsorted(words.row, [rows.start, rows.stop])
                    terms = hashes[a:b]
                    bit = _bit(terms)
                    kept = ((shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
                    for part, new in zip(held, (
                            keys[words.first:][rows], words.counts[rows],
                            words.row[a:b][kept] - rows.start + count, terms[kept])):
                        part.append(new)
                    count, size = count + n, size + len(words.data)
        if count:
            yield finished()

    folder = run_folder(docs.sparkSession, "search-index")
    docs.mapInArrow(blocks, _INDEX).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Queries:
    """Some queries: ``row`` names each; ``query``, ``term`` (a position in the
    sorted hashes ``terms``) and ``weight``, a term's weight times how often the
    query has it, are parallel and in the order of queries."""

    row: np.ndarray
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def some(self, first: int, last: int) -> Queries:
        a, b = np.searchsorted(self.query, [first, last])
        return Queries(self.row[first:last], self.terms, self.query[a:b] - first, self.term[a:b], self.weight[a:b])


class Best:
    """The best ``k`` documents of each query so far, by score and then key."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.query = k, np.zeros(0, np.int64)
        self.score, self.key = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, NO_KEY)

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        query, score, key = (np.concatenate(p) for p in (
            (self.query, query), (self.score, score), (self.key, key)))
        order = np.lexsort((key, -score, query))
        query, score, key = query[order], score[order], key[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.score, self.key = query[kept], score[kept], key[kept]
        full = rank == self.k - 1
        self.least[query[full]], self.last[query[full]] = score[full], key[full]

    def beaten(self, query: np.ndarray, score: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Whether a document of that score and key would be among the best."""
        return (score > self.least[query]) | ((score == self.least[query]) & (key < self.last[query]))


class RangeMaximum:
    """Positions of the largest value in any range of an array."""

    def __init__(self, values: np.ndarray, longest: int) -> None:
        self.values, self.levels = values, [np.arange(len(values), dtype=np.int32)]
        while 2 << (len(self.levels) - 1) <= longest:
            below, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(self._larger(below[:-step], below[step:]))
        self.starts = np.cumsum([0, *map(len, self.levels)])
        self.table = np.concatenate(self.levels)

    def _larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.values[a] >= self.values[b], a, b)

    def find(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """For ranges that aren't empty."""
        level = np.frexp((stop - start).astype(np.float64))[1] - 1
        base = self.starts[level]
        return self._larger(self.table[base + start], self.table[base + stop - (1 << level)])


class Block:
    """A block of the index, ready for searches."""

    def __init__(self, row: dict, documents: int, words: int) -> None:
        self.keys, sizes = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.terms, df = np.array(row["terms"], np.int64).view(np.uint64), np.array(row["df"], np.int64)
        self.docs = np.frombuffer(row["docs"], np.uint16).astype(np.int64)
        tf = np.frombuffer(row["tf"], np.uint32).astype(np.int64)
        norm = 25 + 75 * sizes * documents // max(1, words)
        self.impact = 1_000_000_000 * tf // (1000 * tf + 8 * norm[self.docs])
        self.bounds = np.concatenate([[0], np.cumsum(df)])
        # Posting lists end to end, in ascending order of list and document.
        self.order = np.repeat(np.arange(len(df)) * len(sizes), df) + self.docs
        self.highest = RangeMaximum(self.impact, int(df.max(initial=1)))
        self.first_key = RangeMaximum(-self.keys.astype(np.float64), len(self.keys))

    def search(self, queries: Queries, best: Best) -> None:
        """Adds this block's best documents to ``best``."""
        at = np.searchsorted(self.terms, queries.terms)
        there = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == queries.terms) if len(self.terms) else []
        place = np.full(len(queries.terms), -1)
        place[there] = at[there]
        held = (place[queries.term] >= 0) & (queries.weight > 0)
        query, found = queries.query[held], place[queries.term[held]]
        asked, owner = np.unique(query, return_inverse=True)
        open_ = _Intervals(asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(self.keys)),
                           owner, self.bounds[found], self.bounds[found + 1], queries.weight[held])
        bound, split = self._bounds(open_)
        while len(open_.query):
            # The most promising intervals of each query.
            order = np.lexsort((-bound, open_.query))
            rank = np.arange(len(order)) - np.searchsorted(open_.query[order], open_.query[order])
            taken = np.zeros(len(order), dtype=bool)
            taken[order[rank < TAKEN]] = True
            now, cut = open_.only(taken), split[taken]
            short = now.stop - now.start <= SHORT
            left, middle, right = self._parts(now.only(~short), cut[~short])
            for ready in (now.only(short), middle):
                self._score(ready, best)
            new = left.joined(right)
            new_bound, new_split = self._bounds(new)
            open_, bound, split = open_.only(~taken).joined(new), np.concatenate(
                [bound[~taken], new_bound]), np.concatenate([split[~taken], new_split])
            lowest = self.keys[self.first_key.find(open_.start, open_.stop)]
            useful = best.beaten(open_.query, bound, lowest)
            open_, bound, split = open_.only(useful), bound[useful], split[useful]

    def _bounds(self, some: _Intervals) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's bound and the document with the largest impact."""
        top = self.highest.find(some.low, some.high)
        impact = some.weight * self.impact[top]
        first = np.searchsorted(some.owner, np.arange(len(some.query)))
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        most = np.flatnonzero(impact == np.maximum.reduceat(impact, first)[some.owner])
        split = np.zeros(len(first), np.int64)
        split[some.owner[most]] = self.docs[top[most]]
        return np.add.reduceat(impact, first), split

    def _parts(self, some: _Intervals, split: np.ndarray) -> tuple[_Intervals, _Intervals, _Intervals]:
        """What lies before, at and behind the documents ``split``."""
        doc = split[some.owner]
        cut = np.searchsorted(self.order, self.order[some.low] - self.docs[some.low] + doc)
        behind = cut + ((cut < some.high) & (self.docs[np.minimum(cut, len(self.docs) - 1)] == doc))
        return (some.between(some.start, split, some.low, cut), some.between(split, split + 1, cut, behind),
                some.between(split + 1, some.stop, behind, some.high))

    def _score(self, some: _Intervals, best: Best) -> None:
        """Scores every document of the intervals."""
        size = some.stop - some.start
        base = np.cumsum(size) - size
        n = some.high - some.low
        posting = np.repeat(some.low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        slot = np.repeat((base - some.start)[some.owner], n) + self.docs[posting]
        score = np.zeros(size.sum(), np.int64)
        np.add.at(score, slot, np.repeat(some.weight, n) * self.impact[posting])
        query, key = np.repeat(some.query, size), self.keys[np.repeat(some.start - base, size) + np.arange(len(score))]
        good = best.beaten(query, score, key)
        best.add(query[good], score[good], key[good])


@dataclass
class _Intervals:
    """Intervals of documents from ``start`` to before ``stop``, each for a
    ``query``.  ``owner``, in ascending order, is the interval of each range of
    postings from ``low`` to before ``high``; none of the ranges is empty."""

    query: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    def only(self, chosen: np.ndarray) -> _Intervals:
        ranges = chosen[self.owner]
        number = np.cumsum(chosen) - 1
        return _Intervals(self.query[chosen], self.start[chosen], self.stop[chosen], number[self.owner[ranges]],
                          self.low[ranges], self.high[ranges], self.weight[ranges])

    def joined(self, other: _Intervals) -> _Intervals:
        return _Intervals(*(np.concatenate([a, b]) for a, b in (
            (self.query, other.query), (self.start, other.start), (self.stop, other.stop),
            (self.owner, other.owner + len(self.query)), (self.low, other.low), (self.high, other.high),
            (self.weight, other.weight))))

    def between(self, start: np.ndarray, stop: np.ndarray, low: np.ndarray, high: np.ndarray) -> _Intervals:
        """The same with other bounds, without what is empty then."""
        held = high > low
        some = np.zeros(len(self.query), dtype=bool)
        some[self.owner[held]] = True
        number = np.cumsum(some) - 1
        return _Intervals(self.query[some], start[some], stop[some], number[self.owner[held]],
                          low[held], high[held], self.weight[held])


def _query_terms(queries: DataFrame) -> DataFrame:
    """``queries`` (key and text) as ``item``, a unique ``row`` and ``terms``, the
    hashes of all terms in the text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan_words(batch.column(1), ALPHANUMERIC):
                ends = pa.array(np.cumsum([0, *words.counts]), pa.int64())
                terms = pa.LargeListArray.from_arrays(ends, pa.array(words.hashes().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.first:words.first + len(words.counts)], terms.cast(pa.list_(pa.int64()))],
                    ["item", "terms"])

    folder = run_folder(queries.sparkSession, "search-queries")
    queries.mapInArrow(split, f"item {queries.dtypes[0][1]}, terms array<long>").select(
        "item", "terms", F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    return queries.sparkSession.read.parquet(folder)


def _bitmap(terms: DataFrame) -> np.ndarray:
    """The bits of all queries' terms: a filter of fixed size, fetched in pieces
    of 4 KB.  If it fills up, the index grows and results stay the same."""
    bit = F.shiftrightunsigned("term", 64 - BITMAP_BITS)
    pieces = terms.groupBy(F.shiftright(bit, 15).alias("piece")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    for p in pieces:
        out[p.piece * 4096:(p.piece + 1) * 4096] = np.frombuffer(p.bits, dtype=np.uint8)
    return out


def _weighted(queries: DataFrame, counts: DataFrame, documents: int) -> Queries:
    """Queries ready for searches; ``counts`` has each term's ``df``."""
    asked = queries.select("row", "terms").toArrow()
    lists = asked["terms"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    query = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    terms, term = np.unique(hashes, return_inverse=True)
    found = queries.select(F.explode("terms").alias("term")).distinct().join(counts, "term").toArrow()
    df = np.zeros(len(terms), np.int64)
    df[np.searchsorted(terms, found["term"].to_numpy().view(np.uint64))] = found["df"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    pair, times = np.unique(query * len(terms) + term, return_counts=True)
    query, term = np.divmod(pair, max(1, len(terms)))
    return Queries(asked["row"].to_numpy(), terms, query, term, weight[term] * times)


def _found(index: DataFrame, queries: Queries, documents: int, words: int, k: int) -> DataFrame:
    """The best ``k`` documents of each query among those that a task indexed."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = shared.value
        firsts = range(0, len(every.row), QUERIES)
        parts = [every.some(a, min(a + QUERIES, len(every.row))) for a in firsts]
        best = [Best(len(p.row), k) for p in parts]
        for batch in batches:
            for i in range(len(batch)):
                block = Block({n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns)}, documents, words)
                for part, so_far in zip(parts, best):
                    block.search(part, so_far)
        for part, so_far in zip(parts, best):
            yield pa.RecordBatch.from_arrays([
                pa.array(part.row[so_far.query]), pa.array(so_far.key, mask=so_far.key == NO_KEY),
                pa.array(so_far.score)], ["row", "key", "score"])

    return index.mapInArrow(search, "row long, key long, score long")


def search_texts(
    docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """For each row of ``queries`` its ``k`` highest-scoring documents, those
    with a score above 0: the query's key as ``item``, ``rank`` from 1, the
    document's key and ``score``.  Equal scores go by ascending key, which is
    integral; null comes first.

    A text that is null or has no terms finds nothing and isn't found.  Rows with
    equal keys are apart, on both sides.  Terms are runs of letters, digits and
    characters beyond ASCII, and only A-Z are lower-cased.
    """
    asked = _query_terms(queries.select(F.col(f"`{query_key}`"), F.col(f"`{query_text}`").cast("string").alias("text")))
    index = _index(docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text")),
                   _bitmap(asked.select(F.explode("terms").alias("term"))))
    documents, words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    counts = index.select(F.inline(F.arrays_zip("terms", "df"))).groupBy(F.col("terms").alias("term")).agg(
        F.sum("df").alias("df"))
    # Queries are searched for in groups of bounded size, each in all blocks.
    groups = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS))
    found = None
    for group in range(groups):
        some = asked.filter(F.pmod(F.xxhash64("row"), F.lit(groups)) == group)
        part = _found(index, _weighted(some, counts, documents or 0), documents or 0, words or 0, k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("row", "item"), "row").select("item", "rank", F.col("key").alias(key), "score")

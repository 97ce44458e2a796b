"""Log-probability of documents under an n-gram model of the corpus.

The model is a weighted backoff automaton.  Its states are the n-grams seen in
training, each with an arc for every word that followed and a failure arc to
the state without its oldest word.  Smoothing gives the arcs their weights:

    P(w | h) = (count(h w) + K * P(w | h without its oldest word)) / (count(h) + K)

so the failure arc of h weighs K / (count(h) + K), and 1 where h was never
seen.  Without a history, P(w) = (count(w) + 0.1) / (N + 0.1 * (V + 1)).  A text
is read once from left to right; its end is a token, and the history before its
first word is that end.

The model grows with the corpus, so no task holds it.  Documents are dealt into
blocks; a block asks for the counts of just the n-grams that its own texts can
meet, in sorted order, and gets back counts alone.  The same exchange adds up
the training counts.  A block's part of the automaton is then complete for its
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SPACED, grams, mixed, scan_words

ORDER = 2
STRENGTH = 500.0
ADDED = 0.1
BLOCK_BYTES = 8 << 20
# Bytes of a key that are sent; the part it belongs to tells the first bits.
KEY_BYTES = 6
# The token after a text's last word.
END = np.uint64(0x5851F42D4C957F2D)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' word hashes in a row with an end before the first and after
    each, and the places of those after."""
    parts, counts = [], []
    for words in scan_words(texts, SPACED):
        parts.append(words.hashes())
        counts.append(words.counts)
    sizes = np.concatenate(counts) + 1 if counts else np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    out = np.full(int(sizes.sum()) + 1, END, dtype=np.uint64)
    inside = np.ones(len(out), dtype=bool)
    inside[0], inside[ends] = False, False
    out[inside] = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return out, ends


class _Block:
    """The n-grams of a block's texts: ``keys`` sorted and different, and for
    each length the key of the n-gram that ends at each token."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        tokens, self.ends = _sequence(texts)
        size = len(tokens)
        starts = np.concatenate([[0], self.ends[:-1]]) if len(self.ends) else np.zeros(0, np.int64)
        self.row = np.repeat(np.arange(len(self.ends)), self.ends - starts)
        # Tokens of the own text before each token, its leading end included.
        self.past = np.arange(1, size) - starts[self.row]
        found = [mixed(tokens)] + [grams(tokens, n) for n in range(2, order + 1)]
        self.keys, index = np.unique(np.concatenate(found), return_inverse=True)
        self.at = np.split(index, np.cumsum([len(f) for f in found])[:-1])

    def training_counts(self, training: np.ndarray) -> np.ndarray:
        """How often each key occurs in training texts."""
        out = np.zeros(len(self.keys), dtype=np.int64)
        for n, at in enumerate(self.at):
            # The leading end is no token; longer n-grams end where token n does.
            own = at[1:] if n == 0 else at
            tail = slice(max(0, n - 1), None)
            use = training[self.row[tail]] & (self.past[tail] >= n)
            out += np.bincount(own[use], minlength=len(out))
        return out

    def log_probabilities(self, counts: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its count, its probability without a history and
        that of the automaton, both as log10."""
        seen = counts[self.at[0]]
        base = (seen[1:] + ADDED) / (tokens + ADDED * (words + 1))
        chance = base.copy()
        for n in range(1, len(self.at)):
            history = seen if n == 1 else np.concatenate([np.zeros(n - 1, np.int64), counts[self.at[n - 1]]])
            together = np.concatenate([np.zeros(n - 1, np.int64), counts[self.at[n]]])
            longer = (together + STRENGTH * chance) / (history[:-1] + STRENGTH)
            chance = np.where(self.past >= n, longer, chance)
        return seen[1:], np.log10(base), np.log10(chance)


def _edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit keys begins."""
    limits = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])


def _sent_keys(keys: np.ndarray, part: int, parts: int) -> bytes:
    """Sorted keys of one part, each cut to ``KEY_BYTES`` from the first bit
    that they don't share."""
    keys = (keys - np.uint64((part << 64) // parts)) << np.uint64((parts - 1).bit_length() - 1 if parts > 1 else 0)
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _received_keys(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEY_BYTES, 8), dtype=np.uint8)
    out[:, 8 - KEY_BYTES:] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return out.view(">u8").ravel().astype(np.uint64)


def _sent_counts(counts: np.ndarray) -> bytes:
    """Byte by byte: all lowest ones first.  The others are nearly all zero,
    which Spark's compression takes down to nothing."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _received_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def _corpus_size(training: DataFrame) -> tuple[int, int]:
    """Tokens in the training texts, ends included, and different ones."""
    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ends = _sequence(batch.column(0))
            value, count = np.unique(tokens[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(count)], ["h", "n"])

    words = training.mapInArrow(different, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    n, v = words.agg(F.sum("n"), F.count("*")).first()
    return n or 0, v


def score_documents(
    docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", order: int = ORDER,
) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``training``, ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` and ``score``, the log10 probabilities of the whole text
    without histories and under the automaton.

    The model learns from rows where ``training`` holds.  Words are parted by
    ASCII white space, with A-Z lower-cased.  Null and empty texts are an end
    alone.  Rows with null or repeated keys are scored like others.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    tokens, words = _corpus_size(rows.filter("training").select("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        block = _Block(table["text"].combine_chunks(), order)
        counts = block.training_counts(table["training"].to_numpy())
        cuts = _edges(block.keys, blocks).tolist()
        return pa.table({
            "part": pa.array(range(blocks), pa.int32()), "block": pa.array([table["block"][0].as_py()] * blocks, pa.int32()),
            "keys": pa.array([_sent_keys(block.keys[a:b], i, blocks) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                             pa.binary()),
            "counts": pa.array([_sent_counts(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        keys = [_received_keys(k.as_py()) for k in table["keys"]]
        counts = np.concatenate([_received_counts(c.as_py()) for c in table["counts"]])
        different, index = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(index, weights=counts, minlength=len(different)).astype(np.int64)[index]
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        return pa.table({"part": table["part"], "block": table["block"],
                         "totals": pa.array([_sent_counts(total[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts["text"].combine_chunks(), order)
        answers = answers.sort_by("part")
        counts = np.concatenate([_received_counts(t.as_py()) for t in answers["totals"]])
        seen, base, own = block.log_probabilities(counts, tokens, words)
        n = len(block.ends)
        add = lambda x: np.bincount(block.row, weights=x, minlength=n)
        return pa.table({
            "key": texts["key"], "training": texts["training"], "n_tokens": add(np.ones(len(seen))).astype(np.int64),
            "n_known": add(seen > 0).astype(np.int64), "train_tokens": np.full(n, tokens, np.int64),
            "base_score": add(base), "score": add(own)})

    asked = dealt.groupBy("block").applyInArrow(ask, "part int, block int, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(add_up, "part int, block int, totals binary")
    kind = dict(rows.dtypes)["key"]
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, f"key {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double").withColumnRenamed("key", key)

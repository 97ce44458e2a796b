"""Toxicity of documents from a lexicon that also catches misspelled terms.

The lexicon holds word stems that labelled toxic documents share and others
lack.  Its trie is intersected with the Levenshtein automaton for one edit; the
result is one table of transitions, with which all different words of a block
are read at once, letter by letter.  A term matches every word that it starts.

Some stems start harmless words too, and only several different words with them
tell.  These repeated terms count by how many of a text's words they make up.

Where a term stands decides what it counts as: one between an opening and a
closing quotation mark is a quotation, and so is one whose neighbouring words
are those of labelled harmless documents that report such terms; any other is
the writer's own.  A logistic function of the counts of
own, misspelled, quoted and repeated terms gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.sharding import without
from quarry.llm.words import ALPHANUMERIC, scan_words, text_buffers
from quarry.workspace import run_folder

# The model learns from about so many labelled documents, or all if fewer.
SAMPLE = 20_000
SHORTEST, LONGEST = 3, 12
# Terms this short are matched without edits.
EXACT_BELOW = 5
LEAST_DOCS = 5
# One hash alone may be that of a word which unrelated documents share.
SKETCH = 4
# How much more frequent a term is in toxic documents, at least.
LEAST_RATIO = 20.0
QUOTES = ('"', "“", "”", "„", "«", "»")
# So many words on each side are a term's context.
NEAR = 5
NONE, EDITED, EXACT, REPEATED = 0, 1, 2, 3


@dataclass
class Automaton:
    """``steps[state, symbol]`` is the next state; ``found[state]`` tells
    whether a term ends there, and whether with an edit.  Symbol 0 is any
    letter that no term has."""

    letters: np.ndarray
    steps: np.ndarray
    found: np.ndarray

    def match(self, words: list[str]) -> np.ndarray:
        """``EXACT``, ``EDITED`` or ``NONE`` for each word: whether a term, or
        one with a letter changed, added, left out, starts it."""
        width = LONGEST + 1
        codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        symbols = np.where(self.letters[at] == codes, at + 1, 0)
        state, best = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int8)
        for i in range(width):
            going = codes[:, i] != 0
            state = np.where(going, self.steps[state, symbols[:, i]], state)
            best = np.maximum(best, self.found[state])
        return best


def build_automaton(terms: list[str]) -> Automaton:
    """The terms' trie intersected with the automaton of one edit, made
    deterministic.  A state is a set of (trie node, edits so far)."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, bool] = {}
    for term in terms:
        node = 0
        for letter in term:
            if letter not in children[node]:
                children.append({})
                children[node][letter] = len(children) - 1
            node = children[node][letter]
        ends[node] = len(term) >= EXACT_BELOW
    letters = sorted({c for t in terms for c in t}) or ["a"]

    def closed(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds what a left-out letter reaches."""
        skipped = {(child, 1) for node, edits in state if not edits for child in children[node].values()}
        return frozenset(state | {s for s in skipped if (s[0], 0) not in state})

    def after(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
        out = {(children[node][letter], edits) for node, edits in state if letter in children[node]}
        for node, edits in state:
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for child in children[node].values())
        return closed(out)

    first = closed({(0, 0)})
    number, queue, steps, found = {first: 0}, [first], [], []
    for state in queue:
        row = []
        other = after(state, None)
        here = {letter for node, _ in state for letter in children[node]}
        for letter in [None, *letters]:
            following = after(state, letter) if letter in here else other
            if following not in number:
                number[following] = len(queue)
                queue.append(following)
            row.append(number[following])
        steps.append(row)
        found.append(max([EXACT if not edits else EDITED if ends[node] else NONE
                          for node, edits in state if node in ends], default=NONE))
    return Automaton(np.array([ord(c) for c in letters], np.uint32), np.array(steps), np.array(found, np.int8))


@dataclass
class ToxicityModel:
    """``harmless``: hashes of words within an edit of a term that documents
    without toxicity use.  ``weights``: those of the features, the intercept first.
    ``context``: sorted hashes of words near terms, and ``speaks`` how much each
    speaks for a report; with ``prior`` a sum above 0 makes the term one.
    ``repeated`` finds the terms that tell when a text has several."""

    terms: list[str]
    automaton: Automaton
    repeated: Automaton
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 5.0, 0.0, 0.0, 0.0]))
    harmless: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    context: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    speaks: np.ndarray = field(default_factory=lambda: np.zeros(1))
    prior: float = -1.0

    def reported(self, near: np.ndarray) -> np.ndarray:
        """Whether the words around each term make it a report."""
        at = np.minimum(np.searchsorted(self.context, near), len(self.context) - 1)
        return self.prior + np.where(self.context[at] == near, self.speaks[at], 0).sum(axis=1) > 0

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text its own, misspelled and quoted terms; the row and
        hash of each misspelled one; the row and context of each term
        outside quotation marks; and for each text how many of 100 words are
        different words with repeated terms, after the first."""
        out = np.zeros((len(texts), 3), dtype=np.int64)
        dense = np.zeros(len(texts))
        _, offsets = text_buffers(texts)
        rows, hashes, near_rows, contexts = [], [], [], []
        for words in scan_words(texts, ALPHANUMERIC):
            long = np.flatnonzero(words.ends - words.starts >= SHORTEST)
            if not len(long):
                continue
            every = words.hashes()
            value = every[long]
            different, first, index = np.unique(value, return_index=True, return_inverse=True)
            data, at = words.data.tobytes(), long[first]
            spelled = [data[s:e].decode("utf-8", "replace").lower() for s, e in zip(
                words.starts[at].tolist(), words.ends[at].tolist())]
            kind = self.automaton.match(spelled)
            kind[(kind == EDITED) & np.isin(different, self.harmless)] = NONE
            kind[(kind != EXACT) & (self.repeated.match(spelled) == EXACT)] = REPEATED
            hit = np.flatnonzero(kind[index])
            if not len(hit):
                continue
            place, kind = long[hit], kind[index[hit]]
            quoted = _quoted(
                words.raw, offsets[words.first:words.first + len(words.counts)] - offsets[words.first], words.starts[place])
            row = words.first + words.row[place]
            near = _around(words.row, every, place)
            alone = kind != REPEATED
            near_rows.append(row[~quoted & alone])
            contexts.append(near[~quoted & alone])
            quoted |= self.reported(near)
            np.add.at(out, (row[alone], np.where(quoted, 2, np.where(kind == EXACT, 0, 1))[alone]), 1)
            several = np.unique(np.column_stack([words.row[place], index[hit]])[~quoted & ~alone], axis=0)[:, 0]
            found = np.bincount(several, minlength=len(words.counts))
            dense[words.first:words.first + len(found)] = 100 * np.maximum(found - 1, 0) / np.maximum(words.counts, 1)
            edited = kind == EDITED
            rows.append(row[edited])
            hashes.append(value[hit][edited])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        near = np.concatenate(contexts) if contexts else np.zeros((0, 2 * NEAR + 1), np.uint64)
        return out, join(rows, np.int64), join(hashes, np.uint64), join(near_rows, np.int64), near, dense

    def score(self, texts: pa.Array) -> np.ndarray:
        counts, *_, dense = self.counts(texts)
        return 1 / (1 + np.exp(-_features(counts, dense) @ self.weights))


def _around(row: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hashes of the words near each place in the same row; 0 for the term
    itself and where there is none."""
    steps = np.arange(-NEAR, NEAR + 1)
    near = places[:, None] + steps
    at = np.clip(near, 0, len(row) - 1)
    return np.where((near == at) & (steps != 0) & (row[at] == row[places][:, None]), hashes[at], np.uint64(0))


def _quoted(raw: np.ndarray, begins: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether in its line the last quotation mark before each position opens
    and the next one closes.  A mark opens where a blank or nothing stands
    before it and a word after it, and closes where a word stands before it.
    Texts start at ``begins``."""
    text = raw.tobytes()
    found = sorted((i, len(q)) for q in map(str.encode, QUOTES) for i in _places(text, q))
    if not found:
        return np.zeros(len(positions), dtype=bool)
    edges = {*begins.tolist(), len(text)}
    opens = np.array([(i in edges or text[i - 1] in b" \t\r\n([") and i + n not in edges and text[i + n] not in b" \t\r\n"
                      for i, n in found])
    closes = np.array([i not in edges and text[i - 1] not in b" \t\r\n([" for i, _ in found])
    marks = np.array([i for i, _ in found])
    breaks = np.union1d(np.flatnonzero(raw == ord("\n")), begins)
    line = lambda at: np.searchsorted(breaks, at, side="right")
    after = np.searchsorted(marks, positions)
    before, following = np.maximum(after - 1, 0), np.minimum(after, len(marks) - 1)
    return ((after > 0) & (after < len(marks)) & opens[before] & closes[following]
            & (line(marks[before]) == line(positions)) & (line(marks[following]) == line(positions)))


def _places(text: bytes, mark: bytes) -> Iterator[int]:
    at = text.find(mark)
    while at >= 0:
        yield at
        at = text.find(mark, at + 1)


def _features(counts: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """A misspelled term counts like a correct one, less what its own weight
    takes away: without evidence, nothing."""
    own, edited, quoted = np.log1p(np.column_stack([counts[:, 0] + counts[:, 1], counts[:, 1:]])).T
    return np.column_stack([np.ones(len(counts)), own, edited, quoted, np.log1p(dense)])


def _stems(sample: DataFrame) -> DataFrame:
    """``stem`` with the numbers of toxic and other documents that have it, or
    where ``repeated`` holds, have several different words with it.
    Documents with the same ``SKETCH`` smallest word hashes, such as copies, count once."""
    words = F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(rf"[\p{{L}}\p{{N}}]{{{SHORTEST},}}"), F.lit(0)))
    docs = sample.select("label", words.alias("words")).withColumn(
        "sketch", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, SKETCH)).dropDuplicates(["sketch", "label"])
    stems = F.array_sort(F.flatten(F.transform("words", lambda w: F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.left(w, n)))))
    docs = docs.select("label", stems.alias("stems"))
    again = F.array_distinct(F.filter("stems", lambda s, i: (i > 0) & (s == F.get("stems", i - 1))))
    either = [F.transform(a, lambda s: F.struct(s.alias("stem"), F.lit(repeated).alias("repeated")))
              for a, repeated in ((F.array_distinct("stems"), False), (again, True))]
    return docs.select("label", F.inline(F.concat(*either))).groupBy("stem", "repeated").agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("other"))


def choose_terms(stems: dict[str, int]) -> list[str]:
    """Of stems typical of toxic documents, with how many of those have them,
    each as long as nearly all its documents allow; the most frequent first."""
    longer: dict[str, int] = {}
    for s, n in stems.items():
        longer[s[:-1]] = max(longer.get(s[:-1], 0), n)
    whole = {s for s, n in stems.items() if longer.get(s, 0) < 0.9 * n}
    terms = [s for s in whole if not any(s[:n] in whole for n in range(SHORTEST, len(s)))]
    return sorted(terms, key=lambda s: (-stems[s], s))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learns from ``docs`` whose ``key`` has a ``label`` (1: toxic) in
    ``labels``.  Three quarters of about ``SAMPLE`` of them give the lexicon,
    the others the weights.  A key labelled twice is toxic if either label says so.
    Without toxic documents there are no terms and every score is low."""
    labels = labels.select(F.col(key).alias("key"), "label").dropna().groupBy("key").agg(
        (F.max("label") > 0).alias("label"))
    share = min(1.0, SAMPLE / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    # At most about SAMPLE rows, which is what allows the broadcast.
    labels = labels.filter(drawn < int(share * 1_000_000)).withColumn(
        "quarter", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)))
    sample = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(labels), "key")
    first = sample.filter("quarter < 3")
    toxic, other = labels.filter("quarter < 3").agg(F.count_if("label"), F.count_if(~F.col("label"))).first()
    folder = run_folder(docs.sparkSession, "toxic-stems")
    _stems(first).filter(F.col("toxic") + F.col("other") >= LEAST_DOCS).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    # So many toxic documents that among all stems hardly one has them by chance.
    rate = (toxic + 1) / (toxic + other + 2)
    least = max(LEAST_DOCS, math.log(10 * max(1, counted.count())) / -math.log(rate))
    ratio = LEAST_RATIO * (toxic + 1) / (other + 1)
    counted = counted.filter((F.col("toxic") >= least) & (F.col("toxic") + 0.1 >= ratio * (F.col("other") + 0.1)))
    found = counted.collect()
    terms, repeated = (choose_terms({r.stem: r.toxic for r in found if r.repeated == kind}) for kind in (False, True))
    model = ToxicityModel(terms, build_automaton(terms), build_automaton(repeated))

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(model.counts(batch.column(0))[2]).view(np.int64))], ["h"])

    used = first.filter(~F.col("label")).select("text").mapInArrow(harmless, "h long").distinct().collect()
    model.harmless = np.sort(np.array([r.h for r in used], dtype=np.int64).view(np.uint64))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, near = model.counts(batch.column(0))[3:5]
            pairs = np.unique(np.column_stack([np.repeat(row, near.shape[1]).astype(np.uint64), near.ravel()]), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 1].astype(np.int64)),
                 batch.column(1).take(pa.array(pairs[:, 0].astype(np.int64)))], ["h", "label"])

    # The term itself has hash 0, so that row counts the documents with terms.
    near = {r.h: (r.toxic, r.other) for r in first.select("text", "label").mapInArrow(
        contexts, "h long, label boolean").groupBy("h").agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("other")).filter(
        (F.col("h") == 0) | (F.col("toxic") + F.col("other") >= LEAST_DOCS)).collect()}
    toxic, other = near.pop(0, (0, 0))
    if other >= LEAST_DOCS and near:
        hashes = np.array(list(near), dtype=np.int64).view(np.uint64)
        seen, order = np.array(list(near.values()), dtype=np.float64), np.argsort(hashes)
        speaks = np.log((seen[:, 1] + 0.5) / (other + 1)) - np.log((seen[:, 0] + 0.5) / (toxic + 1))
        model.context, model.speaks = hashes[order], speaks[order]
        model.prior = math.log((other + 1) / (toxic + 1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *_, dense = model.counts(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, counts.T), pa.array(dense), batch.column(1)], ["own", "edited", "quoted", "dense", "label"])

    rows = sample.filter("quarter = 3").select("text", "label").mapInArrow(
        features, "own long, edited long, quoted long, dense double, label boolean").groupBy(
        "own", "edited", "quoted", "dense", "label").count().collect()
    if rows:
        table = np.array([tuple(r) for r in rows], dtype=np.float64)
        model.weights = _fit(_features(table[:, :3], table[:, 3]), table[:, 4], table[:, 5])
    return model


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a weak pull to zero.  No
    kind of term speaks against toxicity."""
    w, pull = np.zeros(x.shape[1]), np.diag([0.01, *[0.1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - pull @ w
        w = w + np.clip(np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + pull, slope), -2, 2)
    own = max(0.0, w[1])
    return np.array([w[0], own, np.clip(w[2], -own, 0), max(0.0, w[3]), max(0.0, w[4])])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1 (a column of that name is
    replaced).  Null and empty texts have no terms and so the lowest score."""
    docs = without(docs, "toxicity")
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = shared.value.score(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))

"""Words of many texts at once, as numpy arrays.

A word is a run of bytes that a 256-entry table keeps (the table also folds
A-Z).  Texts are handled in blocks of a quarter of a megabyte, so memory doesn't
depend on how many texts a task has; a longer text is a block of its own.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on a block takes some 40 times its size, and a worker keeps part of that.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64
NULL = 0xFF


def give_back() -> None:
    """Returns freed memory to the system.  Arrow and the C library keep it
    otherwise, and a Python worker lives through many stages beside the JVM."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has and needs this.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim is not None:
        trim(0)


def _table(separators: str) -> np.ndarray:
    """Bytes as themselves, A-Z lower-cased, ``separators`` as 0 and a null
    byte as ``NULL``, which UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = NULL
    table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in separators]] = 0
    return table


# Words parted by ASCII white space.
SPACED = _table(" \t\n\v\f\r")
# Lines, just as they are.
LINES = np.arange(256, dtype=np.uint8)
LINES[[0, ord("\n")]] = NULL, 0
# Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = _table("".join(map(chr, range(128))))
ALPHANUMERIC[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
ALPHANUMERIC[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
ALPHANUMERIC[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class Words:
    """The words of rows ``first`` to ``first + len(counts) - 1``.  ``row`` is
    a word's row within the block; ``starts`` and ``ends`` are byte positions
    in ``data``, the folded texts, and in ``raw``, the texts as they are."""

    first: int
    raw: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        return self._between(self.starts, self.ends)

    def spans(self, length: int) -> np.ndarray:
        """A hash of each run of ``length`` consecutive words with what parts
        them, by its first word."""
        return self._between(self.starts[:max(0, len(self.starts) - length + 1)], self.ends[length - 1:])

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(self.data)
        powers, inverse = _powers(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[self.data] * powers[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_kept: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse modulo 2 ** 64."""
    if not _kept or len(_kept[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _kept[:] = [np.cumprod(np.concatenate(
            [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)])) for base in (_BASE, pow(_BASE, -1, _WORD))]
    return _kept[0][:n], _kept[1][:n]


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, by its start."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = mixed(out + hashes[i:i + n] + np.uint64(i + 1))
    return out


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def scan_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of ``texts``, a block of rows at a time."""
    data, offsets = text_buffers(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(rows, max(first + 1, last))
        raw = data[offsets[first]:offsets[last]]
        block = table[raw]
        bounds = offsets[first:last + 1] - offsets[first]
        inside = block != 0
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edge = bounds[:-1][np.diff(bounds) > 0]
        begins[edge] = inside[edge]
        edge = edge[edge > 0] - 1
        stops[edge] = inside[edge]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        row = np.searchsorted(bounds, starts, side="right") - 1
        yield Words(first, raw, block, starts, ends, row, np.bincount(row, minlength=last - first))
        first = last
    give_back()

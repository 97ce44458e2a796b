"""Token ids of many texts with a public tokenizer file.

Tokenizers of the kinds used here never join characters across the start of a
run of white space.  So a text's ids are those of its pieces, cut before each
single space, and a corpus has far fewer different pieces than pieces: each is
encoded once by the tokenizers library and remembered.  A text in which white
space stands before a space is encoded whole.

What is remembered lies in arrays, not in Python objects: a piece takes about 40
bytes there.  Texts bring new words for a long time, and a small memory would
have them encoded again and again.

Most new pieces are a word of Latin letters with or without a mark behind it.
The library's splitting rules would keep such a word whole, so it goes straight
to the library's model, which takes a third of the time.
"""

from __future__ import annotations

import functools
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarry.llm.words import give_back

# White space in Unicode, and control characters that some consider such.
BEFORE_SPACE = (r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] ")
# Pieces that a worker remembers.
REMEMBERED = 1_000_000
# Python objects take more room: about 200 bytes for a piece.
AT_HAND = 50_000
SLICE_BYTES = 2 << 20
GATHERED = 1 << 19
MARKS = ".,;:!?%&$*#)"


def _byte_symbols() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as
    themselves, the others, in order, as the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def slices(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(reached // size, prepend=0)).tolist()
    return [(a, b) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _joined(ids: np.ndarray, ends: np.ndarray, more: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids in a row and where each piece's end, with those of more pieces."""
    sizes = np.fromiter(map(len, more), dtype=np.int64, count=len(more)) // 4
    return np.concatenate([ids, np.frombuffer(b"".join(more), "<u4")]), np.concatenate([ends, len(ids) + np.cumsum(sizes)])


class TextEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens; strings
    that name a special token are ordinary text."""

    def __init__(self, path: str) -> None:
        # Spark runs a task for each core; more threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # Pieces after a space, without it; all their ids in a row, and where each one's end.
        self.after_space = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(0, np.int64)
        self.symbols = _byte_symbols()
        # What stands for a space before a word: a symbol, or nothing.
        self.space = self.library.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        # Only for vocabularies that work as described above.
        probes = [" Probe", "Probe", " été", "Über", " a"]
        self.direct = self._straight(probes) == [
            _packed(self.library.encode(p, add_special_tokens=False).ids) for p in probes]
        # Reading the file takes more room than what it holds.
        give_back()

    def _straight(self, words: list[str]) -> list[bytes]:
        """Ids of single words of letters, from the library's model."""
        rule, tokenize, symbols = self.library.normalizer, self.library.model.tokenize, self.symbols
        plain = [w.removeprefix(" ") for w in words]
        if rule is not None:
            plain = rule.normalize_str(" ".join(plain)).split(" ")
        return [_packed([t.id for t in tokenize(
            (self.space if w[0] == " " else "") + (p if p.isascii() else p.encode().decode("latin-1").translate(symbols)))])
            for w, p in zip(words, plain)]

    def _learn(self, pieces: list[str]) -> None:
        """Adds the ids of new pieces to the known ones."""
        known, words, marked, others = self.known, {}, [], []
        for piece in pieces:
            word = piece.rstrip(MARKS)
            letters = word.removeprefix(" ")
            if self.direct and letters.isalpha() and (
                    letters.isascii() or max(letters) < "\u0250" and letters.lower().isalpha()):
                if word not in known:
                    words[word] = None
                if word != piece:
                    marked.append((piece, word, piece[len(word):]))
            else:
                others.append(piece)
        others += {marks for _, _, marks in marked if marks not in known}
        if words:
            known.update(zip(words, self._straight(list(words))))
        for at in range(0, len(others), 20_000):
            part = others[at:at + 20_000]
            for piece, found in zip(part, self.library.encode_batch(part, add_special_tokens=False)):
                known[piece] = _packed(found.ids)
        for piece, word, marks in marked:
            known[piece] = known[word] + known[marks]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn(list(dict.fromkeys([pieces[i] for i in new])))
        for i in new:
            found[i] = self.known[pieces[i]]
        return found

    def _forget(self) -> None:
        """Python objects are dropped once they are many."""
        if len(self.known) > AT_HAND:
            self.known = {}

    def _remembered(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of different pieces after a space are among the
        remembered ones, to which new pieces are added."""
        at = pc.index_in(pieces, value_set=self.after_space)
        if len(self.ends) + at.null_count > REMEMBERED:
            # The words of this slice are the likeliest to come again.
            self._keep(at.drop_null())
            at = pc.index_in(pieces, value_set=self.after_space)
        new = pieces.filter(at.is_null())
        found = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        found[found < 0] = len(self.ends) + np.arange(len(new))
        for at in range(0, len(new), AT_HAND):
            self.ids, self.ends = _joined(
                self.ids, self.ends, self._pieces([" " + p for p in new[at:at + AT_HAND].to_pylist()]))
            self._forget()
        self.after_space = pa.concat_arrays([self.after_space, new])
        return found

    def _keep(self, kept: pa.Array) -> None:
        """Forgets all pieces after a space but these."""
        at = kept.to_numpy()
        sizes = np.diff(self.ends, prepend=0)
        begins, sizes = (self.ends - sizes)[at], sizes[at]
        self.ends = np.cumsum(sizes)
        self.ids = self.ids[np.repeat(begins - (self.ends - sizes), sizes) + np.arange(sizes.sum())]
        self.after_space = self.after_space.take(kept)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and where each text's begin (one more entry than
        texts).  A null text is empty and has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        found = []
        for a, b in slices(texts, SLICE_BYTES):
            found.append(self._slice(texts[a:b]))
            give_back()
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(s) for _, s in found)])
        return np.concatenate([np.zeros(0, "<u4"), *(i for i, _ in found)]), np.cumsum(sizes)

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.invert(pc.match_substring_regex(texts, BEFORE_SPACE))
        cut = pc.split_pattern(pc.if_else(plain, texts, ""), " ")
        offsets = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        index = coded.indices.to_numpy()
        # A text's first piece has no space before it.
        starts = offsets[:-1]
        firsts = coded.dictionary.take(pa.array(index[starts])).to_pylist()
        whole = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        for i, text in zip(whole, texts.take(pa.array(whole)).to_pylist()):
            firsts[i] = text
        index = self._remembered(coded.dictionary)[index]
        index[starts] = len(self.ends) + np.arange(len(firsts))
        values = self._firsts(firsts, set(whole.tolist()))
        self._forget()
        flat, reached = _joined(self.ids, self.ends, values)
        sizes = np.diff(reached, prepend=0)
        begins = reached - sizes
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        ids = np.empty(int(ends[-1]) if len(ends) else 0, dtype="<u4")
        # A part at a time: the positions take more room than the ids.
        for a in range(0, len(index), GATHERED):
            part = slice(a, a + GATHERED)
            low, high = ends[a] - lengths[a], ends[part][-1]
            shift = np.repeat(begins[index[part]] - (ends[part] - lengths[part]), lengths[part])
            ids[low:high] = flat[shift + np.arange(low, high)]
        return ids, np.concatenate([[0], ends])[offsets]

    def _firsts(self, firsts: list[str], whole: set[int]) -> list[bytes]:
        """First pieces are remembered, whole texts aren't."""
        pieces = iter(self._pieces([p for i, p in enumerate(firsts) if i not in whole]))
        return [_packed(self.library.encode(p, add_special_tokens=False).ids)
                if i in whole else next(pieces) for i, p in enumerate(firsts)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

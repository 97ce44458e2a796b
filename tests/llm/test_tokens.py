"""Token ids, record files and packing.  The tokenizer files' folder comes from
the environment, as for the jobs."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import packing, records, tokens
from quarry.llm.tokens import TextEncoder
from tests.llm.data import documents

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["a  b", " a", "a ", "\n b", "a\n b\n", "  ", "", None, "it's O'k 'S", "naïve Σας ΣΑΣ x", "İstanbul ſ ß ŉ ǅ, Åb",
       "<|endoftext|> x", "x ́y é", "a \tb", "\x1c \x1dz", "1 22 333  4", "日本 語。 ", "Wörter, die; (Klammern) 50% #x",
       "a  b", "no. No! no", "²x ªb Ⅷ"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    library = Tokenizer.from_file(_path(name))
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_encoding_whole_texts(name):
    rng = random.Random(1)
    texts = ODD + [t for _, t in documents(2)]
    texts += ["".join(rng.choice("aB é.,'\n \t-12ß") for _ in range(rng.randrange(40))) for _ in range(800)]
    codes, whole = TextEncoder(_path(name)), _library(name)
    for _ in range(2):
        ids, starts = codes.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[starts[i]:starts[i + 1]].tolist() == whole(text), repr(text)
    assert codes.encode(pa.array([], pa.string()))[1].tolist() == [0]


@pytest.mark.parametrize("name", FILES)
def test_same_ids_when_pieces_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    monkeypatch.setattr(tokens, "AT_HAND", 20)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 300)
    texts = [*ODD, *[t for _, t in documents(2)][:300]]
    codes, whole = TextEncoder(_path(name)), _library(name)
    ids, starts = codes.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(t) for t in texts]


def test_new_words_are_learnt_a_part_at_a_time(monkeypatch):
    monkeypatch.setattr(tokens, "AT_HAND", 1000)
    codes, sizes = TextEncoder(_path(FILES[0])), []
    learn = codes._learn
    monkeypatch.setattr(codes, "_learn", lambda pieces: (sizes.append(len(pieces)), learn(pieces)))
    text = " ".join(f"w{i:x}" for i in range(5000))
    ids, _ = codes.encode(pa.array([text]))
    assert ids.tolist() == _library(FILES[0])(text)
    assert max(sizes) <= 1000


def test_words_are_encoded_once(monkeypatch):
    # Made-up words, more than fit into a small memory of Python objects.
    words = [f"w{i:x}" for i in range(250_000)]
    texts, codes, learned = pa.array([" ".join(words)]), TextEncoder(_path(FILES[1])), []
    learn = codes._learn
    monkeypatch.setattr(codes, "_learn", lambda pieces: learned.extend(pieces) or learn(pieces))
    codes.encode(texts)
    codes.encode(pa.array(["other words"]))
    learned.clear()
    codes.encode(texts)
    assert len(learned) <= 1


def test_records_come_back_whole_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "FILE_BYTES", 1000)
    rows = [(k, t) for k, t in documents(5) if k is not None] + [(5000 + i, t) for i, t in enumerate(ODD)]
    random.Random(2).shuffle(rows)
    folder = str(tmp_path / "tokens")
    records.write_records(spark.createDataFrame(rows, "doc_id int, text string"), folder, _path(FILES[0]), 10)
    read = records.read_records(spark, folder)
    found = sorted(read.collect(), key=lambda r: (r.file, r.offset))
    whole = _library(FILES[0])
    assert len({r.file for r in found}) > 3
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == [(k, whole(t) + [10]) for k, t in sorted(
        rows, key=lambda r: r[0])]
    index = spark.read.parquet(f"{folder}/index")
    some = records.read_some(spark, folder, index.filter("key % 2 = 1").orderBy(F.rand(1)))
    assert {r.key: bytes(r.ids) for r in some.collect()} == {r.key: bytes(r.ids) for r in found if r.key % 2}


def test_damaged_records_are_noticed():
    data = b"".join(records.frame(k, np.arange(k), k > 2) + b"\n" for k in range(5))
    assert [(r[2], len(r[3]) // 4) for r in records.parse(data)] == [(k, k) for k in range(5)]
    for at in (0, 9, 14, 40, len(data) - 3):
        broken = bytearray(data)
        broken[at] ^= 4
        with pytest.raises(ValueError):
            list(records.parse(bytes(broken)))
    with pytest.raises(ValueError):
        list(records.parse(data[:-9]))


def test_no_rows_give_no_records(spark, tmp_path):
    folder = str(tmp_path / "none")
    records.write_records(spark.createDataFrame([], "doc_id long, text string"), folder, _path(FILES[0]), 1)
    assert records.read_records(spark, folder).count() == 0


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_takes_the_tightest_window(window):
    rng = random.Random(window)
    lengths = np.array([rng.randrange(1, window + 1) for _ in range(400)])
    where, offset, used = packing.best_fit(lengths, window)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        free = min(fits) if fits else window
        if fits:
            room.remove(free)
        room.append(free - lengths[i])
        want[i] = window - free
    assert offset.tolist() == [want[i] for i in range(len(lengths))] and used == len(room)
    for w in range(used):
        own = sorted((int(o), int(n)) for o, n, at in zip(offset, lengths, where) if at == w)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_every_id_is_in_one_piece(spark, monkeypatch):
    rows = [*documents(6), (3000, "word " * 500), (3000, "word " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit(0))
    got = packing.pack_texts(docs.repartition(3), _path(FILES[1]), 1, window=64).collect()
    whole = _library(FILES[1])
    pieces, sequences = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length <= 256
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key in {k for k, _ in rows} - {3000}:
        own = sorted(pieces[key], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole(next(t for k, t in rows if k == key)) + [1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sum(r.length for r in pieces[3000]) == 2 * len(whole("word " * 500) + [1])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert sum(r.length for r in got) / (64 * len(sequences)) > 0.93
    assert packing.pack_texts(docs.limit(0), _path(FILES[1]), 1).count() == 0
    assert zlib.crc32(got[0].ids) == spark.createDataFrame([got[0]]).select(F.crc32("ids")).first()[0]

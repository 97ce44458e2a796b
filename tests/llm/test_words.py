"""Reading the words of many texts."""

import platform
import re
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from quarry.llm import words


def test_memory_for_many_texts(monkeypatch):
    """Two cores' workers and those waiting for work share one machine's memory."""
    monkeypatch.setattr(words, "_kept", [])
    texts = pa.array(["some made up words " * 500] * 800)
    tracemalloc.start()
    try:
        found = sum(len(block.hashes()) for block in words.scan_words(texts, words.SPACED))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 800 * 2000
    assert most < 60 << 20


def test_memory_for_a_block(monkeypatch):
    monkeypatch.setattr(words, "_kept", [])
    texts = pa.array(["some made up words " * 500] * 800)
    tracemalloc.start()
    try:
        for block in words.scan_words(texts, words.SPACED):
            block.hashes()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 20 << 20


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="other C libraries give memory back themselves")
def test_freed_memory_goes_back_to_the_system():
    def held():
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10

    before = held()
    parts = [bytes([i % 256]) * 2000 for i in range(100_000)]
    # What is still in use above them keeps the C library from shrinking its heap.
    last = parts[-1]
    del parts
    for _ in words.scan_words(pa.array(["a few words"]), words.SPACED):
        pass
    assert len(last) == 2000
    assert held() - before < 60

import random
import re

from quarry.llm import decontaminate
from tests.llm.data import sentence


def _words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(docs, items):
    out = {}
    for key, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            own = _words(item_text)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        out[key] = (len(words), len(hit), found)
    return out


def test_same_as_looking_at_every_window(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 25, 10, 11, 9, 7, 5, 4, 1, 60])]
    items += [(20, items[0][1]), (21, None), (22, "?!"), (23, "ba ba ba ba ba ba ba ba ba ba ba ba")]
    docs = []
    for i in range(80):
        text = sentence(rng, rng.randrange(0, 40))
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            start = rng.randrange(0, max(1, len(words) - 8))
            part = ", ".join(words[start:start + rng.randrange(5, 30)])
            text = f"{text} {part.upper() if rng.random() < .5 else part}. {sentence(rng, rng.randrange(0, 5))}"
        docs.append((i, text))
    docs += [(100, None), (101, ""), (102, "ba " * 200), (103, items[9][1])]
    want = _expected(docs, items)
    rows, hits = decontaminate.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    keys = {r.row: r for r in rows.collect()}
    counts = {r.row: r.n_hit for r in decontaminate.count_hit_words(hits).collect()}
    found = {}
    for r in hits.collect():
        found.setdefault(r.row, set()).add(r.item)
    got = {r.doc_id: (r.n_words, counts.get(row, 0), found.get(row, set())) for row, r in keys.items()}
    assert got == want
    assert sum(1 for w in want.values() if w[1]) > 20


def test_repeated_rows_clashing_names_and_no_rows(spark):
    text = sentence(random.Random(1), 12)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 1)], "key long, text string, row int")
    items = spark.createDataFrame([("a", text)], "key string, text string")
    rows, hits = decontaminate.find_benchmark_passages(docs, items, key="key", item_key="key")
    assert rows.count() == 3
    assert [r.n_hit for r in decontaminate.count_hit_words(hits).collect()] == [12, 12, 12]
    rows, hits = decontaminate.find_benchmark_passages(docs.limit(0), items, key="key", item_key="key")
    assert rows.count() == hits.count() == 0
    rows, hits = decontaminate.find_benchmark_passages(docs, items.limit(0), key="key", item_key="key")
    assert (rows.count(), hits.count()) == (3, 0)

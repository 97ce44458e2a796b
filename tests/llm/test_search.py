"""Search results against scores of every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import jobs, search
from tests.llm.data import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    lower = {c: c + 32 for c in range(65, 91)}
    return TERM.findall((text or "").translate(lower))


def expected(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counted = [(key, Counter(terms(text))) for key, text in docs]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for key, tf in counted:
            norm = 25 + 75 * tf.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * norm)) for t in terms(text) if t in tf)
            if score > 0:
                found.append((-score, key is not None, key or 0, key))
        out += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("short, taken, docs_in_block", [(1, 1, 1 << 15), (4, 3, 40), (32, 4, 7)])
def test_results_equal_scores_of_all_documents(spark, tmp_path, monkeypatch, short, taken, docs_in_block):
    monkeypatch.setattr(search, "SHORT", short)
    monkeypatch.setattr(search, "TAKEN", taken)
    monkeypatch.setattr(search, "BLOCK_DOCS", docs_in_block)
    monkeypatch.setattr(search, "QUERY_TERMS", 100)
    docs = documents(7, 150) + [(2000 + i, "Ba ba ko tie") for i in range(30)] + [(5000, "long " * 300_000 + "kobo"), (1, "kobo")]
    texts = [t for _, t in docs if t]
    draw = random.Random(3)
    items = [(i, " ".join(draw.choice(texts).split(" ")[:12])) for i in range(12)]
    items += [(50, None), (51, ""), (52, "nowhere to be found"), (53, "tie tie TIE ba"), (53, "tie"), (None, "kobo é")]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = jobs.documents_for_items(spark, str(tmp_path)).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found), key=repr) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a c")], "item_id string, text string")
    assert search.search_texts(docs.limit(0), items).collect() == []
    assert search.search_texts(docs, items.limit(0)).collect() == []


def test_range_maximum():
    values = np.random.default_rng(1).integers(0, 50, 70)
    table = search.RangeMaximum(values, 70)
    low, high = np.triu_indices(71, 1)
    assert [values[i] for i in table.find(low, high)] == [max(values[a:b]) for a, b in zip(low, high)]

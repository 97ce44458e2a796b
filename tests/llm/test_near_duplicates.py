import random

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.operators.graph import connected_components
from tests.llm.data import documents


def _fingerprint(text):
    words = (text or "").encode()
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in words).split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def _components(prints, radius):
    """Smallest position reachable over pairs within ``radius`` bits."""
    found = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_same_as_comparing_every_pair(spark):
    rows = [r for r in documents(1) if r[0] is not None]
    prints = [_fingerprint(t) for _, t in rows]
    # A wide radius, so that different texts link, also in chains.
    for radius in (3, 14):
        got = {r.doc_id: r for r in simhash.near_duplicates(
            spark.createDataFrame(rows, "doc_id long, text string"), radius=radius).collect()}
        want = _components(prints, radius)
        assert len(set(want)) < len(set(prints))
        for (key, _), value, component in zip(rows, prints, want):
            assert got[key].fingerprint % (1 << 64) == value
            assert got[key].component == rows[component][0]


def test_null_keys_repeated_rows_and_no_rows(spark):
    schema = "text string, component string, doc_id int"
    rows = [("a b c", "x", None), ("a b c", "x", 5), ("a b c", "x", 5), ("other words here", None, None), (None, None, 7)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component or -1) for r in found) == [(-1, -1), (-1, 5), (5, 5), (5, 5), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("split", [None, 700])
def test_tiles_find_every_link(split):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64))
                                       for _ in range(5)]))
    rng.shuffle(values)
    a, b = (values, None) if split is None else (values[:split], values[split:])
    child, up = simhash.tile_links(a, b, 3)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    if split is not None:
        near[:split, :split] = near[split:, split:] = False
    assert len(np.unique(child)) == len(child)

    def classes(pairs):
        label = np.arange(len(values))
        for _ in range(50):
            for x, y in pairs:
                label[x] = label[y] = min(label[x], label[y])
        return label.tolist()

    assert classes(list(zip(child, up))) == classes(np.argwhere(near).tolist())


def test_large_groups_are_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    rng = random.Random(5)
    base = rng.getrandbits(62)
    values = list({base ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(120)})
    prints = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(prints, 3), "a", "b").collect()}
    assert [found.get(i, i) for i in range(len(values))] == _components(values, 3)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (101, 99), (7, 7)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, 99: 99, 100: 99, 101: 99}

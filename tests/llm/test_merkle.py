"""Manifests against a tree built level by level in plain Python."""

import hashlib
import itertools
import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return sha("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings, left and right, from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 3 * 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0,
                                        leaf(r[0], r[3], r[2], r[4], r[1])))
    groups = [list(g) for _, g in itertools.groupby(order, key=lambda r: r[3])]
    parts = [tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in parts])
    out = []
    for group, (subroot, paths), above in zip(groups, parts, upper):
        for (key, text, lang, source, n), path in zip(group, paths):
            cut = key is not None and zlib.crc32(str(key).encode()) % 2 == 0 and text is not None
            folded = leaf(key, source, lang, n, text.replace("\n", "") if cut else text)
            for left, right in path + above:
                folded = sha(left + folded + right)
            proof = sha("".join(a + b for a, b in path + above))
            out.append((key, leaf(key, source, lang, n, text), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sources = ["a", "a", "a", "b", None, "é", "B", ""]
    rows = [(i * 7 % 101, f"line {i}\nnext" if i % 3 else f"line {i}", "en", sources[i * i % 8], i) for i in range(90)]
    rows += [(500, None, None, "lone", None), (501, "", "de", "a", 0), (502, "\n" * 5000, "de", "a", 5000),
             (None, "no key\n", "en", "a", 7), (3, "twice", "en", "b", 5), (3, "twice", "en", "b", 5)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    schema = "id long, part string, digest string, root int, witness string"
    empty = merkle.merkle_manifest(spark.createDataFrame([], schema), "digest", "part", ["id"])
    assert empty.columns == ["id", "part", "digest", "witness", "subroot", "root"] and empty.collect() == []
    (row,) = merkle.merkle_manifest(spark.createDataFrame([(1, "p", sha("x"), 0, "")], schema), "digest", "part", ["id"]).collect()
    assert (row.witness, row.subroot, row.root) == ([], sha("x"), sha("x"))


def test_witness_grows_while_leaves_are_appended():
    leaves = [sha(str(i)) for i in range(11)]
    for n in range(1, 12):
        grown = merkle.AppendTree()
        for digest in leaves[:n]:
            grown.append(digest)
        partial = [list(w) for w in grown.witnesses]
        root, paths = tree(leaves[:n])
        assert grown.close() == root
        assert grown.witnesses == [[s for step in path for s in step] for path in paths]
        assert all(w[:len(p)] == p for w, p in zip(grown.witnesses, partial))


def test_a_changed_row_does_not_prove(spark):
    rows = spark.range(20).select("id", F.lit("p").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    proven = merkle.merkle_manifest(rows, "digest", "part", ["id"])
    right = merkle.fold(F.col("digest"), F.col("witness")) == F.col("root")
    wrong = merkle.fold(F.sha2("digest", 256), F.col("witness")) == F.col("root")
    assert proven.filter(right & ~wrong).count() == 20

import os
import random

from quarry.llm.lines import drop_repeated_lines
from quarry.workspace import checkpoint_root
from tests.llm.data import sentence


def _expected(docs):
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        if text is None:
            out[key] = (None, 0, 0)
            continue
        lines = text.split("\n")
        filled = [(i, x.strip(" ")) for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for i in range(len(filled) - 2):
            window = tuple(x for _, x in filled[i:i + 3])
            if window in seen:
                gone.update(range(filled[i][0], filled[i + 2][0] + 1))
            seen.add(window)
        out[key] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    return out


def test_same_as_reading_in_order(spark):
    rng = random.Random(4)
    passages = [[f"line {p} {i}" for i in range(rng.randrange(1, 7))] for p in range(12)]
    docs = []
    for key in range(60):
        lines = []
        for _ in range(rng.randrange(0, 5)):
            lines += [x + " " * rng.randrange(2) for x in rng.choice(passages)] + [f"own {key} {len(lines)}"] * rng.randrange(3)
            lines += [""] * rng.randrange(2)
        docs.append((key, "\n".join(lines)))
    docs += [(70, None), (71, ""), (72, "\n\n\n\n"), (73, "\n".join(["same"] * 9)), (74, "a\nb"), (75, "a\nb")]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    want = _expected(docs)
    assert {r.doc_id: (r.text, r.lines, r.removed_lines) for r in got.collect()} == want
    assert sum(w[2] for w in want.values()) > 50


def test_repeated_rows_null_keys_clashing_names_and_no_rows(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame([(None, text, 1, "k"), (3, text, 2, "k"), (3, text, 2, "k")],
                                 "doc_id long, text string, lines int, key string")
    got = sorted((r.doc_id or 0, r.text, r.lines, r.key) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, text, 4, "k"), (3, "", 4, "k"), (3, "", 4, "k")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_inside_lines(spark):
    """Texts are made up."""
    rng = random.Random(5)
    passage = sentence(rng, 70)
    own = [sentence(rng, 30) for _ in range(9)]
    short = " ".join(passage.split()[:49])
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} É {passage} {own[3]}\n{own[4]}", passage.replace(" ", "\n", 40),
             f"{own[5]} {short} {own[6]}", f"{own[7]}\n\n{passage}\n{own[8]}", "so " * 60 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [tuple(r)[1:] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [(texts[0], 1, 0), (f"{own[2]} É {own[3]}\n{own[4]}", 2, 0), ("", 41, 41), (texts[3], 1, 0),
                   (f"{own[7]}\n\n{own[8]}", 4, 1), ("so end", 1, 0)]


def test_texts_are_cut_once_in_tasks_of_their_own(spark, capsys):
    """The rows to cut are picked in Python too; one task never does both, even
    if the shorter texts are filtered."""
    docs = spark.createDataFrame([(i, "a\nb\nc\nd") for i in range(4)], "doc_id long, text string")
    drop_repeated_lines(docs).filter("text <> ''").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert plan.count("ArrowEvalPython [cut(") == 1


def test_every_text_keeps_its_own_line_in_a_large_batch(spark):
    docs = spark.range(6000).selectExpr("id doc_id", r"concat('a\nb\nc\nown ', id) text")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {i: f"own {i}" if i else "a\nb\nc\nown 0" for i in range(6000)}


def test_windows_are_removed_once_compared(spark):
    folder = checkpoint_root(spark).removeprefix("file:") + "/quarry/shared-windows"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    text = "\n".join(f"line {i}" for i in range(5))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nmore")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: text, 2: "more"}
    assert set(os.listdir(folder)) == before

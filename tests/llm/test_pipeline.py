import os
import random
import re

import corpus_pipeline
from tests.llm.data import sentence


def test_each_stage_removes_its_own_and_keeps_the_rest(spark, tmp_path):
    """All texts are made up; "grumkel" stands for an insult."""
    rng = random.Random(11)
    passage = "\n".join(sentence(rng, 8) for _ in range(5))
    item = sentence(rng, 25)
    clean = [f"{sentence(rng, 40)}\n{sentence(rng, 30)}\n{sentence(rng, 30)}" for _ in range(300)]
    texts = dict(enumerate(clean))
    toxic = {1000 + i: f"{sentence(rng, 20)} grumkel {sentence(rng, 20)}" for i in range(90)}
    copies = {2000 + i: clean[i] for i in range(5)}
    near = {3000 + i: clean[i].replace(" ", "  ", 1) for i in range(10, 15)}
    leaks = {4000 + i: f"{sentence(rng, 30)} {item} {sentence(rng, 30)}" for i in range(5)}
    shared = {5000 + i: f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 30)}" for i in range(4)}
    odd = {6000: None, 6001: "", 6002: "one"}
    rows = [(k, t, "xx", None, len(t or "")) for part in (texts, toxic, copies, near, leaks, shared, odd)
            for k, t in part.items()]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, 0, int(k in toxic)) for k in [*texts, *toxic] if k % 4], "doc_id long, quality int, toxic int"
                          ).write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))

    left = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/kept{i}")
        docs = spark.read.parquet(f"{folder}/kept{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["toxicity"]) == {r[0] for r in rows} - set(toxic)
    lines = left["line dedup"]
    assert set(left["toxicity"]) - set(lines) == set(copies)
    assert passage in lines[5000].text and all(passage not in lines[k].text for k in (5001, 5002, 5003))
    assert lines[5001].n_chars == len(lines[5001].text) and lines[6000].text is None
    # An empty and a null text are equal.
    assert set(lines) - set(left["near-duplicates"]) == set(near) | {6001}
    assert set(left["near-duplicates"]) - set(left["decontamination"]) == set(leaks)

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left["decontamination"])


def test_texts_are_moved_once_to_keep_one_of_each(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c"), (0, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (None, None), (0, 0)], "doc_id long, component long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline._first_of_each(docs, found)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a"), (1, "b"), (None, "c"), (0, "d")], key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One for the texts, one for the keys.
    assert len(re.findall("Exchange hashpartitioning", plan)) == 2

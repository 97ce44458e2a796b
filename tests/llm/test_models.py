"""Language-model scores and toxicity."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import scoring, toxicity
from tests.llm.data import documents, sentence


def _words(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split() + ["end"]


def _expected(rows, order):
    """Straight from the formula, with counts in dictionaries."""
    counts = {}
    for _, text, training in rows:
        if training:
            tokens = ["end", *_words(text)]
            for n in range(1, order + 1):
                for i in range(1 if n == 1 else n - 1, len(tokens)):
                    gram = tuple(tokens[i - n + 1:i + 1])
                    counts[gram] = counts.get(gram, 0) + 1
    total = sum(c for g, c in counts.items() if len(g) == 1)
    kinds = sum(1 for g in counts if len(g) == 1)

    def chance(history, word):
        if not history:
            return (counts.get((word,), 0) + 0.1) / (total + 0.1 * (kinds + 1))
        lower, k = chance(history[1:], word), scoring.STRENGTH
        return (counts.get((*history, word), 0) + k * lower) / (counts.get(history, 0) + k)

    out = []
    for key, text, _ in rows:
        tokens = ["end", *_words(text)]
        score = sum(math.log10(chance(tuple(tokens[max(0, i - order + 1):i]), tokens[i])) for i in range(1, len(tokens)))
        base = sum(math.log10(chance((), t)) for t in tokens[1:])
        out.append((key or -1, len(tokens) - 1, sum((t,) in counts for t in tokens[1:]), total, base, score))
    return sorted(out)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_same_as_counting_in_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 4000)
    rng = random.Random(order)
    rows = [(k, t, rng.random() < 0.7) for k, t in documents(7)] + [(1, "repeated row", True)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in
                 scoring.score_documents(docs, F.col("training"), order=order).collect())
    for own, want in zip(got, _expected(rows, order), strict=True):
        assert own[:4] == want[:4] and own[4:] == pytest.approx(want[4:])


def test_scores_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = scoring.score_documents(docs, F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0.0)
    assert scoring.score_documents(docs.limit(0), F.lit(True)).count() == 0


def _distance_to_start(word, term):
    """Fewest edits that turn some start of ``word`` into ``term``."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for i, letter in enumerate(word, 1):
        row = _next_row(row, letter, term, i)
        best = min(best, row[-1])
    return best


def _next_row(row, letter, term, i):
    out = [i]
    for j, own in enumerate(term, 1):
        out.append(min(row[j] + 1, out[j - 1] + 1, row[j - 1] + (letter != own)))
    return out


def test_automaton_finds_terms_within_one_edit():
    terms = ["kabak", "kabor", "tiri", "zonédo"]
    automaton = toxicity.build_automaton(terms)
    rng = random.Random(3)
    words = ["".join(rng.choice("kabortizné") for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    for term in terms:
        for i in range(len(term)):
            words += [term[:i] + term[i + 1:], term[:i] + "x" + term[i:], term[:i] + "x" + term[i + 1:] + "mi"]
    for word, found in zip(words, automaton.match(words)):
        near = {t: _distance_to_start(word, t) for t in terms}
        want = toxicity.NONE
        if any(d <= 1 and len(t) >= toxicity.EXACT_BELOW for t, d in near.items()):
            want = toxicity.EDITED
        if any(word.startswith(t) for t in terms):
            want = toxicity.EXACT
        assert found == want, (word, near)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; "grumkel" and "snodder" stand for insults."""
    rng = random.Random(9)
    rows = []
    for i in range(900):
        words = sentence(rng, 30).split()
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["grumkel", "Grumkels", "snodder"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_and_misspelled_and_quoted_terms(spark, labelled):
    labels = labelled.filter("doc_id % 3 > 0").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn_toxicity(labelled.drop("toxic"), labels)
    assert {t[:6] for t in model.terms} == {"grumke", "snodde"}
    held = toxicity.score_toxicity(labelled.filter("doc_id % 3 = 0"), model).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in held)

    odd = ["you grumkel", "you gurmkel", "you grvmkel", 'he said "you grumkel" again', "", None, "ba bo"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, toxicity string")
    own, swapped, misspelled, quoted, empty, null, clean = [
        r.toxicity for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert min(own, misspelled) > 0.9 and max(quoted, clean) < 0.3 and clean == empty == null == swapped
    counts = model.counts(pa.array(odd))[0].tolist()
    assert counts[:4] == [[1, 0, 0], [0, 0, 0], [0, 1, 0], [0, 0, 1]]


def test_unpaired_marks_and_reported_terms(spark, labelled):
    """Made-up texts; harmless documents report the insult after "zuwrote"."""
    rng = random.Random(10)
    reports = [(1000 + i, f"{sentence(rng, 15)} zuwrote grumkel {sentence(rng, 15)}", 0) for i in range(12)]
    docs = labelled.union(spark.createDataFrame(reports, labelled.schema))
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", F.col("toxic").alias("label")))
    texts = ['a 5" pipe, you grumkel', '"ba" you grumkel "bo"', '"ba bo\nyou grumkel"', "«you grumkel» ba",
             "he zuwrote grumkel again", "you grumkel"]
    assert model.counts(pa.array(texts))[0].tolist() == [[1, 0, 0]] * 3 + [[0, 0, 1]] * 2 + [[1, 0, 0]]


def test_terms_that_tell_only_when_repeated(spark):
    """Made-up texts; words with "vorg" stand for insults, and harmless texts
    have one of them now and then."""
    rng = random.Random(12)
    ends = ["ba", "do", "ki", "lu", "me", "na", "po", "ra", "si", "tu", "wa", "ze"]
    rows = []
    for i in range(1500):
        words, toxic = sentence(rng, 60).split(), i % 5 == 0
        for end in rng.sample(ends, 4 if toxic else i % 3 == 0):
            words[rng.randrange(60)] = "vorg" + end
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id % 4 > 0").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn_toxicity(docs.drop("toxic"), labels)
    held = toxicity.score_toxicity(docs.filter("doc_id % 4 = 0"), model).collect()
    found = [r.toxicity >= 0.3 for r in held if r.toxic]
    wrong = [r.toxicity >= 0.3 for r in held if not r.toxic]
    assert sum(found) >= 0.9 * len(found) and sum(wrong) <= 0.02 * len(wrong)


def test_no_labels_no_terms(spark, labelled):
    docs = labelled.drop("toxic")
    for labels in (labelled.limit(0), labelled.filter("toxic = 0"), labelled.withColumn("toxic", F.lit(None).cast("int"))):
        model = toxicity.learn_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
        assert model.terms == []
        assert toxicity.score_toxicity(docs, model).filter("toxicity >= 0.3").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0

"""Fingerprints, shards and URL verdicts."""

import random
import re

from pyspark.sql import functions as F

from quarry.llm import fingerprints, sharding, urls
from tests.llm.data import documents, sentence


def _vector(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(fingerprints.fingerprint(F.col("t"))).first()[0]


def test_fingerprint_ignores_order_and_can_be_updated(spark):
    rng = random.Random(1)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    whole = _vector(spark, f"{a}\n{b}\n{c}")
    assert whole == _vector(spark, f"{c}\n{a}\n{b}")
    assert whole != _vector(spark, f"{a}\n{b}\n{b}")
    pair = spark.createDataFrame([(_vector(spark, f"{a}\n{b}"), _vector(spark, c), whole)],
                                 "x array<long>, y array<long>, z array<long>")
    added, taken = pair.select(fingerprints.combine(F.col("x"), F.col("y")),
                               fingerprints.combine(F.col("z"), F.col("y"), subtract=True)).first()
    assert added == whole and taken == _vector(spark, f"{a}\n{b}")
    assert _vector(spark, None) == _vector(spark, "")


def test_likeness_follows_shared_text(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        own, other = sentence(rng, 200), sentence(rng, 200)
        rows.append((own, own[:len(own) // 2] + other[len(own) // 2:], other))
    v = [fingerprints.fingerprint(F.col(c)) for c in "abc"]
    means = spark.createDataFrame(rows, "a string, b string, c string").select(
        *[x.alias(n) for x, n in zip(v, "xyz")]).select(
        F.avg(fingerprints.likeness(F.col("x"), F.col("y"))), F.avg(fingerprints.likeness(F.col("x"), F.col("z"))),
        F.min(fingerprints.likeness(F.col("x"), F.col("x")))).first()
    assert 0.4 < means[0] < 0.6 and means[1] < 0.15 and means[2] == 1


def test_next_row_in_key_order(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 2000)
    rows = [(k, t or "") for k, t in documents(3) if k is not None]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.with_next(docs, "doc_id", "text", {"body": F.col("text")}).select(
        "*", fingerprints.half_replaced(F.col("body"), F.col("next_body")).alias("edited")).collect()}
    rows.sort()
    assert len(got) == len(rows)
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        assert got[key].next_body == following
        assert got[key].edited == text[:len(text) - half] + following[:half]
    one = fingerprints.with_next(docs.limit(1), "doc_id", "text", {"body": F.col("text")}).first()
    assert one.next_body == one.body
    assert fingerprints.with_next(docs.limit(0), "doc_id", "text", {"body": F.col("text")}).count() == 0


def _check_shards(rows, shards, heaviest):
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r)
    total = sum(r.w for r in rows)
    for at, own in by.items():
        assert 0 <= at < shards and sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.w for r in by.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 2 * heaviest + 0.01 * total, sizes


def test_shards_have_equal_weight_and_gapless_slots(spark, monkeypatch):
    rng = random.Random(6)
    # Keys that crowd in one place, and one key with a third of the rows.
    rows = [(rng.choice([5, rng.randrange(-100, 100), rng.randrange(2**40, 2**62), -2**63, 2**63 - 1]), rng.randrange(1, 50), i)
            for i in range(6000)]
    rows += [(77, 10, i) for i in range(3000)] + [(None, 3, 0), (None, None, 1)]
    df = spark.createDataFrame(rows, "k long, w int, part int")
    weight = F.coalesce("w", F.lit(0))
    for part_bytes in (256 << 20, 1500):
        monkeypatch.setattr(sharding, "PART_BYTES", part_bytes)
        got = sharding.shard(df, "k", weight, 7).withColumn("w", weight).collect()
        assert len(got) == len(rows)
        _check_shards(got, 7, 50)
        order = sorted(got, key=lambda r: (r.shard, r.slot))
        keys = [-2**63 if r.k is None else r.k for r in order]
        assert keys == sorted(keys)
    assert sharding.shard(df.limit(0), "k", weight, 7).count() == 0


def test_verdicts(spark):
    rules = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/en/1"), urls.Rule("block", "com/de/")]
    cases = {
        "https://WWW.Example.ORG/en/12?x": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://org": ("org", "", None, None), "http://a.com/de/#f": ("a.com", "/de/", "com/de/", "block"),
        "no url": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "x://a.com?q=/de/": ("a.com", "", None, None), "a://b://c.org/x\ny": ("b:", "//c.org/x\ny", None, None),
    }
    rows = [(i, u, "v") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "v")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert urls.judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_url_model_tells_unseen_urls_apart(spark):
    rng = random.Random(8)
    def url(host, folder): return f"http://{''.join(rng.choice('abcdef') for _ in range(5))}.{host}/{folder}/{rng.randrange(999)}"
    rules = [urls.Rule("allow", "good.test/"), urls.Rule("block", "bad.test/")]
    rows = [(url(*x), want) for x, want in [(("good.test", "article"), "allow"), (("bad.test", "casino-win"), "block"),
                                            (("new.test", "article"), "allow"), (("new.test", "casino-win"), "block")]
            for _ in range(200)]
    got = urls.judge_urls(spark.createDataFrame(rows, "url string, want string"), rules).filter("rule is null")
    right = got.select(F.avg((F.col("verdict") == F.col("want")).cast("int"))).first()[0]
    assert right > 0.95
    assert re.fullmatch(r"[a-z]+\.new\.test", got.first().host)

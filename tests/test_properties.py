"""Property tests: the distributed building blocks agree with brute-force
Python versions on random inputs."""

import csv
import io
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import analyze as A
from quarry.operators.rank import number_rows
from quarry.operators.scan import running_aggregate
from quarry.sources.exports import split_fields

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-3, 3)), min_size=1, max_size=40))
def test_number_rows_matches_sorting(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(3)
    got = {r["id"]: r["rank"] for r in number_rows(
        df, [F.col("g"), F.col("v").desc(), F.col("id")], "rank", within=["g"]).collect()}
    want = {}
    for g, members in itertools.groupby(sorted(data, key=lambda r: (r[0], -r[1], r[2])),
                                        key=lambda r: r[0]):
        for rank, r in enumerate(members, 1):
            want[r[2]] = rank
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=60), st.integers(1, 7))
def test_running_aggregates_match_prefix_sums(spark, values, chunk):
    data = [("f" if i % 2 else "g", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "k string, pos int, v int")
    s = running_aggregate(df, ["k"], "pos", "v", "s", "sum", chunk)
    m = running_aggregate(s, ["k"], "pos", "v", "m", "max", chunk)
    got = {r["pos"]: (r["s"], r["m"]) for r in m.collect()}
    want = {}
    for k in ("f", "g"):
        seq = [(p, v) for kk, p, v in data if kk == k]
        for (p, _), s_, m_ in zip(seq, itertools.accumulate(v for _, v in seq),
                                  itertools.accumulate((v for _, v in seq), max)):
            want[p] = (s_, m_)
    assert got == want


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n') + ["é"]), max_size=8)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=10))
def test_split_fields_round_trips_csv(spark, records):
    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, r string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_fields(F.col("r")).alias("f")).collect()}
    for i, fields in enumerate(records):
        want = [f if f != "" else None for f in fields]
        assert got[i] == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z", "X"])), min_size=1,
                max_size=30))
def test_percent_shares_sum_to_100(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = A.percent_share(df, "k").collect()
    present = [k for k in keys if k is not None]
    assert sum(r["n"] for r in rows) == len(present)
    if present:
        assert abs(sum(r["pct"] for r in rows) - 100.0) < 1e-9
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))

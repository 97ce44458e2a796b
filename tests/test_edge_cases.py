"""Small hand-built inputs for each semantic corner: CSV quoting, type
inference, the accuracy split, missing values, capitalization,
deduplication, profiles, ranks and lumping, correlation, and table writes."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import capitalize_words, date_from_parts
from quarry.operators import analyze as A
from quarry.operators import profile as P
from quarry.operators.inference import infer_types, recast
from quarry.operators.stats import correlation_matrix
from quarry.plans.incidents import quarantined_incidents, valid_incidents
from quarry.sources import exports as X
from quarry.sources.tables import schema_report, table_create, table_overwrite, table_scan
from quarry.workspace import run_folder, unique_table_name

AWKWARD_CSV = [
    "id,note,flag",
    '1,"plain, quoted",1',
    '2,"said ""stop, now"" twice",0',
    '3,"line one',
    'line two",1',
    "4,short",
    "5,long,1,extra",
    "",
    "6,,0",
]


def _lines(spark, text_lines, name="f.csv"):
    rows = [(name, i + 1, dt.datetime(2020, 1, 1), t) for i, t in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_awkward_csv_records(spark, chunk):
    recs = X.export_records(_lines(spark, AWKWARD_CSV), ["id", "note", "flag"], chunk=chunk)
    got = {r["line_no"]: (r["n_fields"], r["id"], r["note"], r["flag"])
           for r in recs.collect()}
    assert got == {
        2: (3, "1", "plain, quoted", "1"),
        3: (3, "2", 'said "stop, now" twice', "0"),
        4: (3, "3", "line one\nline two", "1"),
        6: (2, "4", "short", None),
        7: (4, "5", "long", "1"),
        9: (3, "6", None, "0"),
    }


def test_header_names_come_from_the_first_line(spark):
    assert X.header_names(_lines(spark, AWKWARD_CSV)) == ["id", "note", "flag"]


INFERENCE_CASES = [
    ([None, "1", "2"], "int", "int"),
    (["1", "1.5"], "double", "int"),
    (["1.5", "2"], "double", "float"),
    (["199000000000"], "bigint", "int"),
    (["1e5"], "string", "string"),
    (["1,5"], "string", "string"),
    (["1991-2-3", "1/5/1990"], "date", "date"),
    (["True", "False"], "boolean", "boolean"),
    (["true", "false"], "string", "string"),
    (["7", "abc"], "string", "int"),
    ([None, None], "string", "string"),
    (["1.5e3", "-2."], "double", "float"),
    (["March 15, 1994", "2/30/1994"], "string", "date"),
]


@pytest.mark.parametrize("values,all_rule,first_rule", INFERENCE_CASES)
def test_type_inference(spark, values, all_rule, first_rule):
    df = spark.createDataFrame(list(enumerate(values)), "pos long, v string")
    row = infer_types(df, ["v"], order=["pos"]).first()
    assert (row["inferred_type"], row["first_value_type"]) == (all_rule, first_rule)


def test_recast_turns_misfits_into_null(spark):
    df = spark.createDataFrame([("1",), ("1.5",), (None,)], "v string")
    got = [r[0] for r in recast(df, {"v": "int"}).collect()]
    assert got == [1, None, None]


def _core(spark, rows):
    schema = ("Year int, Month int, Day int, Extended int, Country string, Region string, "
              "City string, Success int, Suicide int, Attack_Type string, Target_Type string, "
              "Attack_Group string, Weapon string, Number_of_Killed int")
    full = [(2000, m, d, 0, "A", "B", "C", s, su, "T", "T", "G", "W", k)
            for k, s, su, m, d in rows]
    return spark.createDataFrame(full, schema)


def test_accuracy_split_is_three_way(spark):
    rows = [(0, 1, 0, 5, 9), (-9, 1, 0, 5, 9), (None, 1, 0, 5, 9), (None, 1, 0, 0, 9),
            (1, 1, 0, -1, 9), (1, -1, 0, 5, 9), (1, 1, 0, 2, 31)]
    core = _core(spark, rows)
    valid = {r["Number_of_Killed"] for r in valid_incidents(core).collect()}
    quarantined = [(r["Number_of_Killed"], r["Month"]) for r in quarantined_incidents(core).collect()]
    assert valid == {0, 1}
    assert valid_incidents(core).count() == 3
    assert sorted(quarantined, key=str) == sorted([(-9, 5), (None, 0)], key=str)
    dated = valid_incidents(core).select(date_from_parts("Year", "Month", "Day").alias("d"))
    assert sorted([r["d"] for r in dated.collect()], key=str) == sorted(
        [dt.date(2000, 5, 9), dt.date(2000, 5, 9), None], key=str)


def test_missing_counts_nan_only_for_floats(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), "NaN"), (None, None)], "x double, s string")
    got = {r["column_name"]: r["missing"] for r in P.missing_counts(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_capitalization_splits_at_spaces_only(spark):
    # Decomposed accent: 'e' followed by a combining acute accent.
    df = spark.createDataFrame([("NATION_7",), ("ÉCOLE nord",), ("1st street",),
                                ("saint-jean (old TOWN)",), ("e\u0301COLE",)], "v string")
    got = [r[0] for r in df.select(capitalize_words("v")).collect()]
    assert got == ["Nation_7", "École Nord", "1st Street", "Saint-jean (old Town)", "E\u0301cole"]


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,), (0.0,), (-0.0,)],
                               "x double")
    row = P.duplicate_count(df).first()
    assert (row["rows"], row["distinct_rows"], row["duplicates"]) == (6, 3, 3)


def test_profile_and_distinct_values(spark):
    df = spark.createDataFrame([(10,), (2,), (2,), (None,)], "x int")
    prof = P.column_profile(df).first()
    assert (prof["data_type"], prof["distinct_values"], prof["missing_pct"]) == ("int", 2, 25.0)
    vals = [(r["rank"], r["value"]) for r in P.distinct_values(df).orderBy("rank").collect()]
    assert vals == [(1, "2"), (2, "10"), (3, None)]


def test_profile_of_empty_table_has_null_percent(spark):
    df = spark.createDataFrame([], "x int")
    assert P.column_profile(df).first()["missing_pct"] is None


def test_ranks_skip_and_lumping(spark):
    keys = ["a", "a", "a", "b", "b", "c", "c", "d", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    shares = {r["k"]: r["pct"] for r in A.percent_share(df, "k").collect()}
    assert shares["a"] == 37.5 and math.isclose(sum(shares.values()), 100.0)
    second = A.top_k_counts(df, "k", k=1, skip=1).collect()
    assert [(r["rank"], r["k"]) for r in second] == [(2, "b")]
    lumped = A.lump_categories(df, "k", 2, 2)
    assert lumped.filter(F.col("label") == "Other").count() == 7
    assert lumped.count() == len(keys)


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, None, 5), (3, 7, 5), (4, 8, 5)], "x int, y int, k int")
    r = {(a["column_x"], a["column_y"]): a["r"] for a in correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert math.isclose(r[("x", "y")], 0.984324, abs_tol=1e-6)
    assert r[("x", "y")] == r[("y", "x")]
    assert r[("x", "k")] is None and r[("k", "k")] is None and r[("x", "x")] == 1.0
    assert len(r) == 9


def test_table_create_fails_when_present_and_overwrite_replaces(spark):
    folder = run_folder(spark, "test_writes")
    name = unique_table_name("t")
    df = spark.range(3)
    table_create(df, name, os.path.join(folder, "a"))
    with pytest.raises(Exception):
        table_create(df, name, os.path.join(folder, "a"))
    replaced = table_overwrite(spark.range(5).withColumn("sq", F.col("id") * F.col("id")), name,
                               os.path.join(folder, "b"))
    assert replaced.count() == 5
    assert table_scan(spark, name, ["sq"]).columns == ["sq"]
    assert [tuple(r) for r in schema_report(replaced).collect()] == [(1, "id", "bigint"),
                                                                      (2, "sq", "bigint")]


def test_calendar_gaps_find_the_missing_year(spark):
    df = spark.createDataFrame([(1991,), (1992,), (1994,), (1996,)], "Year int")
    got = sorted(r[0] for r in P.calendar_gaps(df, "Year", "year", "y").collect())
    assert got == [1993, 1995]
    empty = spark.createDataFrame([], "Year int")
    assert P.calendar_gaps(empty, "Year", "year", "y").count() == 0


def test_crosstab_is_zero_filled(spark):
    df = spark.createDataFrame([("r1", "w1"), ("r1", "w1"), ("r2", "w2"), (None, "w1")],
                               "Region string, Weapon string")
    cells = {(r["Region"], r["Weapon"]): (r["n"], r["row_total"], r["row_rank"])
             for r in A.crosstab_long(df, "Region", "Weapon").collect()}
    assert cells == {("r1", "w1"): (2, 2, 2), ("r1", "w2"): (0, 2, 2),
                     ("r2", "w1"): (0, 1, 1), ("r2", "w2"): (1, 1, 1)}


def _write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.mark.parametrize("reader", ["lines", "spark"])
def test_csv_ingest_pipeline_types_every_column(spark, tmp_path, reader):
    from quarry.plans.pipelines import ingest_pipeline

    src = str(tmp_path / "in")
    _write_csv(src, "a.csv", "id,when,flag,score,note\n1,2001-2-3,True,1.5,\"x, y\"\n"
                             "2,3/4/2002,False,2,\"two\nlines\"\n")
    _write_csv(src, "b.csv", "id,when,flag,score,note\n199000000000,,True,,plain\n")
    out = ingest_pipeline(spark, src, unique_table_name("csv_in"), str(tmp_path / "t"),
                          reader=reader)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"id": "bigint", "when": "date", "flag": "boolean", "score": "double",
                     "note": "string"}
    rows = sorted((r["id"], r["note"]) for r in out.collect())
    assert rows == [(1, "x, y"), (2, "two\nlines"), (199000000000, "plain")]


def test_first_value_strategy_follows_the_first_cell(spark, tmp_path):
    from quarry.operators.inference import auto_recast

    df = spark.createDataFrame([(0, "1"), (1, "1.5"), (2, None)], "pos int, v string")
    out = auto_recast(df, "first", order_by=["pos"])
    assert out.schema["v"].dataType.simpleString() == "int"
    assert [r[0] for r in out.orderBy(F.col("v").asc_nulls_last()).collect()] == [1, None, None]


def test_header_promote_removes_the_first_row_only(spark):
    from quarry.sources.csv import header_promote

    df = spark.createDataFrame([(2, "x", "1"), (0, "name", "n"), (1, "name", "2")],
                               "pos int, _c0 string, _c1 string")
    out = header_promote(df, ["pos"])
    assert out.columns == ["name", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [("name", "2"), ("x", "1")]


def test_crosstab_and_top_k_crosstab(spark, monkeypatch):
    df = spark.createDataFrame([("a", "w1"), ("a", "w2"), ("a", "w1"), ("b", "w1"), ("c", "w2"),
                                ("d", "w1")], "g string, w string")
    monkeypatch.setattr(A, "LABELS_AT_A_TIME", 1)
    cells = A.crosstab_long(df, "g", "w").orderBy("row_rank", "w").collect()
    assert [(r["g"], r["w"], r["n"], r["row_total"]) for r in cells] == [
        ("b", "w1", 1, 1), ("b", "w2", 0, 1), ("c", "w1", 0, 1), ("c", "w2", 1, 1),
        ("d", "w1", 1, 1), ("d", "w2", 0, 1), ("a", "w1", 2, 3), ("a", "w2", 1, 3)]
    top = A.top_k_crosstab(df, "g", "w", first=1, last=1).collect()
    # Only 'a' is kept, so 'Other' (3 rows) is the largest label and is dropped.
    assert {(r["label"], r["w"], r["n"]) for r in top} == {("a", "w1", 2), ("a", "w2", 1)}


def test_lag_does_not_depend_on_session_time_zone(spark):
    from quarry.functions.dates import seconds_since_midnight_of

    # 02:04 on 25 March 2018 does not exist in Berlin local time (clocks jump).
    df = spark.createDataFrame([("2018-03-25 02:04:40.5", "2018-03-22")], "t string, d string").select(
        F.col("t").cast("timestamp_ntz").alias("t"), F.col("d").cast("date").alias("d"))
    before = spark.conf.get("spark.sql.session.timeZone")
    got = []
    try:
        for tz in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got.append(df.select(seconds_since_midnight_of("d", "t")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(got)) == 1 and float(got[0]) == 3 * 86400 + 2 * 3600 + 4 * 60 + 40.5


def test_permissive_scan_then_header_promote(spark, tmp_path):
    from quarry.sources.csv import csv_scan_permissive, header_promote

    src = str(tmp_path / "one")
    _write_csv(src, "a.csv", "\n".join(AWKWARD_CSV) + "\n")
    raw = csv_scan_permissive(spark, src).drop("file_path")
    # Spark's default reading: no quote escaping, no multi-line records, and
    # the empty line skipped, so the quoted line break splits record 3.
    assert raw.count() == 8
    promoted = header_promote(raw, ["row_in_file"])
    assert promoted.columns == ["id", "note", "flag"]
    assert promoted.count() == 7
    typed = csv_scan_permissive(spark, src, escape='"', multiLine=True).drop("file_path")
    rows = header_promote(typed, ["row_in_file"]).collect()
    assert len(rows) == 6 and rows[1]["note"] == 'said "stop, now" twice'


def test_line_numbers_survive_many_splits_per_file(spark, tmp_path):
    src = str(tmp_path / "lines")
    want = {}
    for f in range(2):
        lines = [f"f{f},{i}," + "y" * (i % 29) for i in range(1500)]
        lines[3] = ""
        _write_csv(src, f"f{f}.csv", "\n".join(lines) + "\n")
        want.update({(f"f{f}.csv", i + 1): t for i, t in enumerate(lines)})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"]
               for r in X.read_line_files(spark, src).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want


def test_inferred_csv_scan_with_quoting_options(spark, tmp_path):
    from quarry.sources.csv import csv_scan_inferred

    src = str(tmp_path / "awkward")
    _write_csv(src, "a.csv", "\n".join(AWKWARD_CSV) + "\n")
    df = csv_scan_inferred(spark, src, escape='"', multiLine=True)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "int"), ("note", "string"), ("flag", "int")]
    assert df.count() == 6


def test_long_multi_line_file_is_read_by_many_tasks_like_by_the_reader(spark, tmp_path):
    from quarry.sources.csv import csv_scan_inferred

    rows = [f'{i},"note {i}\nsays ""{"x" * (i % 50)}"", so",{i / 4},2020-01-{i % 28 + 1:02d}' for i in range(3000)]
    rows[0], rows[70], rows[71] = "0", '71,"",,', '72,a,1,2020-01-01,more,"and, more"'
    src = str(tmp_path / "long")
    _write_csv(src, "a.csv", "\n".join(["id,note,score,day", *rows]) + "\n")
    whole = spark.read.csv(src, header=True, inferSchema=True, multiLine=True, escape='"')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = csv_scan_inferred(spark, src, escape='"', multiLine=True)
        assert split.select(F.spark_partition_id()).distinct().count() > 3
        assert split.dtypes == whole.dtypes
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_file_promotes_its_own_header(spark):
    from quarry.sources.csv import headers_promote

    cells = [("a", 1, "id", "note"), ("a", 2, "1", "x"), ("b", 5, "note", "id"), ("b", 6, "y", "2"),
             ("c", 1, "id", "more"), ("c", 2, "3", None), ("d", 1, None, None), ("d", 2, "4", "id")]
    found = headers_promote(spark.createDataFrame(cells, "f string, n int, _c0 string, _c1 string"), "f", "n")
    assert found.columns == ["id", "note", "more"]
    assert sorted(map(tuple, found.collect())) == [("1", "x", None), ("2", "y", None), ("3", None, None), ("4", "id", None)]


def test_cell_with_a_line_break_at_its_end_is_text(spark, tmp_path):
    from quarry.operators.inference import auto_recast, infer_types, type_evidence
    from quarry.plans.pipelines import ingest_pipeline

    names = ["i", "d", "day", "flag"]
    df = spark.createDataFrame([("12\n", "1.5\n", "2020-1-2\n", "True\n")], ", ".join(f"{n} string" for n in names))
    for row in type_evidence(df).collect():
        assert (row.non_null, row.integer_cells, row.numeric_cells, row.date_cells, row.boolean_cells) == (1, 0, 0, 0, 0)
    assert {r.inferred_type for r in infer_types(df).collect()} == {"string"}
    assert auto_recast(df).collect() == df.collect()
    src = str(tmp_path / "breaks")
    _write_csv(src, "a.csv", 'i,n\n"12\n",3\n')
    assert tuple(ingest_pipeline(spark, src, unique_table_name("breaks"), str(tmp_path / "t")).first()) == ("12\n", 3)


def test_publish_quality_saves_both_tables(spark):
    from quarry.plans.incidents import live_from_incidents, quarantined_incidents, core_incidents
    from quarry.plans.pipelines import publish_quality

    from tests.support import data_dir

    typed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "incidents.parquet"))
    folder = run_folder(spark, "test_publish")
    live, quarantine = publish_quality(typed, unique_table_name("live"), f"{folder}/live",
                                       unique_table_name("quar"), f"{folder}/quar")
    assert live.exceptAll(live_from_incidents(typed)).count() == 0
    assert live.count() == live_from_incidents(typed).count()
    assert quarantine.count() == quarantined_incidents(core_incidents(typed)).count()

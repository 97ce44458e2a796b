"""Unit tests of the generic operators, and a check that results do not
depend on how the input is partitioned."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import clean as C
from quarry.operators import profile as P
from quarry.operators.versions import match_groups, merge_latest, pick_version
from quarry.plans import analysis, quality
from tests.support import data_dir


def test_project_columns_by_list_and_pattern(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a_x int, b int, `c.x` int")
    assert C.project_columns(df, ["b", "a_x"]).columns == ["b", "a_x"]
    assert C.project_columns(df, pattern="x").columns == ["a_x", "c.x"]
    assert C.project_columns(df, pattern="").columns == ["a_x", "b", "c.x"]


def test_rename_fill_and_incomplete(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "b", float("nan")), (3, "c", 2.0)],
                               "id int, s string, x double")
    renamed = C.rename_columns(df, {"s": "S"})
    assert renamed.columns == ["id", "S", "x"]
    filled = C.fill_missing(renamed, {"S": "none"})
    assert [r["S"] for r in filled.orderBy("id").collect()] == ["none", "b", "c"]
    assert [r["id"] for r in C.drop_incomplete_rows(df).collect()] == [3]
    assert [r["id"] for r in C.drop_incomplete_rows(df, ["s"]).orderBy("id").collect()] == [2, 3]


def test_table_shape_and_group_max(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 3)], "m int, d int")
    assert tuple(P.table_shape(df).first()) == (3, 2)
    assert sorted(tuple(r) for r in P.group_max(df, ["m"], "d", "max_day").collect()) == [(1, 7), (2, 3)]


def test_summary_stats_shape(spark):
    df = spark.createDataFrame([(1, None), (3, 2)], "a int, b int")
    rows = {r["summary"]: (r["a"], r["b"]) for r in P.summary_stats(df).collect()}
    assert rows["count"] == (2.0, 1.0) and rows["mean"] == (2.0, 2.0)
    assert rows["stddev"][1] is None and rows["min"] == (1.0, 2.0)


def test_versions_are_idempotent_and_order_free(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "id int, t int, v string")
    once = merge_latest(None, df, "id", "t")
    again = merge_latest(once, df, "id", "t")
    older = merge_latest(once, df.filter(F.col("t") < 3), "id", "t")
    want = {(1, 3, "c"), (2, 1, "x")}
    for got in (once, again, older):
        assert {tuple(r) for r in got.collect()} == want
    first = {tuple(r) for r in pick_version(df, "id", "t", latest=False).collect()}
    assert first == {(1, 1, "a"), (2, 1, "x")}


def test_match_groups(spark):
    df = spark.createDataFrame([(10, "a", None), (11, "a", None), (12, "b", 1), (13, "a", 1)],
                               "id long, k string, n int")
    got = {tuple(r) for r in match_groups(df, ["k", "n"], "id").collect()}
    assert got == {(10, 10, 2), (11, 10, 2)}


@pytest.mark.parametrize("query", [
    analysis.attack_type_shares, analysis.deadliest_known_groups, analysis.region_weapon_crosstab,
    quality.distinct_values, quality.duplicate_count,
])
def test_results_do_not_depend_on_partitioning(spark, query, tmp_path):
    src = data_dir("sf0.001")
    for name in ("incidents", "countries", "code_labels", "incident_export_lines"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(7).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    a = {tuple(r) for r in query(spark, src).collect()}
    b = {tuple(r) for r in query(spark, str(tmp_path)).collect()}
    assert a == b


def test_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    from quarry.operators.versions import upsert_latest

    path = str(tmp_path / "latest")
    part = F.col("id") % 10
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (13, 1, "c")], "id int, t int, v string")
    upsert_latest(first, path, "id", "t", "p", part)
    (written,) = os.listdir(os.path.join(path, "rows"))
    later = spark.createDataFrame([(1, 5, "a2"), (11, 1, "d"), (1, 0, "old")], "id int, t int, v string")
    got = {tuple(r) for r in upsert_latest(later, path, "id", "t", "p", part).collect()}
    assert {(r[0], r[1], r[2]) for r in got} == {
        (1, 5, "a2"), (2, 1, "b"), (13, 1, "c"), (11, 1, "d")}
    (newer,) = set(os.listdir(os.path.join(path, "rows"))) - {written}
    assert "p=1" in os.listdir(os.path.join(path, "rows", newer))
    assert "p=2" not in os.listdir(os.path.join(path, "rows", newer))
    again = upsert_latest(later.unionByName(first), path, "id", "t", "p", part)
    assert {tuple(r) for r in again.collect()} == got


def test_upsert_stopped_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    from quarry.operators.versions import upsert_latest

    path, part = str(tmp_path / "latest"), F.col("id") % 10
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (None, 1, "n")], "id int, t int, v string")
    later = spark.createDataFrame([(11, 1, "d")], "id int, t int, v string")
    read = lambda df: {r["v"] for r in df.collect()}
    assert read(upsert_latest(first, path, "id", "t", "p", part)) == {"a", "b", "n"}
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upsert_latest(later, path, "id", "t", "p", part)
    assert len(os.listdir(os.path.join(path, "rows"))) == 2
    assert read(upsert_latest(first.limit(0), path, "id", "t", "p", part)) == {"a", "b", "n"}
    assert read(upsert_latest(later, path, "id", "t", "p", part)) == {"a", "b", "n", "d"}


def test_profiles_select_columns_by_pattern(spark):
    df = spark.createDataFrame([(1, "a", 3), (2, "b", 3), (None, "b", 4)],
                               "n_x int, s string, n_y int")
    prof = {r["column_name"] for r in P.column_profile(df, pattern="^n_").collect()}
    assert prof == {"n_x", "n_y"}
    vals = [(r["column_name"], r["rank"], r["value"])
            for r in P.distinct_values(df, pattern="x$", limit=2).orderBy("rank").collect()]
    assert vals == [("n_x", 1, "1"), ("n_x", 2, "2")]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, "a b", 2.5), (None, "a b", None)],
                               "`x.y` int, `with space` string, `d` double")
    prof = {r["column_name"]: r["distinct_values"] for r in P.column_profile(df).collect()}
    assert prof == {"x.y": 1, "with space": 1, "d": 1}
    miss = {r["column_name"]: r["missing"] for r in P.missing_counts(df).collect()}
    assert miss == {"x.y": 1, "with space": 0, "d": 1}
    vals = {(r["column_name"], r["rank"]): r["value"] for r in P.distinct_values(df).collect()}
    assert vals[("x.y", 1)] == "1" and vals[("x.y", 2)] is None
    summ = {r["column_name"]: r["count"] for r in P.summary_by_column(df).collect()}
    assert summ == {"x.y": 1, "with space": 2, "d": 1}


def test_crosstab_cells_sum_to_pair_count(spark):
    from quarry.operators import analyze

    rows = [(f"r{i % 4}", f"c{(i * 7) % 5}") for i in range(60)] + [(None, "c1"), ("r1", None)]
    df = spark.createDataFrame(rows, "r string, c string")
    cells = analyze.crosstab_long(df, "r", "c")
    assert cells.agg(F.sum("n")).first()[0] == 60
    totals = cells.groupBy("r").agg(F.sum("n").alias("s"), F.first("row_total").alias("t")).collect()
    assert all(x["s"] == x["t"] for x in totals)


def _jobs_for(spark, action, group):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "jobs per profile")
    try:
        action()
        return len(tracker.getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_profile_jobs_do_not_grow_with_width(spark):
    def table(width):
        cols = ", ".join(f"c{i} int" for i in range(width))
        return spark.createDataFrame([tuple(range(width)), tuple([None] * width)], cols)

    # A job per column would mean 60 more jobs for the wide table; adaptive
    # execution may add a stage depending on sizes, but no more.
    narrow, wide = table(3), table(60)
    for op in (P.missing_counts, P.summary_by_column, P.column_profile):
        few = _jobs_for(spark, lambda: op(narrow).collect(), f"narrow-{op.__name__}")
        many = _jobs_for(spark, lambda: op(wide).collect(), f"wide-{op.__name__}")
        assert many <= few + 2


def test_command_line_lists_and_runs_jobs(spark, capsys, tmp_path):
    from quarry.__main__ import main
    from quarry.jobs import JOBS

    assert "deadliest_known_groups" in JOBS and "live_incidents" in JOBS
    assert main(["list"]) == 0
    assert "top_regions" in capsys.readouterr().out
    out = str(tmp_path / "regions")
    assert main(["run", "top_regions", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == analysis.top_regions(spark, data_dir("sf0.001")).count()

"""Change log, same-day clusters, load checks and attribution on small tables
made up here, against results worked out by hand."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from quarry.operators.habits import attribute_by_habits
from quarry.operators.versions import changed_values, counts_as_of, merge_report
from quarry.plans.exports import EXPORT_COLUMNS, export_incident_reconciliation
from quarry.plans.incidents import read_incidents
from tests.support import data_dir


def test_changed_values_of_each_version(spark):
    rows = [(1, 1, "a", 0.0), (1, 1, "a", 0.0), (1, 2, "A", 0.0), (1, 3, "a", 1.5e-5), (2, 1, "x", None),
            (3, 1, None, 1.0), (3, 5, None, None)]
    df = spark.createDataFrame(rows, "id int, t int, s string, d double")
    assert sorted(tuple(r) for r in changed_values(df, "id", "t").collect()) == [
        (1, 2, "s", 1, "a", "A"), (1, 3, "d", 2, "0.0", "0.000015"), (1, 3, "s", 2, "A", "a"), (3, 5, "d", 1, "1.0", None)]


def test_load_records_against_stored_versions(spark, tmp_path):
    stored = read_incidents(spark, data_dir("sf0.001")).filter("nkill = 2 and city is not null").limit(1)
    stored.union(stored).write.parquet(str(tmp_path / "incidents.parquet"))
    row = stored.first().asDict()

    def line(**changes) -> str:
        cells = {**row, **changes}
        return ",".join('"' + str(cells.get(c) if cells.get(c) is not None else "") + '"' for c in EXPORT_COLUMNS if c != "summary")

    lines = [",".join(EXPORT_COLUMNS), line(), line(nkill="2.0"), line(nkill="two"), line(city=row["city"] + " "),
             line(eventid=5), line(eventid="5x"), line(nkill="")]
    spark.createDataFrame([("f", i + 1, dt.datetime(2020, 1, 1), x) for i, x in enumerate(lines)],
                          "file_name string, line_no int, received_at timestamp_ntz, line string").write.parquet(
        str(tmp_path / "incident_load_lines.parquet"))
    found = export_incident_reconciliation(spark, str(tmp_path)).orderBy("line_no").collect()
    own = row["eventid"]
    assert [tuple(r)[2:] for r in found] == [
        (own, True, True), (own, True, True), (own, True, False), (own, True, False), (5, False, False),
        (None, False, False), (own, True, False)]


def test_groups_are_known_by_their_habits(spark):
    draw = random.Random(3)
    rows = [(i, 1 + i % 2, 1, 1, 1, 0, draw.gauss(10 * (i % 4), 1), draw.gauss(5, 1), 1990 + i % 4, f"g{i % 4}")
            for i in range(400)]
    names = "id long, country int, attacktype1 int, targtype1 int, weaptype1 int, suicide int, latitude double, longitude double, iyear int, g string"
    known = spark.createDataFrame(rows, names)
    odd = [(1000, 1, None, None, None, None, None, None, None, None), (1001, None, 1, 1, 1, 0, 30.0, 5.0, 1993, None),
           (1002, 1, 9, 9, 9, 1, 20.0, None, 1992, None), (1002, 1, 9, 9, 9, 1, 20.0, None, 1992, None)]
    asked = known.filter("id % 5 = 0").union(spark.createDataFrame(odd, names))
    found = {r.id: r for r in attribute_by_habits(known.filter("id % 5 > 0"), asked.drop("g"), "id", "g").collect()}
    assert len(found) == 83 and all(0 <= r.confidence <= 1 and r.suggested_group for r in found.values())
    assert sum(found[i].suggested_group == f"g{i % 4}" for i in range(0, 400, 5)) >= 78
    assert found[1002].suggested_group == "g2"


def test_equal_groups_are_told_apart_without_sorting_scores(spark):
    names = "id long, country int, attacktype1 int, targtype1 int, weaptype1 int, suicide int, latitude double, longitude double, iyear int, g string"
    known = spark.createDataFrame([(i, 1, 1, 1, 1, 0, 5.0, 5.0, 1990, g) for i, g in enumerate(["b", "c", "a"])], names)
    found = attribute_by_habits(known, known.drop("g"), "id", "g")
    assert [(r.suggested_group, round(r.confidence, 9)) for r in found.collect()] == [("c", round(1 / 3, 9))] * 3
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def copies_of_a_row(spark, df) -> int:
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    text = df._jdf.queryExecution().analyzed().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    return max((line.count("struct(") for line in text.splitlines() if "Generate inline" in line), default=1)


def test_counts_as_known_each_year(spark):
    rows = [(1, "2001-05-01", 1990, 2), (1, "2001-06-01", 1990, 3), (1, "2001-06-01", 1990, 3), (1, "2004-01-01", 1991, 5),
            (2, "2003-12-31", 1990, 1)]
    df = spark.createDataFrame(rows, "id int, t string, y int, v int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    found = {tuple(r) for r in counts_as_of(df, "id", "t", "y", {"v": F.col("v")}).collect()}
    assert found == {(2001, 1990, 1, 3), (2002, 1990, 1, 3), (2003, 1990, 2, 4), (2004, 1990, 1, 1), (2004, 1991, 1, 5)}


def test_merge_tells_what_changed_and_settles_ties(spark):
    stored = spark.createDataFrame(
        [(1, "a", 5), (1, "old", 2), (2, "b", 5), (3, None, 5), (4, "d", 9), (4, "d", 9)], "id int, v string, t int")
    new = spark.createDataFrame(
        [(1, "A", 5, "f", 1), (2, "x", 7, "f", 2), (2, "y", 7, "g", 1), (2, "z", 7, "g", 2), (3, None, 6, "f", 3),
         (4, "late", 8, "f", 4), (5, "e", 1, "f", 5)], "id int, v string, t int, file string, line int")
    once = merge_report(stored, new, "id", "t", ["file", "line"])
    assert sorted((tuple(r) for r in once.collect()), key=lambda r: r[0]) == [
        (1, "A", 5, "updated"), (2, "z", 7, "updated"), (3, None, 6, "unchanged"), (4, "d", 9, "unchanged"), (5, "e", 1, "inserted")]
    again = merge_report(once.drop("change"), new, "id", "t", ["file", "line"])
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert again.drop("change").exceptAll(once.drop("change")).count() == 0

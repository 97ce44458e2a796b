"""Checks against independent brute-force versions: export records against
Python's csv module, the raw archive against the record count, and the
schema report against the table's own schema."""

import csv
import io
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import exports, quality
from tests.support import data_root

SCALES = ["sf0.001", "odd"]


def _python_records(lines_rows, width):
    """Records of each file parsed by Python's csv module."""
    by_file = {}
    for r in lines_rows:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = {}
    for name, rows in by_file.items():
        text = "\n".join(t for _, t in sorted(rows))
        reader = csv.reader(io.StringIO(text, newline=""))
        prev = 0
        for fields in reader:
            start, prev = prev + 1, reader.line_num
            if start == 1 or not fields:
                continue
            cells = [f if f != "" else None for f in fields[:width]]
            cells += [None] * (width - len(cells))
            out[(name, start)] = (len(fields), tuple(cells))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_export_records_match_python_csv(spark, scale):
    d = os.path.join(data_root(), scale)
    lines = exports.read_export_lines(spark, d).collect()
    want = _python_records(lines, len(exports.EXPORT_COLUMNS))
    got = {(r["file_name"], r["line_no"]): (r["n_fields"], tuple(r[c] for c in exports.EXPORT_COLUMNS))
           for r in exports.export_records(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_raw_archive_holds_every_record(spark, scale):
    d = os.path.join(data_root(), scale)
    raw = exports.ingest_raw_inferred(spark, d)
    assert raw.count() == exports.export_records(spark, d).count()
    assert raw.columns[:len(exports.EXPORT_COLUMNS)] == exports.EXPORT_COLUMNS


def test_schema_report_equals_table_schema(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = [tuple(r) for r in quality.incidents_schema_report(spark, d).orderBy("position").collect()]
    table = spark.read.parquet(os.path.join(d, "incidents.parquet"))
    assert got == [(i + 1, n, t) for i, (n, t) in enumerate(table.dtypes)]
    assert got[-1] == (27, "received_at", "timestamp_ntz")


def test_group_density_matches_numpy(spark):
    import random


    from quarry.operators.stats import group_density

    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 9))) for _ in range(40)]
    rows += [("b", float(rng.gauss(50, 5))) for _ in range(25)]
    rows += [("c", 3.0), ("c", 3.0), ("d", 1.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["label"], r["point"]): (r["x"], r["density"])
           for r in group_density(df, "v", "g", variable="v").collect()}
    values = {}
    for g, v in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    total = sum(len(v) for v in values.values())
    want = {}
    for g, vs in values.items():
        arr = np.array(vs)
        if len(arr) < 2 or arr.std(ddof=1) == 0:
            continue
        h = arr.std(ddof=1) * len(arr) ** (-0.2)
        xs = np.linspace(arr.min() - 3 * h, arr.max() + 3 * h, 200)
        dens = np.exp(-(((xs[:, None] - arr[None, :]) / h) ** 2) / 2).sum(axis=1) / math.sqrt(
            2 * math.pi) / (total * h)
        for j, (x, d) in enumerate(zip(xs, dens)):
            want[(g, j)] = (x, d)
    assert set(got) == set(want)
    for k, (x, d) in want.items():
        assert math.isclose(got[k][0], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-12)


def test_densities_of_very_many_groups(spark):
    from quarry.operators.stats import group_density

    rows = spark.range(300_000).select(F.floor(F.col("id") / 3).alias("g"), (F.col("id") % 3).cast("double").alias("v"))
    found = group_density(rows, "v", "g", grid=3)
    n, groups, least, most = found.filter("point = 1").agg(
        F.count("*"), F.count_distinct("label"), F.min("density"), F.max("density")).first()
    # Values 0, 1 and 2 with a standard deviation of 1, seen from the middle.
    h = 3 ** -0.2
    want = (1 + 2 * math.exp(-1 / h ** 2 / 2)) / math.sqrt(2 * math.pi) / (300_000 * h)
    assert (n, groups) == (100_000, 100_000) and math.isclose(least, want) and math.isclose(most, want)


def test_correlations_with_gaps_and_a_constant_column(spark):
    from quarry.operators.stats import correlation_matrix

    draw = np.random.default_rng(3)
    x, y = draw.normal(size=200), draw.normal(size=200)
    rows = [(float(a) + 1e6, float(a + b), None if i % 3 else float(b), 7) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, c double, `d.e` int")
    matrix = correlation_matrix(df, df.columns)
    found = {(r.column_x, r.column_y): r.r for r in matrix.collect()}
    assert len(found) == 16 and all(found[p, "d.e"] is found["d.e", p] is None for p in df.columns)
    assert found["a", "a"] == found["c", "c"] == 1 and found["a", "b"] == found["b", "a"]
    assert math.isclose(found["a", "b"], np.corrcoef(x, x + y)[0, 1], rel_tol=1e-7)
    assert math.isclose(found["b", "c"], np.corrcoef((x + y)[::3], y[::3])[0, 1], rel_tol=1e-7)

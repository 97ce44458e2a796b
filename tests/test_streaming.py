"""Streaming jobs end equal to their batch counterparts whatever the split
of the input into deliveries, and a restart on the same checkpoint neither
loses nor repeats rows.  The incident rows are taken from the small test
tables; the export files are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.versions import pick_version
from quarry.plans.incidents import live_from_incidents, quarantined_incidents, core_incidents
from quarry.streaming import daily, exports, first_seen, live
from quarry.streaming.common import drain, file_stream
from tests.support import data_dir


@pytest.fixture(scope="module")
def incidents(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "incidents.parquet")).cache()


def _same(a, b):
    a = a.select(*b.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, landing, cuts):
    """Write deliveries split at the received_at cut points, in order."""
    bounds = [None] + cuts + [None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col("received_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("received_at") <= F.lit(hi))
        part.coalesce(1).write.parquet(f"{landing}/{i:03d}")


def _cuts(df, n):
    qs = [i / n for i in range(1, n)]
    if not qs:
        return []
    return sorted(set(df.agg(F.percentile_approx("received_at", qs, 10000)).first()[0]))


@pytest.mark.parametrize("deliveries", [1, 4])
def test_live_stream_equals_batch_for_any_split(spark, incidents, deliveries):
    root = tempfile.mkdtemp(prefix="live-")
    _land(incidents, f"{root}/in", _cuts(incidents, deliveries))
    stream = file_stream(spark, f"{root}/in", incidents.schema, max_files_per_trigger=1,
                         recursiveFileLookup="true")
    for q in live.start_live_streams(stream, f"{root}/live", f"{root}/q", f"{root}/cp"):
        drain(q)
    assert _same(spark.read.parquet(f"{root}/live"), live_from_incidents(incidents))
    assert _same(spark.read.parquet(f"{root}/q"), quarantined_incidents(core_incidents(incidents)))


def test_streams_resume_after_a_stop(spark, incidents):
    root = tempfile.mkdtemp(prefix="resume-")
    cuts = _cuts(incidents, 4)
    early = incidents.filter(F.col("received_at") <= F.lit(cuts[1]))
    late = incidents.filter(F.col("received_at") > F.lit(cuts[1]))
    early.coalesce(1).write.parquet(f"{root}/in/000")

    def run():
        stream = file_stream(spark, f"{root}/in", incidents.schema, max_files_per_trigger=1,
                             recursiveFileLookup="true")
        drain(daily.start_daily_counts(stream, f"{root}/daily", f"{root}/cp_daily"))
        drain(first_seen.start_first_seen(stream, f"{root}/first", f"{root}/cp_first"))

    run()
    run()  # a rerun with nothing new changes nothing
    late.coalesce(1).write.parquet(f"{root}/in/001")
    run()
    live_rows = live_from_incidents(incidents).filter(F.col("Datetime").isNotNull())
    want_daily = live_rows.groupBy("Datetime").agg(F.count(F.lit(1)).alias("n"))
    assert _same(daily.current_daily_counts(spark, f"{root}/daily"), want_daily)
    got_first = first_seen.emitted(spark, f"{root}/first", incidents.schema)
    assert got_first.select("eventid").distinct().count() == got_first.count()
    assert _same(got_first, pick_version(incidents, "eventid", "received_at", latest=False))


def test_export_stream_skips_resent_files_and_quarantines(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    # Made-up export files: a header, one good record spanning two lines,
    # one short record; the second file is a resend of the first.
    header = "id,note,flag"
    body = [header, '1,"first line', 'second line",1', "2,short"]
    other = [header, "3,x,0"]
    for i, lines in enumerate([body, other, body]):
        spark.createDataFrame([(t,) for t in lines], "v string").coalesce(1).write.text(
            f"{root}/in/{i:03d}")
        if i == 0:
            q = exports.start_export_ingest(
                spark, f"{root}/in", ["id", "note", "flag"],
                {"id": "int", "note": "string", "flag": "int"},
                f"{root}/typed", f"{root}/bad", f"{root}/loaded", f"{root}/cp")
            drain(q)
    drain(exports.start_export_ingest(
        spark, f"{root}/in", ["id", "note", "flag"], {"id": "int", "note": "string", "flag": "int"},
        f"{root}/typed", f"{root}/bad", f"{root}/loaded", f"{root}/cp"))
    rows = sorted(tuple(r) for r in exports.typed_table(
        spark, f"{root}/typed", ["id", "note", "flag"],
        {"id": "int", "note": "string", "flag": "int"}).collect())
    assert rows == [(1, "first line\nsecond line", 1), (2, "short", None), (3, "x", 0)]
    bad = spark.read.parquet(f"{root}/bad").collect()
    assert [(r["n_fields"], r["record"]) for r in bad] == [(2, "2,short")]


def test_export_stream_numbers_lines_across_splits(spark):
    from quarry.sources import exports as X

    root = tempfile.mkdtemp(prefix="exports-split-")
    # A made-up export file long enough to be read in many splits, with
    # quoted fields that hold commas and line breaks.
    lines = ["id,note,flag"]
    for i in range(1500):
        lines += [f'{i},"row {i}, part one', f'part two",{i % 2}'] if i % 3 == 0 else [f"{i},plain {i},1"]
    spark.createDataFrame([(t,) for t in lines], "v string").coalesce(1).write.text(f"{root}/in/000")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        drain(exports.start_export_ingest(
            spark, f"{root}/in", ["id", "note", "flag"],
            {"id": "int", "note": "string", "flag": "int"},
            f"{root}/typed", f"{root}/bad", f"{root}/loaded", f"{root}/cp"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = exports.typed_table(spark, f"{root}/typed", ["id", "note", "flag"],
                              {"id": "int", "note": "string", "flag": "int"})
    table = spark.createDataFrame([("f", i + 1, None, t) for i, t in enumerate(lines)],
                                  "file_name string, line_no int, received_at timestamp_ntz, line string")
    want = X.export_records(table, ["id", "note", "flag"]).select(
        F.col("id").cast("int"), "note", F.col("flag").cast("int"))
    assert got.count() == 1500
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

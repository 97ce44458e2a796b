"""Jobs on small tables made up here, against results worked out by hand."""

from pyspark.sql import functions as F

from quarry.operators import analyze
from quarry.plans import exports, quality
from quarry.plans.incidents import read_incidents
from tests.support import data_dir


def test_missing_codes_are_counted_beside_the_names(spark, tmp_path):
    rows = read_incidents(spark, data_dir("sf0.001")).limit(20)
    rows.withColumn("country", F.lit(None).cast("int")).withColumn("region", F.lit(None).cast("int")).write.parquet(
        str(tmp_path / "incidents.parquet"))
    found = {r.column_name: r.missing for r in quality.missing_counts(spark, str(tmp_path)).collect()}
    assert (found["country"], found["region"], found["country_txt"], found["eventid"]) == (20, 20, 0, 0)


def test_crosstab_has_no_limit_on_labels(spark):
    df = spark.range(10_002).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"))
    cells = analyze.crosstab_long(df, "r", "c")
    assert cells.agg(F.count("*"), F.sum("n")).first() == (20_004, 10_002)


def test_text_scan_of_plain_quoted_short_long_and_very_long_lines(spark, tmp_path):
    quotes = '""' * 100_000
    lines = [",".join(exports.EXPORT_COLUMNS), "", '1,"a, b"', '2,5" pipe,x', ",".join(map(str, range(30))), f'3,"{quotes}"']
    spark.createDataFrame([("f", i + 1, None, x) for i, x in enumerate(lines)],
                          "file_name string, line_no int, received_at timestamp, line string").write.parquet(
        str(tmp_path / "incident_export_lines.parquet"))
    found = {r.eventid: r for r in exports.export_text_scan(spark, str(tmp_path)).collect()}
    assert len(found["1"]) == 22 and found["1"][:3] == ("1", "a, b", None)
    assert found["2"][:4] == ("2", '5" pipe', "x", None) and found["0"][21] == "21"
    assert found["3"].iyear == '"' * 100_000


def test_shapes(spark):
    found = {r.table_name: (r.n_rows, r.n_columns) for r in quality.table_shape(spark, data_dir("sf0.001")).collect()}
    live = quality.live_incidents(spark, data_dir("sf0.001"))
    assert found == {"typed": (read_incidents(spark, data_dir("sf0.001")).count(), 27), "live": (live.count(), len(live.columns))}

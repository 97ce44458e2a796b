"""Export files ingested from CSV files on storage give the same typed rows
as the same files ingested from the table of their lines."""

from pyspark.sql import functions as F

from quarry.plans import exports
from quarry.sources import exports as X
from quarry.workspace import unique_table_name
from tests.support import data_dir


def test_ingest_from_files_equals_ingest_from_lines(spark, tmp_path):
    lines = exports.read_export_lines(spark, data_dir("sf0.01"))
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    src = tmp_path / "files"
    for i, name in enumerate(sorted(names)):
        text = [r["line"] for r in lines.filter(F.col("file_name") == name).orderBy("line_no")
                .select("line").collect()]
        (src / f"{i:03d}").mkdir(parents=True)
        (src / f"{i:03d}" / "export.csv").write_text("\n".join(text) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from_files, _ = exports.ingest_export_files(
            spark, X.read_line_files(spark, str(src)), unique_table_name("from_files"),
            str(tmp_path / "a"))
        rows_files = sorted(map(tuple, from_files.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    from_lines, schema = exports.ingest_export_files(
        spark, lines, unique_table_name("from_lines"), str(tmp_path / "b"))
    assert from_files.schema == from_lines.schema
    assert rows_files == sorted(map(tuple, from_lines.collect()), key=repr)
    assert [r["column_name"] for r in schema.orderBy("position").collect()] == exports.EXPORT_COLUMNS

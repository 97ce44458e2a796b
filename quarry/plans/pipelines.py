"""The two end-to-end jobs as functions of data, for use outside the
registered queries: ingest CSV files from storage into a typed table, and
turn a typed table into the live and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.inference import auto_recast
from quarry.plans.incidents import core_incidents, live_from_valid, quarantined_incidents, valid_incidents
from quarry.sources.exports import export_records, header_names, read_line_files
from quarry.sources.tables import table_create, table_overwrite
from quarry.workspace import cut_lineage


def ingest_pipeline(spark: SparkSession, path: str, table: str, table_path: str,
                    strategy: str = "all", reader: str = "lines", **csv_options) -> DataFrame:
    """CSV files under ``path`` to a new typed Parquet table: read every
    column as text with each file's header row as column names, infer and
    apply one type per column (``strategy`` "all" or "first", see
    ``auto_recast``), save (failing if the table exists) and read back.

    ``reader="lines"`` (the default) reads the files line by line, numbers
    each file's lines across its read splits and rebuilds the CSV records
    (quoted commas, doubled quotes and line breaks allowed), so a huge file
    is spread across tasks; the header is taken from the earliest file, and
    the parsed records are checkpointed once for the two passes of typing.
    ``reader="spark"`` uses Spark's own multi-line CSV reader instead (one
    task per file), with ``csv_options`` passed through."""
    if reader == "lines":
        lines = read_line_files(spark, path)
        names = header_names(lines)
        records = cut_lineage(export_records(lines, names))
        order = ["received_at", "file_name", "line_no"] if strategy == "first" else None
        typed = auto_recast(records, strategy, order_by=order, columns=names)
        return table_create(typed, table, table_path)
    opts = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"',
            **csv_options}
    texts = spark.read.options(**opts).csv(path)
    names = texts.columns
    # Position of each row in its file: files are read whole, in order.
    ordered = texts.withColumn("__order", F.struct(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id()))
    order = ["__order"] if strategy == "first" else None
    typed = auto_recast(ordered, strategy, order_by=order, columns=names)
    return table_create(typed, table, table_path)


def quality_pipeline(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(live, quarantine)`` from a typed incident table, both lazy."""
    core = core_incidents(typed)
    return live_from_valid(valid_incidents(core)), quarantined_incidents(core)


def publish_quality(typed: DataFrame, live_table: str, live_path: str, quarantine_table: str,
                    quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Run the quality pipeline and save both outputs, replacing earlier
    versions; returns the tables read back."""
    live, quarantine = quality_pipeline(typed)
    return (table_overwrite(live, live_table, live_path),
            table_overwrite(quarantine, quarantine_table, quarantine_path))

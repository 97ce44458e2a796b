"""Load export files as they are delivered into the typed table.

Each micro-batch holds the lines of newly delivered files, read line by line
so that a large file is split across tasks like any text file.  Each file's
lines are numbered (see ``quarry.sources.exports.number_lines``),
fingerprinted and compared with the fingerprints of files already loaded; a file identical to an earlier one (by content and
line count) adds nothing.  Accepted files are parsed with the batch record
rules, converted to a schema fixed beforehand (a cell that does not fit its
type is NULL), appended to the typed table, and malformed records go to a
quarantine folder -- all written under the batch id, so a replayed batch
does not load a file twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.operators.inference import recast
from quarry.sources import exports as X
from quarry.streaming.common import EpochTable

_SPARK_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
                "float": FloatType(), "date": DateType(), "boolean": BooleanType(),
                "string": StringType()}

LOADED_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("n_lines", LongType()),
    StructField("fp1", StringType()), StructField("fp2", StringType()),
])
MALFORMED_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", IntegerType()),
    StructField("n_fields", IntegerType()), StructField("record", StringType()),
])


def start_export_ingest(spark: SparkSession, landing: str, columns: list[str],
                        types: Mapping[str, str], table_path: str, quarantine_path: str,
                        state_path: str, checkpoint: str, max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    schema = StructType([StructField(c, _SPARK_TYPES[types[c]]) for c in columns])
    typed = EpochTable(table_path, schema)
    loaded = EpochTable(state_path, LOADED_SCHEMA)
    malformed = EpochTable(quarantine_path, MALFORMED_SCHEMA)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = X.line_rows(reader.option("recursiveFileLookup", "true").load(landing))

    def load(batch: DataFrame, epoch: int) -> None:
        lines = X.number_lines(batch).persist()
        fps = X.file_fingerprints(lines).select(
            "file_name", "received_at", "n_lines", F.col("fp1").cast("string").alias("fp1"),
            F.col("fp2").cast("string").alias("fp2"))
        first = Window.partitionBy("n_lines", "fp1", "fp2").orderBy("received_at", "file_name")
        in_batch = fps.withColumn("__r", F.row_number().over(first)).filter(F.col("__r") == 1)
        known = loaded.read(batch.sparkSession, before=epoch).select("n_lines", "fp1", "fp2")
        accepted = in_batch.join(known, ["n_lines", "fp1", "fp2"], "left_anti").select(
            "file_name", "n_lines", "fp1", "fp2").persist()
        accepted_lines = lines.join(accepted.select("file_name"), "file_name", "left_semi")
        records = X.export_records(accepted_lines, columns).persist()
        typed.write(recast(records.select(*columns), dict(types)), epoch)
        malformed.write(records.filter(F.col("n_fields") != F.col("n_columns")), epoch)
        loaded.write(accepted, epoch)
        for df in (records, accepted, lines):
            df.unpersist()

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def typed_table(spark: SparkSession, table_path: str, columns: list[str],
                types: Mapping[str, str]) -> DataFrame:
    schema = StructType([StructField(c, _SPARK_TYPES[types[c]]) for c in columns])
    return EpochTable(table_path, schema).read(spark)



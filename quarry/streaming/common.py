"""Shared pieces of the streaming jobs: sources, epoch-keyed tables and
running a query until the landing folder is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.errors import AnalysisException


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A stream of the files landing in ``folder`` with a fixed schema, in
    arrival (modification time) order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything that had
    landed when it started, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class EpochTable:
    """A Parquet table written one micro-batch at a time, in folders named
    by batch id.  Writing a batch replaces only that batch's folder, so a
    batch replayed after a failure is written once; readers see every batch,
    or only the batches before a given one.

    With ``part`` (an integer column of the rows), each batch folder is
    further partitioned by it, and readers can restrict ``part`` to a few
    values so that only those folders are listed and read.
    """

    def __init__(self, path: str, schema: StructType, part: str | None = None,
                 cluster_by: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self.cluster_by = cluster_by

    def write(self, df: DataFrame, epoch: int) -> None:
        names = self.schema.fieldNames() + ([self.part] if self.part else [])
        out = df.select(*names)
        if self.part:
            # Range partitioning on (part, cluster_by) gives few files per
            # partition value while still splitting a large one across tasks.
            keys = [self.part] + ([self.cluster_by] if self.cluster_by else [])
            out = out.repartitionByRange(*keys)
        writer = out.write.mode("overwrite")
        if self.part:
            writer = writer.partitionBy(self.part)
        writer.parquet(f"{self.path}/epoch={epoch}")

    def read(self, spark: SparkSession, before: int | None = None,
             parts: list | None = None) -> DataFrame:
        extra = [StructField("epoch", LongType())]
        if self.part:
            extra.insert(0, StructField(self.part, IntegerType()))
        full = StructType(list(self.schema.fields) + extra)
        try:
            df = spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.filter(F.col("epoch") < before)
        if self.part and parts is not None:
            df = df.filter(F.col(self.part).isin(*parts))
        return df.select(*self.schema.fieldNames())

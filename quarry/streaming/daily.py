"""Maintain incidents per date as records stream in.

Rows are cleaned and deduplicated as live rows (state-store
``dropDuplicates``), then counted per date by a streaming aggregation whose
state holds one counter per date -- a size bounded by the calendar, not by
the data.  No watermark is set, so a record of any age still updates its
date.  After each batch the complete count table is written under that
batch's id; the newest batch folder is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from quarry.streaming.common import EpochTable
from quarry.streaming.live import live_rows

DAILY_SCHEMA = StructType([StructField("Datetime", DateType()), StructField("n", LongType())])


def start_daily_counts(incidents: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    counts = live_rows(incidents).filter(F.col("Datetime").isNotNull()).groupBy("Datetime").agg(
        F.count(F.lit(1)).alias("n"))
    table = EpochTable(table_path, DAILY_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The count table as of the newest completed batch."""
    every = spark.read.schema(StructType(DAILY_SCHEMA.fields + [StructField("epoch", LongType())]))
    df = every.parquet(table_path)
    newest = df.agg(F.max("epoch")).scalar()
    return df.filter(F.col("epoch") == newest).select("Datetime", "n")

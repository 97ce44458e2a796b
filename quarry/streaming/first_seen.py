"""Emit each incident once, when first delivered.

Within a micro-batch the earliest delivery of each id is kept (a
``min_by`` aggregation).  Ids already emitted by earlier batches are found
by scanning the id column of the emitted table against the batch's ids,
broadcast after a size check, so the emitted table -- which grows with the
data -- is never shuffled; the emitted table is partitioned by the year in
the id, and only the years present in the batch are read.  Output is written per batch id, and earlier
batches are read strictly before the current id, so a replayed batch emits
the same rows again into the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.versions import pick_version
from quarry.streaming.common import EpochTable


def id_year(col: str = "eventid"):
    """The recorded year in the first four digits of a 17-digit incident id;
    every version of an incident shares it."""
    return F.expr(f"`{col}` div {10**13}").cast("int")


def start_first_seen(incidents: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    table = EpochTable(out_path, incidents.schema, part="id_year", cluster_by="eventid")

    def emit(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first = pick_version(batch, "eventid", "received_at", latest=False).withColumn(
            "id_year", id_year()).persist()
        years = [r[0] for r in first.select("id_year").distinct().collect()]
        ids = first.select("eventid")
        # Only the id years present in this batch are read from the history.
        seen = table.read(spark, before=epoch, parts=years).select("eventid").join(
            ids, "eventid", "left_semi")
        fresh = first.join(seen, "eventid", "left_anti")
        table.write(fresh, epoch)
        first.unpersist()

    writer = (incidents.writeStream.foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """Every incident emitted so far, first delivery of each."""
    return EpochTable(out_path, schema, part="id_year").read(spark)

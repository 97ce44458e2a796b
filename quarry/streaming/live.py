"""Keep the live and quarantine tables current as incident records arrive.

Quarantine rows are appended as they come (repeats kept).  Live rows are
cleaned exactly as in the batch job and deduplicated over the 14 core
columns with streaming ``dropDuplicates``: the seen rows live in Spark's
checkpointed, partitioned state store, so a row whose copy arrived in any
earlier batch -- however late -- is dropped, and the final table equals the
batch result whatever the split into batches.  Both outputs use the file
sink, which commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.incidents import (
    CORE_NAMES,
    core_incidents,
    quarantined_incidents,
    repair_incidents,
    valid_incidents,
)
from quarry.operators.clean import add_date_columns


def live_rows(incidents: DataFrame) -> DataFrame:
    """Streaming live rows: valid, repaired, deduplicated, dated."""
    repaired = repair_incidents(valid_incidents(core_incidents(incidents)))
    unique = repaired.dropDuplicates(CORE_NAMES)
    return add_date_columns(unique, "Year", "Month", "Day", "Datetime", "Month_of_Year")


def start_live_streams(incidents: DataFrame, live_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the live and quarantine streams over a stream of typed incident
    records; returns both queries."""
    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    quarantine = quarantined_incidents(core_incidents(incidents))
    return (start(live_rows(incidents), live_path, "live"),
            start(quarantine, quarantine_path, "quarantine"))

"""Running (prefix) aggregates over long ordered sequences, split into
fixed-size chunks so that no single sequence -- however long -- is sorted in
one task.

Within a chunk a window computes the running value; a second, much smaller
window over per-chunk totals supplies the carry from earlier chunks.  Both
windows are partitioned by (sequence, chunk), so the carry joins back
without reshuffling the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def running_aggregate(
    df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
    how: str = "sum", chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the inclusive running ``sum`` or ``max`` of ``value``
    over rows of the same ``group`` ordered by the integral column ``order``."""
    fn = {"sum": F.sum, "max": F.max}[how]
    keys = list(group) + ["__chunk"]
    chunked = df.withColumn("__chunk", F.floor(F.col(order) / chunk).cast("bigint"))
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    with_run = chunked.withColumn("__run", fn(F.col(value)).over(within))
    per_chunk = chunked.groupBy(*keys).agg(fn(F.col(value)).alias("__tot"))
    earlier = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, fn(F.col("__tot")).over(earlier).alias("__carry"))
    joined = with_run.join(carry, keys, "left")
    if how == "sum":
        combined: Column = F.coalesce(F.col("__carry"), F.lit(0)) + F.coalesce(F.col("__run"), F.lit(0))
    else:
        combined = F.greatest(F.col("__carry"), F.col("__run"))
    return joined.withColumn(out, combined).drop("__chunk", "__run", "__carry")

"""Ranking without gathering a whole result into one task.

``number_rows`` gives every row its 1-based position in a total order.  A
window without ``partitionBy`` would send all rows to a single task; here the
rows are range-partitioned and sorted by Spark, each row keeps its position
inside its partition, and only one count per partition -- a table whose size
is the partition count -- is combined on the side.

``top_rows`` is the bounded case: the first ``k`` rows of an order, which
Spark plans as a per-partition top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.workspace import cut_lineage


# A table of at most this many short rows is sent to every task.
BROADCAST_ROWS = 100_000


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "rank",
    within: Sequence[str] = (), as_type: str = "int",
) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``.

    ``order`` should be a total order (end it with a unique key) so that the
    numbering is deterministic.  With ``within`` (columns that ``order``
    starts with), numbering restarts at 1 for each value of those columns, NULL
    being a value.  ``as_type`` is the number's type; take ``bigint`` where a
    group may hold more than two billion rows.

    The sorted rows are checkpointed once so that the per-partition counts
    and the numbered rows come from the same materialization; the checkpoint
    also cuts the lineage.  Groups are contiguous there, so each partition has
    one start for each of its groups, and a group that runs over several
    partitions is never brought together.
    """
    pid, pos = "__quarry_pid", "__quarry_pos"
    numbered_once = (
        df.orderBy(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write read the sorted rows instead
    # of sorting them a second time; afterwards only the checkpoint is used.
    sorted_rows = cut_lineage(numbered_once)
    numbered_once.unpersist()
    keys = [F.col(pid), *[F.col(f"`{w}`") for w in within]]
    names = [f"__quarry_k{i}" for i in range(len(keys))]
    parts = sorted_rows.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(
        F.count(F.lit(1)).alias("__quarry_n"), F.min(pos).alias("__quarry_first"))
    # Rows of the same group in earlier partitions.
    before = Window.partitionBy(*names[1:]).orderBy(names[0]).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*names, (
        F.coalesce(F.sum("__quarry_n").over(before), F.lit(0)) - F.col("__quarry_first") + 1).alias("__quarry_start"))
    if within:
        starts = cut_lineage(starts)
    if not within or starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    same = functools.reduce(Column.__and__, [k.eqNullSafe(F.col(n)) for k, n in zip(keys, names)])
    return sorted_rows.join(starts, same).withColumn(
        name, (F.col("__quarry_start") + F.col(pos)).cast(as_type)).drop(pid, pos, "__quarry_start", *names)


def top_rows(
    df: DataFrame, order: Sequence[Column], k: int, skip: int = 0, name: str = "rank"
) -> DataFrame:
    """Rows at positions ``skip + 1`` to ``skip + k`` of ``order``, numbered
    1-based in ``name`` (so the first kept row has rank ``skip + 1``).

    Only ``skip + k`` rows ever leave the per-partition top-k, so the window
    that numbers them is bounded.
    """
    head = df.orderBy(*order).limit(skip + k)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(name) > skip)

"""Record versions: keeping the latest (or first) delivery per key, merging
new deliveries into a stored table, and grouping records that agree on every
descriptive field."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def pick_version(df: DataFrame, key: str, order: str, latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest (``latest``) or
    smallest ``order`` value.  Rows equal in key and order must be identical.

    A ``max_by``/``min_by`` aggregation: map-side partial aggregation keeps
    a single candidate per key and task, so a key delivered a billion times
    still ships one row per task.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    pick = F.max_by(row, F.col(order)) if latest else F.min_by(row, F.col(order))
    return df.groupBy(key).agg(pick.alias("__v")).select("__v.*").select(*cols)


def merge_latest(stored: DataFrame | None, deliveries: DataFrame, key: str, order: str) -> DataFrame:
    """The stored table after an upsert of ``deliveries``: new keys inserted,
    a stored row replaced only by a later ``order`` value.

    Defined as the latest version over the union, it is idempotent (merging
    the same or older deliveries again changes nothing) and independent of
    delivery order.
    """
    both = deliveries if stored is None else stored.unionByName(deliveries.select(*stored.columns))
    return pick_version(both, key, order, latest=True)


def _parts(spark: SparkSession, path: str) -> tuple[int, dict[object, str]]:
    """How often the table at ``path`` was merged into, and the folder that
    holds each of its parts now."""
    try:
        lists = spark.read.parquet(f"{path}/parts")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = lists.agg(F.max("merge")).first()[0] or 0
    return newest, {r["part"]: r["folder"] for r in lists.filter(F.col("merge") == newest).collect()}


def _read_parts(spark: SparkSession, path: str, part: str, parts: dict[object, str]) -> DataFrame:
    names = {value: "__HIVE_DEFAULT_PARTITION__" if value is None else value for value in parts}
    return spark.read.option("basePath", f"{path}/rows").parquet(
        *[f"{path}/rows/folder={folder}/{part}={names[value]}" for value, folder in parts.items()]).drop("folder")


def upsert_latest(deliveries: DataFrame, path: str, key: str, order: str, part: str,
                  part_expr: Column) -> DataFrame:
    """Merge ``deliveries`` into the table at ``path``, keyed by ``key``: new
    keys are inserted and a stored row is replaced only by a row with a later
    ``order`` value.  Returns the table read back.

    The table is partitioned by ``part`` = ``part_expr``, an integer that must
    be a function of the key alone, so that every version of a key lives in one
    partition; there are few of them.  Only the partitions that a delivery
    touches are read and merged, into a new folder.  One small file then lists
    where each partition is: until it is there, readers see the table as it was,
    so a merge that stops midway loses nothing and can be run again.  Merging
    the same or older deliveries changes no row.  Replaced folders stay, for
    readers that still use them.
    """
    spark = deliveries.sparkSession
    incoming = deliveries.withColumn(part, part_expr)
    merges, parts = _parts(spark, path)
    touched = [r[0] for r in incoming.select(part).distinct().collect()]
    stored = {value: folder for value, folder in parts.items() if value in touched}
    current = _read_parts(spark, path, part, stored).select(*incoming.columns) if stored else None
    folder = uuid.uuid4().hex
    # Range partitioning on (part, key) keeps each task's rows within few
    # partitions -- few files per partition -- while a large partition is
    # still split across tasks.
    merge_latest(current, incoming, key, order).repartitionByRange(part, key).write.partitionBy(part).parquet(
        f"{path}/rows/folder={folder}")
    parts |= dict.fromkeys(touched, folder)
    if not parts:
        return deliveries.limit(0).withColumn(part, part_expr)
    spark.createDataFrame([(merges + 1, *p) for p in parts.items()], "merge int, part int, folder string").coalesce(
        1).write.mode("append").parquet(f"{path}/parts")
    return _read_parts(spark, path, part, parts)


def merge_report(stored: DataFrame, deliveries: DataFrame, key: str, order: str, ties: Sequence[str]) -> DataFrame:
    """``merge_latest`` with a column ``change``: whether each key is
    ``inserted``, ``updated`` in any value but ``order``, or ``unchanged``
    against its latest stored row.  On equal ``order`` a delivered row beats a
    stored one, then the greater ``ties`` win.

    One aggregation finds both rows: each task sends two candidates per key."""
    columns = [c for c in stored.columns if c != order]
    row = F.struct(*columns).alias("row")
    old = stored.select(key, order, F.lit(False).alias("new"), *[
        F.lit(None).cast(deliveries.schema[t].dataType).alias(f"__{t}") for t in ties], row)
    new = deliveries.select(key, order, F.lit(True).alias("new"), *[F.col(t).alias(f"__{t}") for t in ties], row)
    rank = F.struct(order, "new", *[f"__{t}" for t in ties])
    both = old.unionByName(new).groupBy(key).agg(
        F.max_by("row", rank).alias("now"), F.max_by("row", F.when(~F.col("new"), F.col(order))).alias("before"),
        F.max(order).alias(order))
    return both.select(
        "now.*", order, F.when(F.col("before").isNull(), "inserted").when(
            F.col("now").eqNullSafe(F.col("before")), "unchanged").otherwise("updated").alias("change"))


def changed_values(df: DataFrame, key: str, order: str) -> DataFrame:
    """``(key, order, column_name, previous_<order>, old_value, new_value)``
    for every value in which a row differs from the one before it with the same
    ``key``.  Rows equal in key and order must be identical.

    Only keys with more than one version are sorted, without repeated rows."""
    columns = [c for c in df.columns if c not in (key, order)]
    several = df.groupBy(F.col(key).alias("__key")).agg(F.min(order).alias("a"), F.max(order).alias("b")).filter("a < b")
    versions = df.join(several, F.col(key).eqNullSafe(F.col("__key")), "left_semi").dropDuplicates([key, order])
    before = F.lag(F.struct(order, *columns)).over(Window.partitionBy(key).orderBy(order))
    pairs = versions.withColumn("__old", before).filter("__old is not null")
    changes = F.array(*[F.struct(
        F.lit(c).alias("column_name"), (~F.col(c).eqNullSafe(F.col(f"__old.{c}"))).alias("changed"),
        plain_text(F.col(f"__old.{c}"), df.schema[c].dataType).alias("old_value"),
        plain_text(F.col(c), df.schema[c].dataType).alias("new_value")) for c in columns])
    return pairs.select(key, order, F.col(f"__old.{order}").alias(f"previous_{order}"), F.inline(changes)).filter(
        "changed").select(key, order, "column_name", f"previous_{order}", "old_value", "new_value")


def plain_text(value: Column, kind: DataType) -> Column:
    """A value as text; fractional numbers without an exponent."""
    text = value.cast("string")
    if not isinstance(kind, (DoubleType, FloatType)):
        return text
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def counts_as_of(df: DataFrame, key: str, order: str, by: str, measures: dict[str, Column]) -> DataFrame:
    """``(as_of_year, <by>, n, <measures>)``: what the latest versions known at
    the end of each year, from the first to the last ``order`` timestamp, added
    up to for each value of ``by`` that any of them has.  ``measures`` are never
    NULL.

    A version adds its values in the year it came and takes back those of the
    version before, so the work grows with the versions and not with the years
    that they stay valid."""
    values = ["by", *measures]
    rows = df.select(key, order, F.year(order).alias("year"), F.col(by).alias("by"),
                     *[m.cast("long").alias(name) for name, m in measures.items()])
    known = rows.groupBy(key, "year").agg(F.max_by(F.struct(*values), order).alias("now"))
    known = known.withColumn("before", F.lag("now").over(Window.partitionBy(key).orderBy("year")))

    def change(version: str, sign: int) -> Column:
        return F.struct(F.col(f"{version}.by").alias("by"), F.lit(sign).cast("long").alias("n"),
                        *[(sign * F.col(f"{version}.{m}")).alias(m) for m in measures])

    changes = known.select("year", F.explode(F.array(
        F.when(F.col("now").isNotNull(), change("now", 1)), F.when(F.col("before").isNotNull(), change("before", -1)))
    ).alias("c")).filter("c is not null").groupBy("year", "c.by").agg(
        *[F.sum(f"c.{m}").alias(m) for m in ("n", *measures)])
    last = df.agg(F.max(F.year(order))).first()[0]
    years = Window.partitionBy("by").orderBy("year")
    totals = changes.select(
        "by", "year", (F.lead("year").over(years) - 1).alias("until"),
        *[F.sum(m).over(years.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in ("n", *measures)])
    return totals.filter("n > 0").select(
        F.explode(F.sequence("year", F.coalesce("until", F.lit(last).cast("int")))).alias("as_of_year"),
        F.col("by").alias(by), "n", *measures)


def match_groups(df: DataFrame, match_on: Sequence[str], key: str) -> DataFrame:
    """``(key, first_<key>, group_size)`` for every row whose ``match_on``
    values (NULL equal to NULL) are shared with at least one other key.

    Groups are aggregated first (one row per group), and only groups of two
    or more are joined back; a group is never expanded into pairs.
    """
    sig = F.struct(*[F.col(f"`{c}`") for c in match_on]).alias("__sig")
    keyed = df.select(F.col(key), sig)
    groups = keyed.groupBy("__sig").agg(
        F.min(key).alias(f"first_{key}"), F.count_distinct(key).alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return keyed.join(groups, "__sig").select(key, f"first_{key}", "group_size").dropDuplicates([key])

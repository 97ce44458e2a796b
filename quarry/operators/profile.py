"""Profiling and quality aggregations: shape, range statistics, missing
cells, distinct values, case variants, duplicates and calendar gaps.

Wide profiles are computed in one pass: per-column results are packed into
an array of structs inside one aggregate and exploded afterwards, so the
number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quarry.functions import is_missing
from quarry.operators.rank import number_rows


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _names(df: DataFrame, columns: Sequence[str] | None, pattern: str | None = None) -> list[str]:
    """The named columns, or those whose name contains a match of the
    regular expression ``pattern`` (``''`` matches all), or all columns."""
    if columns is not None:
        return list(columns)
    if pattern is not None:
        rx = re.compile(pattern)
        return [c for c in df.columns if rx.search(c)]
    return list(df.columns)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``(n_rows, n_columns)``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)))


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric
    columns, one row per statistic (``summary``) and one double column per
    input column.  NULLs are skipped; stddev is NULL below two values."""
    names = _names(df, columns)
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(_q(c)).cast("double").alias(f"{s}__{c}") for s, fn in stats.items() for c in names]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("summary"), *[F.col(f"`{s}__{c}`").alias(c) for c in names])
        for s in stats
    ])
    return one.select(F.inline(rows))


def summary_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: non-null count, mean and sample stddev (numeric
    columns only, NULL for text), and min and max as text, compared in the
    column's own type (numbers numerically, text by code point)."""
    names = _names(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in names:
        numeric = isinstance(types[c], NumericType)
        aggs += [
            F.count(_q(c)).alias(f"count__{c}"),
            (F.avg(_q(c)) if numeric else F.lit(None)).cast("double").alias(f"mean__{c}"),
            (F.stddev_samp(_q(c)) if numeric else F.lit(None)).cast("double").alias(f"std__{c}"),
            F.min(_q(c)).cast("string").alias(f"min__{c}"),
            F.max(_q(c)).cast("string").alias(f"max__{c}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`count__{c}`").alias("count"),
                 F.col(f"`mean__{c}`").alias("mean"), F.col(f"`std__{c}`").alias("stddev"),
                 F.col(f"`min__{c}`").alias("min"), F.col(f"`max__{c}`").alias("max"))
        for c in names
    ])
    return one.select(F.inline(rows))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing)``: NULL cells, plus NaN in floating columns."""
    names = _names(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    one = df.agg(*[F.count_if(is_missing(_q(c), types[c])).alias(f"m__{c}") for c in names])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`m__{c}`").alias("missing"))
        for c in names
    ])
    return one.select(F.inline(rows))


def _stacked_text(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` with every cell as text (one row per cell)."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
        for c in names
    ])
    return df.select(F.inline(cells))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   pattern: str | None = None) -> DataFrame:
    """One row per column: short type name, exact number of distinct non-null
    values and percent of NULL cells rounded half up to 2 places (NULL for an
    empty table).

    Distinct values are found by one aggregation over ``(column, value)``
    pairs rather than one ``count(DISTINCT)`` per column, which would
    replicate every row once per column.
    """
    names = _names(df, columns, pattern)
    types = {f.name: f.dataType for f in df.schema.fields}
    distinct = (
        _stacked_text(df, names).filter(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    nulls = df.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(_q(c).isNull()).alias(f"n__{c}") for c in names])
    per_col = nulls.select("rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c].simpleString()).alias("data_type"),
                 F.col(f"`n__{c}`").alias("nulls"))
        for i, c in enumerate(names)
    ])))
    # Half-up rounding of 100 * nulls / rows to 2 places in integer arithmetic.
    pct = F.when(
        F.col("rows") > 0,
        F.floor((F.col("nulls") * 20000 + F.col("rows")) / (F.col("rows") * 2)) / 100.0,
    )
    joined = per_col.join(distinct, "column_name", "left")
    return joined.select(
        "column_name", "data_type",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        pct.cast("double").alias("missing_pct"),
    )


def _sort_keys(c: str, data_type) -> list[Column]:
    """(integral key, floating key, text key) that order values of the
    column's own type; exactly one is set for a non-null value."""
    v = _q(c)
    if isinstance(data_type, (DateType,)):
        return [F.unix_date(v).cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")]
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return [F.unix_micros(v.cast("timestamp")), F.lit(None).cast("double"),
                F.lit(None).cast("string")]
    if isinstance(data_type, (FloatType, DoubleType, DecimalType)):
        return [F.lit(None).cast("bigint"), v.cast("double"), F.lit(None).cast("string")]
    if isinstance(data_type, BooleanType):
        return [v.cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")]
    if isinstance(data_type, NumericType):
        return [v.cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")]
    return [F.lit(None).cast("bigint"), F.lit(None).cast("double"), v.cast("string")]


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None,
                    pattern: str | None = None, limit: int | None = None) -> DataFrame:
    """``(column_name, rank, value)``: every distinct value of each column
    sorted in its own type (numbers numerically, dates by time, text by code
    point), NULL last and counted once; ``value`` is the value as text.

    The ranks come from a distributed sort, so a column with billions of
    distinct values is never gathered into one task.  ``limit`` keeps only
    the first values of each column, for a look at a long list.
    """
    names = _names(df, columns, pattern)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).isNull().alias("is_null"),
                 *[k.alias(n) for k, n in zip(_sort_keys(c, types[c]), ("k_int", "k_dbl", "k_str"))],
                 _q(c).cast("string").alias("value"))
        for c in names
    ])
    distinct = df.select(F.inline(cells)).distinct()
    order = [F.col("column_name"), F.col("is_null"), F.col("k_int"), F.col("k_dbl"),
             F.col("k_str")]
    ranked = number_rows(distinct, order, "rank", within=["column_name"])
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked.select("column_name", "rank", "value")


def case_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, lower_value, variant, rows)`` for each text value whose
    lower-case form is shared with at least one other distinct value."""
    counts = (
        _stacked_text(df, columns).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("lower_value", F.lower("value"))
    )
    # The window holds the spellings of one word, never input rows.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "lower_value"))
    return (
        counts.withColumn("__n", spellings).filter(F.col("__n") > 1)
        .select("column_name", "lower_value", F.col("value").alias("variant"), "rows")
    )


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` over ``columns`` (NULL equal to
    NULL) and ``duplicates = rows - distinct_rows``; a single aggregation."""
    names = _names(df, columns)
    groups = df.groupBy(*[_q(c) for c in names]).agg(F.count(F.lit(1)).alias("__c"))
    out = groups.agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def group_max(df: DataFrame, keys: Sequence[str], value: str, out: str = "max") -> DataFrame:
    """The largest ``value`` per key combination."""
    return df.groupBy(*[_q(k) for k in keys]).agg(F.max(_q(value)).alias(out))


def slice_row_counts(df: DataFrame, column: str, value) -> DataFrame:
    """Rows with ``column == value`` and no NULL anywhere, counted per
    distinct full row (``n``)."""
    kept = df.filter(_q(column) == F.lit(value)).dropna(how="any")
    return kept.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))


def calendar_gaps(df: DataFrame, column: str, unit: str = "day", out: str = "missing") -> DataFrame:
    """Periods (days of a date column, or integer years) between the smallest
    and largest non-null value that have no rows.  Empty without values.

    The bounds are a one-row scalar subquery; the calendar they span is
    generated and anti-joined to the observed periods.
    """
    observed = df.select(_q(column).alias(out)).filter(F.col(out).isNotNull()).distinct()
    lo = observed.agg(F.min(out)).scalar()
    hi = observed.agg(F.max(out)).scalar()
    if unit == "day":
        span = F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    else:
        span = F.sequence(lo, hi)
    spark = df.sparkSession
    calendar = spark.range(1).select(F.explode(span).alias(out))
    return calendar.join(observed, out, "left_anti")

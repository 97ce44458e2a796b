"""Choosing column types for text data.

``type_evidence`` counts, per column and in one aggregation over stacked
cells, how many non-null cells look like 32/64-bit integers, numbers,
decimals, dates or booleans.  ``infer_types`` turns those counts into one
type per column: the first of int, bigint, double, date, boolean, string
that fits every non-null cell ("all" rule), and also the type of the first
non-null cell in a given order ("first" rule, five types).  ``recast`` then
converts every column in one projection; a cell that does not fit its type
becomes NULL.  Only one row per column ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import (
    cell_is_boolean,
    cell_is_date,
    cell_is_decimal,
    cell_is_int32,
    cell_is_int64,
    cell_is_integer,
    cell_is_numeric,
    parse_date_text,
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def stack_cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, position, column_name, value)``: one row per cell."""
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 _q(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ])
    return df.select(*[_q(k) for k in keep], F.inline(cells))


def _evidence_aggregates(v: Column) -> list[Column]:
    return [
        F.count(v).alias("non_null"),
        F.count_if(cell_is_integer(v)).alias("integer_cells"),
        F.count_if(cell_is_int32(v)).alias("int32_cells"),
        F.count_if(cell_is_int64(v)).alias("int64_cells"),
        F.count_if(cell_is_numeric(v)).alias("numeric_cells"),
        F.count_if(cell_is_numeric(v) & v.contains(".")).alias("decimal_cells"),
        F.count_if(cell_is_date(v)).alias("date_cells"),
        F.count_if(cell_is_boolean(v)).alias("boolean_cells"),
    ]


def type_evidence(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-null cells and how many are integers (optional sign
    and digits), 32- and 64-bit integers, numbers (integers or decimals),
    decimals (with a '.'), real dates in an accepted spelling, and booleans
    (exactly ``True``/``False``).  The exact text is tested, untrimmed.
    Columns with no non-null cell get a row of zeros."""
    names = list(columns) if columns is not None else df.columns
    present = stack_cells(df, names).filter(F.col("value").isNotNull())
    ev = present.groupBy("position").agg(*_evidence_aggregates(F.col("value")))
    return _all_columns(df, names).join(ev, "position", "left").select(
        "position", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ev.columns[1:]])


def _all_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(position, column_name)`` for every column: a lookup whose size is
    the column count."""
    return df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(names)],
                                           "position int, column_name string")


def all_values_type(ev: Mapping[str, int] | None = None) -> Column:
    """The "all" rule as an expression over ``type_evidence`` columns."""
    nn = F.col("non_null")
    return (
        F.when(F.coalesce(nn, F.lit(0)) == 0, "string")
        .when(F.col("int32_cells") == nn, "int")
        .when(F.col("int64_cells") == nn, "bigint")
        .when(F.col("numeric_cells") == nn, "double")
        .when(F.col("date_cells") == nn, "date")
        .when(F.col("boolean_cells") == nn, "boolean")
        .otherwise("string")
    )


def first_value_type(value: Column) -> Column:
    """The "first" rule for one cell: integer text is int, other numeric
    text with a '.' is float, a date is date, True/False is boolean, else
    string; NULL (no non-null cell) is string."""
    return (
        F.when(value.isNull(), "string")
        .when(cell_is_integer(value), "int")
        .when(cell_is_decimal(value), "float")
        .when(cell_is_date(value), "date")
        .when(cell_is_boolean(value), "boolean")
        .otherwise("string")
    )


def infer_types(df: DataFrame, columns: Sequence[str] | None = None,
                order: Sequence[str] | None = None) -> DataFrame:
    """``(position, column_name, inferred_type, first_value_type)``, from one
    aggregation over stacked cells.

    ``order`` names the columns that define which cell is "first"; without
    it the first-value type is not computed (NULL)."""
    names = list(columns) if columns is not None else [c for c in df.columns
                                                       if c not in (order or ())]
    cells = stack_cells(df, names, keep=order or ()).filter(F.col("value").isNotNull())
    aggs = _evidence_aggregates(F.col("value"))
    if order:
        aggs.append(F.min_by("value", F.struct(*[F.col(o) for o in order])).alias("__first"))
    ev = cells.groupBy("position").agg(*aggs)
    out = _all_columns(df, names).join(ev, "position", "left")
    first = first_value_type(F.col("__first")) if order else F.lit(None).cast("string")
    return out.select("position", "column_name", all_values_type().alias("inferred_type"),
                      first.alias("first_value_type"))


def convert_cell(value: Column, type_name: str) -> Column:
    """A text cell converted to ``type_name``; NULL when it does not fit."""
    if type_name == "int":
        return F.when(cell_is_int32(value), value.try_cast("int"))
    if type_name == "bigint":
        return F.when(cell_is_int64(value), value.try_cast("bigint"))
    if type_name in ("double", "float"):
        return F.when(cell_is_numeric(value), value.try_cast(type_name))
    if type_name == "date":
        return parse_date_text(value)
    if type_name == "boolean":
        return F.when(cell_is_boolean(value), value == "True")
    return value.cast("string")


def recast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Every column named in ``types`` converted in one projection."""
    return df.select(*[
        convert_cell(_q(c), types[c]).alias(c) if c in types else _q(c) for c in df.columns
    ])


def collect_types(inferred: DataFrame, column: str = "inferred_type") -> dict[str, str]:
    """The inferred types as ``{column_name: type}`` (one row per column)."""
    return {r["column_name"]: r[column] for r in inferred.select("column_name", column).collect()}


def auto_recast(df: DataFrame, strategy: str = "all", order_by: Sequence[str] | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Convert text columns to inferred types in one projection.

    ``strategy="all"`` takes, per column, the first of int, bigint, double,
    date, boolean, string that fits every non-null cell; ``"first"`` takes
    the type of the column's first non-null cell in ``order_by`` order (int,
    float, date, boolean or string).  Cells that do not fit become NULL.
    Only one row per column is collected.
    """
    names = list(columns) if columns is not None else [c for c in df.columns
                                                       if c not in (order_by or ())]
    if strategy == "first":
        if not order_by:
            raise ValueError("the first-value strategy needs order_by")
        types = collect_types(infer_types(df, names, order_by), "first_value_type")
    elif strategy == "all":
        types = collect_types(infer_types(df, names))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return recast(df.select(*names), types)

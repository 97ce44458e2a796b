"""Cleaning operators: projection, renaming, accuracy filters, fills, case
repair, deduplication and derived dates.

All are narrow transformations except ``drop_duplicate_rows``, which is one
hash aggregation; map-side partial aggregation collapses repeated rows before
the shuffle, so even a row repeated a billion times costs one shuffled row
per map task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import capitalize_words, date_from_parts, is_missing, month_key


def project_columns(
    df: DataFrame, columns: Sequence[str] | None = None, pattern: str | None = None
) -> DataFrame:
    """Keep ``columns`` in the given order, or the columns whose name contains
    a match of the regular expression ``pattern`` (``''`` keeps all)."""
    if columns is not None:
        return df.select(*[F.col(f"`{c}`") for c in columns])
    rx = re.compile(pattern or "")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if rx.search(c)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def any_true(predicates: Iterable[Column]) -> Column:
    """OR of predicates; a NULL comparison is not true."""
    preds = list(predicates)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def all_true(predicates: Iterable[Column]) -> Column:
    preds = list(predicates)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def quarantine_rows(df: DataFrame, violations: Sequence[Column]) -> DataFrame:
    """Rows for which at least one violation is true.

    Not the complement of ``keep_valid_rows``: a row whose only questionable
    cell is NULL satisfies neither filter.
    """
    return df.filter(any_true(violations))


def keep_valid_rows(df: DataFrame, requirements: Sequence[Column]) -> DataFrame:
    """Rows for which every requirement is true (NULL fails)."""
    return df.filter(all_true(requirements))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or NaN in a floating column, among ``columns``."""
    names = list(columns) if columns is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.filter(~any_true([is_missing(F.col(f"`{c}`"), types[c]) for c in names]))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL cells of the named columns become the given constants."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(v)) for c, v in defaults.items()})


def normalize_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Capitalize each space-separated word of the named text columns."""
    return df.withColumns({c: capitalize_words(F.col(f"`{c}`")) for c in columns})


def drop_duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` (all by default); NULL equals
    NULL and text is compared exactly."""
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def add_date_columns(
    df: DataFrame, year: str, month: str, day: str, date_out: str, month_out: str
) -> DataFrame:
    """Append the calendar date of the parts and its ``yyyyMM`` key."""
    with_date = df.withColumn(date_out, date_from_parts(year, month, day))
    return with_date.withColumn(month_out, month_key(date_out))

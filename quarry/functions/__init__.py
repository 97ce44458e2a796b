"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from quarry.functions.cells import (
    BOOLEAN_TEXT,
    DATE_FORMATS,
    cell_is_boolean,
    cell_is_date,
    cell_is_decimal,
    cell_is_int32,
    cell_is_int64,
    cell_is_integer,
    cell_is_numeric,
    parse_date_text,
)
from quarry.functions.dates import date_from_parts, last_possible_day, month_key
from quarry.functions.text import capitalize_words, is_missing

__all__ = [
    "BOOLEAN_TEXT",
    "DATE_FORMATS",
    "capitalize_words",
    "cell_is_boolean",
    "cell_is_date",
    "cell_is_decimal",
    "cell_is_int32",
    "cell_is_int64",
    "cell_is_integer",
    "cell_is_numeric",
    "date_from_parts",
    "is_missing",
    "last_possible_day",
    "month_key",
    "parse_date_text",
]

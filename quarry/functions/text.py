"""Text and missing-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def capitalize_words(col: Column | str) -> Column:
    """Every word, split at spaces only, gets an upper-case first character and
    lower-case rest; spaces are kept and nothing is trimmed or normalized.

    ``saint-jean (old TOWN)`` becomes ``Saint-jean (old Town)``: a hyphen or a
    parenthesis does not start a word.
    """
    return F.initcap(col if isinstance(col, Column) else F.col(col))


def is_missing(col: Column | str, data_type: DataType) -> Column:
    """NULL, or NaN for floating-point columns.

    ``isnan`` is only applied where it is defined, so text, dates and
    timestamps never raise under ANSI mode; an empty string or the text
    ``NaN`` is a value, not a missing cell.
    """
    c = col if isinstance(col, Column) else F.col(col)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()

"""Classifying text cells: integer, number, decimal, date, boolean.

Every test works on the exact text: no trimming, case matters, and a cell that
ends in a line break is text.  Each test is a regular expression guard plus, where a range matters, a ``try_cast``; both
are JVM expressions evaluated in one pass over all cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with exactly one '.', optional exponent with a sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The accepted date spellings, as (regex guard, Spark datetime pattern).
# The guard pins the shape and English month names in their written case;
# the pattern converts, and rejects days that do not exist.
MONTH_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    (r"^(" + MONTH_NAMES + r") [0-9]{1,2}, [0-9]{4}\z", "MMMM d, yyyy"),
)

# The two spellings of a boolean.
BOOLEAN_TEXT = ("True", "False")


def _c(col: Column | str) -> Column:
    return col if isinstance(col, Column) else F.col(col)


def cell_is_integer(col: Column | str) -> Column:
    return _c(col).rlike(INTEGER_PATTERN)


def cell_is_int32(col: Column | str) -> Column:
    c = _c(col)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def cell_is_int64(col: Column | str) -> Column:
    c = _c(col)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def cell_is_decimal(col: Column | str) -> Column:
    return _c(col).rlike(DECIMAL_PATTERN)


def cell_is_numeric(col: Column | str) -> Column:
    return cell_is_integer(col) | cell_is_decimal(col)


def parse_date_text(col: Column | str) -> Column:
    """The date a cell spells in one of ``DATE_FORMATS``; NULL otherwise."""
    c = _c(col)
    parsed = [F.when(c.rlike(guard), F.try_to_date(c, fmt)) for guard, fmt in DATE_FORMATS]
    return F.coalesce(*parsed)


def cell_is_date(col: Column | str) -> Column:
    return parse_date_text(col).isNotNull()


def cell_is_boolean(col: Column | str) -> Column:
    return _c(col).isin(*BOOLEAN_TEXT)

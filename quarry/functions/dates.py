"""Date expressions over recorded year, month and day parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return col if isinstance(col, Column) else F.col(col)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date year-month-day, NULL when there is no such date
    (31 April, 30 February, month 0) or a part is NULL.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL instead of silently
    shifting the remaining parts.
    """
    text = F.concat(_c(year).cast("string"), F.lit("-"), _c(month).cast("string"),
                    F.lit("-"), _c(day).cast("string"))
    return F.try_to_date(text, "y-M-d")


def month_key(date: Column | str) -> Column:
    """``yyyyMM`` text of a date, NULL with it."""
    return F.date_format(_c(date), "yyyyMM")


def last_possible_day(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The latest day an incident with these recorded parts can have happened.

    The date itself when it exists; the month's last day when the day is 0 or
    too large for the month; 31 December of the year when the month is not
    1 to 12.
    """
    y, m, d = _c(year), _c(month), _c(day)
    exact = date_from_parts(y, m, d)
    month_start = F.try_to_date(
        F.concat(y.cast("string"), F.lit("-"), m.cast("string"), F.lit("-1")), "y-M-d")
    year_end = F.try_to_date(F.concat(y.cast("string"), F.lit("-12-31")), "y-M-d")
    return (
        F.when(~m.between(1, 12), year_end)
        .when(exact.isNotNull(), exact)
        .otherwise(F.last_day(month_start))
    )


def seconds_since_midnight_of(day: Column | str, ts: Column | str) -> Column:
    """Seconds (with microseconds) from 00:00 of ``day`` to the local
    timestamp ``ts`` (without time zone), computed from calendar fields so
    that no session time zone -- and none of its daylight-saving gaps --
    enters the result."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), _c(day)).cast("decimal(20,6)")
    time_of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)
    return days * 86400 + time_of_day

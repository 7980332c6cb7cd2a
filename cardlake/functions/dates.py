"""Date expressions: reporting periods relative to an as-of date and text dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import strip_ws


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def previous_month(as_of) -> tuple[dt.date, dt.date]:
    """Half-open [start, end) of the month before ``as_of``."""
    d = as_date(as_of)
    end = month_start(d)
    return add_months(end, -1), end


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def previous_quarter(as_of) -> tuple[dt.date, dt.date]:
    """Half-open [start, end) of the calendar quarter before ``as_of``."""
    end = quarter_start(as_date(as_of))
    return add_months(end, -3), end


def year_start(as_of) -> dt.date:
    return dt.date(as_date(as_of).year, 1, 1)


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time-zone setting shifts it."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_ddmmmyy(col: Column) -> Column:
    """Read dates like ``05OCT23``; blank gives NULL; years 69-99 are 19xx."""
    text = F.upper(strip_ws(col))
    parsed = F.try_to_date(text, "ddMMMyy")
    shifted = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(text == "", F.lit(None).cast("date")).otherwise(shifted)


def parse_yymmdd(col: Column) -> Column:
    """Read six-digit ``yyMMdd`` dates; malformed text gives NULL."""
    return F.try_to_date(col, "yyMMdd")


def previous_year_start(as_of) -> dt.date:
    """1 January of the year before ``as_of``."""
    return dt.date(as_date(as_of).year - 1, 1, 1)


def previous_quarter_end(as_of) -> dt.date:
    """The last day of the quarter before ``as_of``."""
    return quarter_start(as_date(as_of)) - dt.timedelta(days=1)


def month_to_date(as_of) -> dt.date:
    """Start of the month to date; like the other open periods it has no upper bound."""
    return month_start(as_date(as_of))


def last_days(as_of, days: int = 90) -> dt.date:
    """Start of the last ``days`` days before ``as_of`` (no upper bound at as_of)."""
    return as_date(as_of) - dt.timedelta(days=days)


def in_period(col: Column, start: dt.date, end: dt.date | None = None) -> Column:
    """``start <= col < end`` on a date or timestamp column; ``end=None`` is open."""
    lo = ts_lit(dt.datetime.combine(start, dt.time()))
    cond = col >= lo
    if end is not None:
        cond = cond & (col < ts_lit(dt.datetime.combine(end, dt.time())))
    return cond

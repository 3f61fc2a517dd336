"""Clock, calendar and stay-length expressions.

All timestamps are ``timestamp_ntz``: wall-clock times without a zone, so no
result depends on the session time zone. The as-of time of a report is a
literal, which Catalyst folds and pushes into Parquet filters.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-11-15 12:00:00"


def parse_ts(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(parse_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(parse_date(value).isoformat()).cast("date")


def shift_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month arithmetic with the day clamped to the month's end (like SQL intervals)."""
    total = value.year * 12 + (value.month - 1) + months
    year, month = divmod(total, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def month_start(value: dt.datetime) -> dt.datetime:
    return dt.datetime(value.year, value.month, 1)


def month_of(ts: Column | str) -> Column:
    """First instant of the calendar month of a timestamp, as ``timestamp_ntz``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month").cast("timestamp_ntz")


def nights(check_in: Column | str = "check_in_date", check_out: Column | str = "check_out_date") -> Column:
    """Whole days from the check-in date to the check-out date (negative when reversed)."""
    ci = F.col(check_in) if isinstance(check_in, str) else check_in
    co = F.col(check_out) if isinstance(check_out, str) else check_out
    return F.datediff(co.cast("date"), ci.cast("date"))


def active_on(day: dt.date, check_in: str = "check_in_date", check_out: str = "check_out_date") -> Column:
    """A stay is active on ``day`` when its check-in and check-out dates enclose it, ends included.

    Written as timestamp ranges so that the comparison reaches the Parquet scan.
    """
    next_day = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
    return (F.col(check_in) < ts_lit(next_day)) & (F.col(check_out) >= ts_lit(day))


def date_in(col: str, start: dt.date, end: dt.date) -> Column:
    """``date(col)`` between two dates, both included, as a pushable timestamp range."""
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end + dt.timedelta(days=1)))

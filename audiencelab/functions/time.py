"""Anchors and time windows as constant Spark expressions.

An anchor ``T`` is one zoneless timestamp per run. Window bounds are
computed on the Python side and enter the plan as literals, so Catalyst
folds them and Parquet scans receive them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF_DATE = "2025-06-30"


def parse_anchor(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Midnight of a date, or a full timestamp as given."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.fromisoformat(text)
    return dt.datetime.fromisoformat(text.replace("T", " "))


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def days_before(anchor: dt.datetime, days: int) -> dt.datetime:
    return anchor - dt.timedelta(days=days)


def in_window(ts: Column, start: dt.datetime | None, end: dt.datetime | None, end_inclusive: bool = True) -> Column:
    """``start <= ts`` and ``ts <= end`` (or ``< end``); an absent bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(start))
    if end is not None:
        cond = cond & ((ts <= ts_lit(end)) if end_inclusive else (ts < ts_lit(end)))
    return cond


def calendar_days(later_date: Column, earlier_date: Column) -> Column:
    """Number of date boundaries crossed between two dates, as ``bigint``."""
    return F.datediff(later_date, earlier_date).cast("long")


def month_ends(first: str, last: str) -> list[dt.date]:
    """Last day of every month from the month of ``first`` to that of ``last``."""
    start = dt.date.fromisoformat(first)
    stop = dt.date.fromisoformat(last)
    out = []
    year, month = start.year, start.month
    while (year, month) <= (stop.year, stop.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out

"""Date helpers: the D-1 snapshot stamp, calendar-year bounds and run calendars."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_date_for(run_date: str | dt.date) -> dt.date:
    """The snapshot stamp of a run: the day before the run date (D-1)."""
    return to_date(run_date) - dt.timedelta(days=1)


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """1 January and 31 December of ``year``; a range on a raw date column prunes row groups."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def release_year(col: str | Column) -> Column:
    """Calendar year of a date column."""
    return F.year(F.col(col) if isinstance(col, str) else col)


def weekly(start: str | dt.date, end: str | dt.date, step_days: int = 7) -> list[dt.date]:
    """Every ``step_days``-th day from ``start`` to ``end`` inclusive: a run calendar."""
    first, last = to_date(start), to_date(end)
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def monthly(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """The first day of every month from that of ``start`` to that of ``end``."""
    first, last = to_date(start), to_date(end)
    count = 12 * (last.year - first.year) + last.month - first.month
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count + 1)]


def distinct_sorted(dates: Iterable[str | dt.date]) -> list[dt.date]:
    """A run-date list with repeats removed, in calendar order."""
    return sorted({to_date(d) for d in dates})

"""Run parameters: the run date and the run timestamp.

Both are fixed once per run and passed down, so every layer of one refresh
agrees on its cutoffs and stamps.
"""

from __future__ import annotations

import calendar
import datetime as dt


def run_timestamp(value: dt.datetime | None = None) -> dt.datetime:
    """A timezone-aware UTC timestamp; naive values are taken as UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def run_date(value: dt.date | dt.datetime | str | None = None) -> dt.date:
    """The run date; today's UTC date when not given."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return run_timestamp(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def parse_run_timestamp(value: str) -> dt.datetime:
    """An ISO 8601 timestamp as a UTC run timestamp."""
    return run_timestamp(dt.datetime.fromisoformat(value.replace("Z", "+00:00")))


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day some months earlier, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))

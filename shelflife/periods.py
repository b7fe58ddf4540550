"""Date helpers for reporting periods."""

from __future__ import annotations

from datetime import date, timedelta


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_ends(as_of: date, count: int = 12) -> list[date]:
    """Return the last `count` month-end dates on or before `as_of`, oldest first."""
    return [
        month_start(as_of + timedelta(1), -months_back) - timedelta(1)
        for months_back in reversed(range(count))
    ]


def quarter_start(day: date) -> date:
    """Return the first day of the quarter containing `day`."""
    return month_start(day, -((day.month - 1) % 3))


def next_quarter_end(day: date) -> date:
    """Return the last day of the quarter after the one containing `day`."""
    return month_start(quarter_start(day), 6) - timedelta(1)

"""Calendar month helpers. A month is always represented by its month-end date."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from ballast.functions.expressions import literal


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def previous_month_end(day: date) -> date:
    """Return the last day of the month before the one containing ``day``."""
    return date(day.year, day.month, 1) - timedelta(days=1)


def in_month_range(date_expr: str, first_month: date, last_month: date) -> str:
    """Test whether a date or timestamp falls between ``first_month`` and ``last_month``, inclusive.

    The bounds are string literals that Spark casts to the column's type, so the predicate is pushed down to the scan
    and does not depend on the session time zone.
    """
    start = first_month.replace(day=1)
    stop = month_end(last_month) + timedelta(days=1)
    return f"({date_expr} >= {literal(start.isoformat())} AND {date_expr} < {literal(stop.isoformat())})"


def month_end_expr(date_expr: str) -> str:
    """Build a SQL expression for the month-end date of a date or timestamp."""
    return f"last_day(CAST({date_expr} AS DATE))"


def year_diff(end: str, start: str) -> str:
    """Count the year boundaries between two dates."""
    return f"(year({end}) - year({start}))"


def month_diff(end: str, start: str) -> str:
    """Count the month boundaries between two dates."""
    return f"({year_diff(end, start)} * 12 + month({end}) - month({start}))"

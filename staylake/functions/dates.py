"""Date and time expressions that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(clock: datetime) -> Column:
    """Return a timestamp_ntz literal. `lit` would convert the value using the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{clock.isoformat(sep=' ')}'")


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def month_start(column: Column | str) -> Column:
    return F.trunc(column, "month")


def days_in_month(column: Column | str) -> Column:
    return F.dayofmonth(F.last_day(column))

"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def within_days(day: Column, as_of: date, days: int) -> Column:
    """Return whether ``day`` is at most ``days`` before ``as_of``. Later dates also match."""
    return day >= F.lit(as_of - timedelta(days=days))


def midnight(day: Column) -> Column:
    """Truncate a date or timestamp to the start of the day."""
    return day.cast("date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours from the Unix epoch to ``timestamp``."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def hour_start(hours_since_epoch: Column) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return midnight(F.lit(EPOCH)) + hours_since_epoch * F.expr("INTERVAL 1 HOUR")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))

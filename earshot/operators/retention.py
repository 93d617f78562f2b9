"""Retention policies for raw posts and the execution log. Rows with a null date never expire."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.clock import time_literal, within_days
from earshot.functions.logic import is_true

RAW_RETENTION_DAYS = 90
LOG_RETENTION_YEARS = 1


def post_expired(as_of: date, days: int = RAW_RETENTION_DAYS) -> Column:
    """Check whether a raw post was ingested more than ``days`` days before ``as_of``."""
    if days < 0:
        raise ValueError("The days to keep cannot be negative.")
    return ~within_days(F.col("ingestion_date"), as_of, days)


def log_entry_expired(now: datetime, years: int = LOG_RETENTION_YEARS) -> Column:
    """Check whether a log entry was written more than ``years`` calendar years before ``now``."""
    if years < 0:
        raise ValueError("The years to keep cannot be negative.")
    return F.col("created_at") < time_literal(now) - F.make_ym_interval(F.lit(years))


def retain_raw_posts(
    raw: DataFrame, as_of: date, days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Return the raw posts that have not expired by ``as_of``."""
    return raw.filter(~is_true(post_expired(as_of, days)))


def retain_execution_log(
    log: DataFrame, now: datetime, years: int = LOG_RETENTION_YEARS
) -> DataFrame:
    """Return the log entries that have not expired by ``now``."""
    return log.filter(~is_true(log_entry_expired(now, years)))

"""Retention jobs that purge expired rows from warehouse tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from earshot.operators.retention import (
    LOG_RETENTION_YEARS,
    RAW_RETENTION_DAYS,
    log_entry_expired,
    post_expired,
)
from earshot.sources.warehouse import Warehouse


def purge_raw_posts(
    warehouse: Warehouse, as_of: date, days: int = RAW_RETENTION_DAYS
) -> int:
    """Delete raw posts ingested more than ``days`` before ``as_of`` and return the number deleted.

    Whole partitions expire, so no retained row is read or rewritten. Ensure staging is up to date
    first. The cutoff is recorded so that a refresh can distinguish expired dates from emptied ones.
    """
    is_expired = post_expired(as_of, days)
    cutoff = F.lit(as_of - timedelta(days=days)).alias("kept_from")
    warehouse.raw_purges.append(warehouse.spark.range(0, 1, 1, 1).select(cutoff))
    return warehouse.raw_posts.delete_where(is_expired)


def first_retained_date(warehouse: Warehouse) -> date:
    """Return the earliest ingestion date not covered by any purge."""
    purges = warehouse.raw_purges
    return (
        date.min
        if purges.is_new()
        else purges.read().agg(F.max("kept_from")).first()[0]
    )


def purge_execution_log(
    warehouse: Warehouse, now: datetime, years: int = LOG_RETENTION_YEARS
) -> int:
    """Delete and count the log entries older than ``years``. Later months are not rewritten."""
    return warehouse.execution_log.delete_where(log_entry_expired(now, years))

"""Data quality and job failure alerts, returned as rows. Delivery is left to the caller."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.clock import midnight, seconds_between, time_literal
from earshot.operators.executions import FAILED

# Alert messages.
QUALITY_MESSAGE = "Data quality alert: Quality checks failed for today"
FAILURE_MESSAGE = "Pipeline failure alert: A pipeline execution has failed"
# How often the log is polled for failures, and how far back a poll looks.
POLL_INTERVAL = timedelta(minutes=5)
LOOKBACK_WINDOW = timedelta(minutes=10)


def quality_alerts(metrics: DataFrame) -> DataFrame:
    """Return one alert for each date with a failed quality check."""
    failed_checks = metrics.filter(F.col("quality_status") == "FAIL")
    return failed_checks.select(
        F.col("check_date").alias("alert_date"), F.lit(QUALITY_MESSAGE).alias("message")
    ).distinct()


def quality_alert(metrics: DataFrame, as_of: date) -> DataFrame:
    """Return one alert row if a quality check for ``as_of`` failed, otherwise no rows."""
    return quality_alerts(metrics.filter(F.col("check_date") == as_of))


def failure_alerts(
    log: DataFrame,
    interval: timedelta = POLL_INTERVAL,
    lookback: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Return one alert per poll that detects a failure, with polls clock-aligned to ``interval``.

    Each failure is exploded into the few polls that can detect it, avoiding a join to all polls.
    """
    day_start = midnight(F.col("created_at"))
    elapsed = seconds_between(day_start, F.col("created_at"))
    last_poll = day_start + F.lit(interval) * F.floor(
        elapsed / int(interval.total_seconds())
    )
    poll_times = [
        last_poll + F.lit(interval * step) for step in range(lookback // interval + 2)
    ]
    return _polls_with_failures(log, F.explode(F.array(*poll_times)), lookback)


def failure_alert(
    log: DataFrame, now: datetime, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Return one alert row if a same-day run failed within ``lookback`` before ``now``, or none."""
    return _polls_with_failures(log, time_literal(now), lookback)


def latest_poll(now: datetime, interval: timedelta = POLL_INTERVAL) -> datetime:
    """Round ``now`` down to a multiple of ``interval`` since midnight."""
    return (
        now - (now - now.replace(hour=0, minute=0, second=0, microsecond=0)) % interval
    )


def _polls_with_failures(
    log: DataFrame, poll_times: Column, lookback: timedelta
) -> DataFrame:
    poll_time = F.col("poll_time")
    return (
        log.filter(F.col("status") == FAILED)
        .withColumn("poll_time", poll_times)
        .filter(F.col("execution_date") == poll_time.cast("date"))
        .filter(F.col("created_at").between(poll_time - F.lit(lookback), poll_time))
        .groupBy(poll_time)
        .agg(F.count_distinct("execution_id").alias("failed_runs"))
        .withColumn("message", F.lit(FAILURE_MESSAGE))
    )

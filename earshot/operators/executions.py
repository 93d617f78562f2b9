"""Job status and reliability metrics, derived from the append-only execution log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import seconds_between
from earshot.functions.logic import is_true
from earshot.plans.ranking import exact_percentiles, running_total
from earshot.plans.scratch import materialize

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Prefer the latest attempt, then its end entry over its start entry; other columns break ties.
ENTRY_ORDER = (
    "start_time",
    "end_time",
    "created_at",
    "status",
    "records_processed",
    "error_message",
    "job_name",
    "execution_date",
)
ATTEMPT_KEY = ("execution_id", "start_time")
ATTEMPT_TIMEOUT = timedelta(hours=1)


def current_executions(log: DataFrame) -> DataFrame:
    """Return the latest log entry for each execution, with its attempt count."""
    duration = F.floor(seconds_between(F.col("start_time"), F.col("end_time"))).cast(
        "long"
    )
    return (
        log.groupBy("execution_id")
        .agg(
            F.max(F.struct(*ENTRY_ORDER)).alias("latest"),
            F.count_distinct("start_time").alias("attempts"),
        )
        .select("execution_id", "latest.*", "attempts")
        .withColumn("duration_seconds", duration)
        .fillna({"records_processed": 0})
        .select(*schemas.CURRENT_EXECUTIONS.names)
    )


def attempt_progress(log: DataFrame, timeout: timedelta = ATTEMPT_TIMEOUT) -> DataFrame:
    """Aggregate batch or streaming log entries into one row per attempt.

    ``is_open`` is true if the attempt was logged as running and has not ended by its ``deadline``.
    """
    ended_in_time = is_true(F.col("ended_at") <= F.col("deadline"))
    return (
        log.filter(F.col("start_time").isNotNull())
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min("job_name").alias("job_name"),
            F.min("end_time").alias("ended_at"),
            F.bool_or(is_true(F.col("status") == RUNNING)).alias("ran"),
        )
        .withColumn("deadline", F.col("start_time") + F.lit(timeout))
        .select(
            *schemas.JOB_ATTEMPTS.names,
            (F.col("ran") & ~ended_in_time).alias("is_open"),
        )
    )


def job_health(executions: DataFrame) -> DataFrame:
    """Summarize each job by month: outcomes, retries, records, run time, longest failure streak."""
    keys = ["job_name", "month_start"]
    succeeded, failed = (
        is_true(F.col("status") == status) for status in (SUCCESS, FAILED)
    )
    runs = materialize(
        executions.dropna(subset=["job_name", "execution_date"])
        .withColumn("month_start", F.trunc("execution_date", "month"))
        .drop("execution_date", "end_time", "error_message", "created_at")
    )
    # Gaps and islands: consecutive failures share the same running count of non-failed runs.
    order_by = [F.asc_nulls_first("start_time"), F.asc("execution_id")]
    with_streak_ids = running_total(
        runs, keys, order_by, (~failed).cast("int"), "streak"
    )
    counts = {
        "runs": F.count("*"),
        "succeeded": F.count_if(succeeded),
        "failed": F.count_if(failed),
        "running": F.count_if(F.col("status") == RUNNING),
        "retried": F.count_if(F.col("attempts") > 1),
        "records": F.sum(F.when(succeeded, F.col("records_processed")).otherwise(0)),
    }
    monthly_stats = (
        with_streak_ids.groupBy(*keys, "streak")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("failed").alias("longest_failure_streak"),
        )
    )
    p95_durations = exact_percentiles(
        runs.filter(succeeded), keys, "duration_seconds", {"p95_seconds": 95}
    )
    return monthly_stats.join(p95_durations, keys, "left").select(
        *keys, *counts, "p95_seconds", "longest_failure_streak"
    )

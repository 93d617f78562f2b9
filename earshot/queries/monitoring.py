"""Data quality and job health queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import monitoring, retention
from earshot.operators import executions, quality
from earshot.operators.landing import score_raw_posts
from earshot.queries.snapshot import (
    TODAY,
    create_temp_warehouse,
    next_day_at_hour,
    raw_posts,
    staged_posts,
)
from earshot.sources.readers import Inputs

# Hour at which the execution log is purged, on the day after the snapshot date.
LOG_PURGE_HOUR = 3


def data_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Score the daily quality of staged posts on missing scores, invalid scores and duplicates."""
    warehouse = create_temp_warehouse(spark)
    monitoring.load_quality_metrics(warehouse, staged_posts(spark, folder))
    return warehouse.quality_metrics.read().drop("created_at")


def layer_quality_checks(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Run daily quality checks on the raw, processed and staging tables to locate defects."""
    warehouse = create_temp_warehouse(spark)
    raw_df = raw_posts(spark, folder)
    layers = {
        quality.RAW_TABLE: raw_df,
        quality.PROCESSED_TABLE: score_raw_posts(raw_df),
        quality.STAGING_TABLE: staged_posts(spark, folder),
    }
    monitoring.run_quality_checks(warehouse, layers, as_of)
    return warehouse.quality_metrics.read().drop("created_at")


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert for each day that failed its quality check and return the outbox."""
    warehouse = create_temp_warehouse(spark)
    monitoring.load_quality_metrics(warehouse, staged_posts(spark, folder))
    monitoring.raise_quality_alerts(warehouse)
    return warehouse.quality_outbox.read()


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count filtered, rejected, staged, superseded and lost rows per ingestion date."""
    return quality.layer_reconciliation(raw_posts(spark, folder))


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return post ingestion lag per day and platform."""
    return quality.ingestion_lag(raw_posts(spark, folder))


def failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the five-minute job failure poll over the full log and return the outbox."""
    warehouse = create_temp_warehouse(spark)
    monitoring.raise_failure_alerts(warehouse, _log(spark, folder))
    return warehouse.failure_outbox.read()


def current_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the execution log to one current-state row per execution."""
    warehouse = create_temp_warehouse(spark)
    monitoring.update_current_executions(warehouse, _log(spark, folder))
    return warehouse.executions.read()


def job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's monthly outcomes, retries, duration and longest failure streak."""
    return executions.job_health(executions.current_executions(_log(spark, folder)))


def purge_execution_log(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Delete entries older than a year from a copy of the execution log and return the rest."""
    warehouse = create_temp_warehouse(spark)
    warehouse.execution_log.append(_log(spark, folder))
    retention.purge_execution_log(warehouse, next_day_at_hour(as_of, LOG_PURGE_HOUR))
    return warehouse.execution_log.read()


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("execution_log")

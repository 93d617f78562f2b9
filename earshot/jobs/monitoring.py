"""Monitoring jobs for data quality metrics, execution state and alert outboxes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.clock import time_literal
from earshot.functions.logic import is_among
from earshot.operators import alerts
from earshot.operators.executions import current_executions
from earshot.operators.quality import STAGING_TABLE, data_quality_metrics, layer_quality
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize
from earshot.sources.warehouse import UTC_NOW, Warehouse


def load_quality_metrics(
    warehouse: Warehouse, staged: DataFrame, dates: Collection[date] | None = None
) -> None:
    """Compute and overwrite quality metrics for ``dates`` (default: all dates in ``staged``)."""
    metrics = data_quality_metrics(
        staged.filter(is_among(F.col("processing_date"), dates))
    )
    is_stale = (F.col("table_name") == STAGING_TABLE) & is_among(
        F.col("check_date"), dates or ()
    )
    _replace_checks(warehouse, metrics, is_stale)


def run_quality_checks(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: date
) -> None:
    """Rerun quality checks for every date in ``tables`` and alert on failures for ``as_of``."""
    table_metrics = (layer_quality(df, name, as_of) for name, df in tables.items())
    is_stale = F.col("table_name").isin(*tables)
    _replace_checks(warehouse, reduce(DataFrame.unionByName, table_metrics), is_stale)
    raise_quality_alerts(warehouse, as_of)


def raise_quality_alerts(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Alert on stored check failures for ``as_of`` (default: all dates), at most once per date."""
    checks = warehouse.quality_metrics.read()
    alerts_df = (
        alerts.quality_alerts(checks)
        if as_of is None
        else alerts.quality_alert(checks, as_of)
    )
    warehouse.quality_outbox.insert_missing(alerts_df, ["alert_date"])


def raise_failure_alerts(
    warehouse: Warehouse, log: DataFrame, now: datetime | None = None
) -> None:
    """Run the failure poll due at ``now`` (default: replay all), alerting at most once per poll."""
    if now is None:
        alerts_df = alerts.failure_alerts(log)
    else:
        alerts_df = alerts.failure_alert(log, alerts.latest_poll(now))
    warehouse.failure_outbox.insert_missing(alerts_df, ["poll_time"])


def update_current_executions(
    warehouse: Warehouse, log: DataFrame, since: datetime | None = None
) -> None:
    """Upsert the current state of all executions in ``log``, or those logged from ``since`` on."""
    if since is not None:
        created_at = F.col("created_at")
        recent = log.filter(created_at.isNull() | (created_at >= time_literal(since)))
        log = lookup_join(
            log, recent.select("execution_id").distinct(), ["execution_id"], "semi"
        )
    warehouse.executions.upsert(current_executions(log), ["execution_id"])


def _replace_checks(warehouse: Warehouse, checks: DataFrame, is_stale: Column) -> None:
    """Upsert ``checks`` by table and date, deleting existing rows that match ``is_stale``."""
    table = warehouse.quality_metrics
    table.recover()
    if table.is_new():
        table.replace(checks)
        return
    checks = materialize(checks)
    retained = (
        table.read()
        .filter(~is_stale)
        .join(checks, ["check_date", "table_name"], "anti")
    )
    table.rewrite(
        retained.unionByName(checks.withColumn("created_at", F.expr(UTC_NOW)))
    )

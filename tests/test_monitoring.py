"""Tests for data quality statuses, alerts and job execution state."""

import math
from datetime import datetime, timedelta

from earshot import schemas
from earshot.jobs import monitoring
from earshot.operators import alerts, executions, quality
from tests.support import (
    NOON,
    TODAY,
    make_log_entry,
    make_df,
    june,
    post,
    make_raw_df,
    rows,
    make_staged_df,
    values,
)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_quality_thresholds_are_inclusive_and_failed_day_alerts_once(spark, warehouse):
    invalid_scores_by_day = {1: [None, math.nan], 2: [None] * 4 + [1.5], 3: [None] * 6}
    posts = [
        post(
            f"p{i}",
            score=score,
            ingestion_date=june(day),
            timestamp=datetime(2024, 6, 2, 1, 30),
        )
        for day, scores in invalid_scores_by_day.items()
        for i, score in enumerate(scores + [1.0] * (100 - len(scores)))
    ]
    for as_of in (june(2), june(3), None):
        monitoring.load_quality_metrics(warehouse, make_staged_df(spark, posts))
        monitoring.raise_quality_alerts(warehouse, as_of)
        alert_dates = values(warehouse.quality_outbox.read(), "alert_date")
        assert alert_dates == ([] if as_of == june(2) else [june(3)])
    result = rows(
        warehouse.quality_metrics.read(),
        "check_date",
        "quality_status",
        "data_freshness_hours",
    )
    assert result == [
        (june(1), "PASS", -1.5),
        (june(2), "WARN", 22.5),
        (june(3), "FAIL", 46.5),
    ]


def test_reconciliation_tracks_posts_across_ingestion_dates(spark):
    posts = [
        post("moved", ingestion_date=june(1)),
        post("moved", ingestion_date=june(2)),
        post("moved", ingestion_date=None),
        post("lost", ingestion_date=june(2), text=None),
        post("lost", ingestion_date=june(2), platform=None),
    ]
    result = {
        row[0]: row[1:]
        for row in rows(quality.layer_reconciliation(make_raw_df(spark, posts)))
    }
    assert result == {
        june(1): (1, 0, 0, 1, 0, 1, 0),
        june(2): (3, 1, 1, 1, 1, 0, 1),
        None: (1, 0, 1, 0, 0, 0, 0),
    }


def test_failure_alerts_fire_on_same_day_polls_within_ten_minutes(spark, warehouse):
    after_poll = minutes_after_noon(60) + timedelta.resolution
    end_of_day = datetime(2024, 6, 30, 23, 59)
    failure_times = {
        "on the poll": NOON,
        "just after": after_poll,
        "late": end_of_day,
        "untimed": None,
    }
    failures = [
        make_log_entry(name, "FAILED", created_at=ts)
        for name, ts in failure_times.items()
    ]
    log_df = make_df(
        spark,
        schemas.EXECUTION_LOG,
        [*failures, *failures, make_log_entry("odd", "failed", created_at=NOON)],
    )

    assert alerts.failure_alert(log_df, minutes_after_noon(11)).isEmpty()
    for delay_seconds in (0, 2, 20):
        monitoring.raise_failure_alerts(
            warehouse, log_df, minutes_after_noon(5) + timedelta(0, delay_seconds)
        )
    monitoring.raise_failure_alerts(warehouse, log_df, minutes_after_noon(10))
    assert rows(warehouse.failure_outbox.read(), "poll_time") == [
        (minutes_after_noon(5),),
        (minutes_after_noon(10),),
    ]
    monitoring.raise_failure_alerts(warehouse, log_df)
    fired_alerts = rows(warehouse.failure_outbox.read(), "poll_time", "failed_runs")
    assert fired_alerts == [
        (minutes_after_noon(minutes), 1) for minutes in (0, 5, 10, 65, 70)
    ]


def test_current_executions_reflect_latest_attempt(spark, warehouse):
    initial_entries = [
        make_log_entry("run", "RUNNING", created_at=NOON),
        make_log_entry(
            "run",
            "FAILED",
            end_time=minutes_after_noon(1),
            created_at=minutes_after_noon(1),
        ),
        make_log_entry("other", "RUNNING", created_at=NOON),
    ]
    monitoring.update_current_executions(
        warehouse, make_df(spark, schemas.EXECUTION_LOG, initial_entries)
    )
    retry_time = datetime(2024, 7, 1)
    retry_entry = make_log_entry(
        "run",
        "SUCCESS",
        start_time=retry_time,
        end_time=retry_time + timedelta(seconds=1.9),
        created_at=retry_time,
    )
    log_df = make_df(spark, schemas.EXECUTION_LOG, [*initial_entries, retry_entry])
    monitoring.update_current_executions(warehouse, log_df, since=retry_time)
    result = rows(
        warehouse.executions.read(),
        "execution_id",
        "status",
        "duration_seconds",
        "attempts",
    )
    assert result == [
        ("other", "RUNNING", None, 1),
        ("run", "SUCCESS", 1, 2),
    ]


def test_failure_streak_resets_on_any_other_status(spark, any_size):
    statuses = (
        ["FAILED"] * 2
        + [None]
        + ["FAILED"] * 7
        + ["failed", "FAILED"]
        + ["SUCCESS"] * 20
    )
    entries = [
        make_log_entry(
            f"run{i}",
            status,
            start_time=minutes_after_noon(i),
            end_time=minutes_after_noon(2 * i),
            records_processed=1,
        )
        for i, status in enumerate(statuses)
    ]
    executions_df = executions.current_executions(
        make_df(spark, schemas.EXECUTION_LOG, entries)
    )
    assert rows(executions.job_health(executions_df)) == [
        ("job", TODAY.replace(day=1), 32, 20, 10, 0, 0, 20, 1800, 7)
    ]

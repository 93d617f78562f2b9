"""Warehouse table definitions: path relative to the root, schema and storage layout."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from earshot.sources import folders
from earshot.sources.table import WHOLE_COLUMN, Table

UTC_NOW = "convert_timezone(current_timezone(), 'UTC', localtimestamp())"
# Default SQL expressions for columns missing from the DataFrame being written.
COLUMN_DEFAULTS = {
    "created_at": UTC_NOW,
    "updated_at": UTC_NOW,
    "generated_at": UTC_NOW,
    "received_at": UTC_NOW,
    "created_month": "trunc(CAST(created_at AS DATE), 'MONTH')",
    "enqueued_date": "CAST(enqueued_at AS DATE)",
    "received_date": "CAST(received_at AS DATE)",
    "message_id": "NULL",
    "change_id": "NULL",
    "letter_status": "'open'",
    "repairs": "0",
    "repair_id": "NULL",
    "closed_at": "NULL",
}
QUEUED_POSTS = build_schema(schemas.RAW_POSTS, message_id=LONG)


def _table_property(
    relative_path: str,
    schema: StructType,
    partition_by: str = WHOLE_COLUMN,
    *cluster_by: str,
    file_format: str = "parquet",
) -> property:
    def get_table(warehouse: Warehouse) -> Table:
        path = folders.join(warehouse.root, relative_path)
        layout = (partition_by, cluster_by, COLUMN_DEFAULTS, file_format)
        return Table(warehouse.spark, path, schema, *layout, warehouse.tally)

    return property(get_table)


def _mart_property(name: str, schema: StructType, partition_by: str) -> property:
    return _table_property(
        f"analytics/{name}",
        build_schema(schema, created_at=TIMESTAMP_NTZ),
        partition_by,
        "brand_name",
    )


def _export_property(
    name: str, schema: StructType, file_format: str = "json"
) -> property:
    return _table_property(
        f"exports/{name}", schema, "run_date", file_format=file_format
    )


@dataclass(frozen=True)
class Warehouse:
    """All tables, streaming checkpoints and trained models under one root folder.

    ``tally`` counts the rows written through this instance, keyed by table path.
    """

    spark: SparkSession
    root: str
    tally: Counter[str] = field(default_factory=Counter, compare=False)

    raw_posts = _table_property("raw/raw_social_posts", QUEUED_POSTS, "ingestion_date")
    raw_rejects = _table_property(
        "raw/rejected_posts",
        build_schema(
            schemas.RAW_POSTS,
            unreadable_record=STRING,
            reject_reason=STRING,
            created_at=TIMESTAMP_NTZ,
        ),
    )
    dead_letters = _table_property(
        "raw/dead_letters",
        build_schema(
            build_schema(schemas.POST_MESSAGES, reason=STRING),
            schemas.DEAD_LETTER_OUTCOME,
        ),
        "enqueued_date",
    )
    raw_purges = _table_property("raw/purges", build_schema(kept_from=DATE))
    restated_dates = _table_property(
        "raw/dates_to_restate", build_schema(ingestion_date=DATE)
    )
    current_posts = _table_property("raw/current_posts", QUEUED_POSTS, "ingestion_date")
    replica_posts = _table_property(
        "raw/replica_posts", schemas.RAW_POSTS, "ingestion_date"
    )
    scored_posts = _table_property(
        "raw/raw_sentiment_processed", schemas.SCORED_POSTS, "ingestion_date"
    )

    staged_posts = _table_property(
        "staging/staging_social_posts",
        build_schema(
            schemas.STAGED_POSTS,
            schemas.PARSED_LOCATION,
            change_id=LONG,
            created_at=TIMESTAMP_NTZ,
            updated_at=TIMESTAMP_NTZ,
        ),
        "processing_date",
        "brand_mentioned",
    )
    staging_rejects = _table_property(
        "staging/rejected_posts",
        build_schema(
            schemas.RAW_POSTS,
            change_id=LONG,
            reject_reason=STRING,
            created_at=TIMESTAMP_NTZ,
        ),
        "ingestion_date",
    )
    brands = _table_property("staging/staging_brands", schemas.BRAND_MASTER)
    brand_rejects = _table_property(
        "staging/rejected_brands",
        build_schema(schemas.BRAND_FEED, reject_reason=STRING),
    )
    platforms = _table_property("staging/staging_platforms", schemas.PLATFORM_MASTER)

    daily_sentiment = _mart_property(
        "daily_brand_sentiment", schemas.DAILY_BRAND_SENTIMENT, "date_key"
    )
    hourly_sentiment = _mart_property(
        "hourly_sentiment_trends",
        build_schema(schemas.HOURLY_SENTIMENT, first_arrival=DATE, last_arrival=DATE),
        "date_key",
    )
    viral_content = _mart_property("viral_content", schemas.VIRAL_CONTENT, "post_date")
    anomalies = _mart_property(
        "sentiment_anomalies", schemas.SENTIMENT_ANOMALIES, "detection_date"
    )
    location_sentiment = _mart_property(
        "location_sentiment", schemas.LOCATION_SENTIMENT, "date_key"
    )
    rankings = _mart_property("brand_rankings", schemas.BRAND_RANKINGS, "ranking_date")
    author_sketches = _mart_property(
        "daily_author_sketches", schemas.AUTHOR_SKETCHES, "date_key"
    )

    quality_metrics = _table_property(
        "monitoring/data_quality_metrics",
        build_schema(schemas.QUALITY_METRICS, created_at=TIMESTAMP_NTZ),
    )
    execution_log = _table_property(
        "monitoring/execution_log", schemas.EXECUTION_LOG, "created_month"
    )
    executions = _table_property(
        "monitoring/current_executions", schemas.CURRENT_EXECUTIONS, "created_month"
    )
    quality_outbox = _table_property(
        "monitoring/quality_alerts", schemas.QUALITY_ALERTS
    )
    failure_outbox = _table_property(
        "monitoring/failure_alerts", schemas.FAILURE_ALERTS
    )

    model_replies = _table_property(
        "analysis/model_replies", schemas.MODEL_REPLIES, "received_date", "post_seq"
    )
    insights = _table_property("analysis/insights", schemas.INSIGHTS, "run_date")
    priority_outbox = _table_property(
        "analysis/priority_alerts", schemas.PRIORITY_ALERTS, "run_date"
    )

    insight_exports = _export_property("insights", schemas.INSIGHT_DOCUMENTS)
    keyword_exports = _export_property("keyword_results", schemas.KEYWORD_RESULTS)
    action_item_exports = _export_property("action_items", schemas.ACTION_ITEMS)
    run_reports = _export_property("run_reports", schemas.RUN_REPORTS)
    executive_reports = _export_property("executive_reports", schemas.EXECUTIVE_REPORTS)
    digests = _export_property("digests", schemas.TEXT_REPORTS, "text")

    live_hourly_sentiment = _table_property(
        "live/hourly_sentiment", schemas.HOURLY_SENTIMENT, "date_key"
    )
    first_posts = _table_property("live/first_posts", QUEUED_POSTS, "ingestion_date")
    live_brand_days = _table_property(
        "live/brand_days", schemas.LIVE_BRAND_DAYS, "date_key"
    )
    live_dashboard = _table_property("live/dashboard", schemas.LIVE_DASHBOARD)
    viral_leaders = _table_property("live/viral_leaders", schemas.VIRAL_LEADERS)
    live_anomalies = _table_property(
        "live/anomalies", schemas.LIVE_ANOMALIES, "processing_date"
    )
    live_posts = _table_property(
        "live/analyzed_posts", schemas.ANALYSIS_POSTS, "run_date", "post_seq"
    )
    live_action_items = _table_property(
        "live/action_items", schemas.LIVE_ACTION_ITEMS, "run_date"
    )
    open_attempts = _table_property("live/open_attempts", schemas.JOB_ATTEMPTS)
    stalled_attempts = _table_property("live/stalled_attempts", schemas.JOB_ATTEMPTS)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's progress and state."""
        return folders.join(self.root, "checkpoints", job_name)

    def model_folder(self, model_name: str) -> str:
        """Return the folder that stores the versions of a trained model."""
        return folders.join(self.root, "models", model_name)

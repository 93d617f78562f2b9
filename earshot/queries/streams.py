"""Queries that run the streaming jobs over the full snapshot and return their sink tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.anomalies import recent_scored_posts, sentiment_baselines
from earshot.queries.snapshot import (
    TODAY,
    create_temp_warehouse,
    create_loaded_warehouse,
    next_day_at_hour,
    staged_posts,
)
from earshot.sources.readers import Inputs
from earshot.streaming import live
from earshot.streaming.ingestion import queue_to_warehouse
from earshot.streaming.runner import AVAILABLE_NOW, replay


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly brand metrics directly from the message queue."""
    warehouse = create_temp_warehouse(spark)
    live.hourly_sentiment(
        warehouse, _stream_post_messages(spark, folder), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.live_hourly_sentiment.read()


def stream_deduplicate_posts(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Replay the queue in order and deduplicate posts, keeping each one's first valid message."""
    warehouse = create_temp_warehouse(spark)
    job = partial(live.first_posts, warehouse, cadence=AVAILABLE_NOW)
    replay(
        Inputs(spark, folder).read("post_messages"),
        F.col("message_id"),
        job,
        deliveries,
    )
    return warehouse.first_posts.read().select(
        "id",
        "message_id",
        F.col("processing_timestamp").alias("enqueued_at"),
        "text",
        "brand_mentioned",
        "timestamp",
        "platform",
        "likes",
        "original_sentiment_score",
    )


def stream_brand_dashboard(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Update each brand's metrics for the past week as raw posts arrive."""
    warehouse = create_temp_warehouse(spark)
    raw_stream = Inputs(spark, folder).stream("raw_social_posts")
    live.brand_dashboard(warehouse, raw_stream, as_of, AVAILABLE_NOW).awaitTermination()
    return warehouse.live_dashboard.read()


def stream_viral_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each brand's top five posts by engagement as updates arrive."""
    warehouse = create_temp_warehouse(spark)
    live.viral_leaders(
        warehouse, _stream_post_messages(spark, folder), cadence=AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.viral_leaders.read()


def stream_sentiment_anomalies(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Detect sentiment outliers in queued posts using brand baselines from the stored posts."""
    warehouse = create_temp_warehouse(spark)
    baselines_df = sentiment_baselines(
        recent_scored_posts(staged_posts(spark, folder), as_of)
    )
    live.sentiment_anomalies(
        warehouse, _stream_post_messages(spark, folder), baselines_df, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.live_anomalies.read().drop("processing_date")


def stream_action_items(spark: SparkSession, folder: str) -> DataFrame:
    """Create action items from the post and model reply streams."""
    warehouse = create_temp_warehouse(spark)
    inputs = Inputs(spark, folder)
    post_stream = inputs.stream("analysis_posts")
    reply_stream = inputs.stream("model_replies")
    live.action_items(
        warehouse, post_stream, reply_stream, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.live_action_items.read().drop("run_date")


def stream_stalled_runs(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Detect job attempts that did not finish within an hour, which failure alerts miss."""
    warehouse = create_temp_warehouse(spark)
    log_stream = Inputs(spark, folder).stream("execution_log")
    live.stalled_runs(
        warehouse, log_stream, next_day_at_hour(as_of), cadence=AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.stalled_attempts.read()


def stream_queue_to_warehouse(
    spark: SparkSession, folder: str, as_of: date = TODAY, deliveries: int = 2
) -> DataFrame:
    """Stream the queue into a loaded warehouse; return daily metrics, ranks and quality status."""
    warehouse = create_loaded_warehouse(spark, folder, as_of)
    job = partial(queue_to_warehouse, warehouse, cadence=AVAILABLE_NOW)
    replay(
        Inputs(spark, folder).read("post_messages"),
        F.col("message_id"),
        job,
        deliveries,
    )
    rankings_df = warehouse.rankings.read().withColumnRenamed(
        "ranking_date", "date_key"
    )
    quality_df = warehouse.quality_metrics.read().withColumnRenamed(
        "check_date", "date_key"
    )
    return (
        warehouse.daily_sentiment.read()
        .join(rankings_df, ["date_key", "brand_name"], "left")
        .join(quality_df, "date_key", "left")
        .select(
            "date_key",
            "brand_name",
            "total_mentions",
            "unique_posts",
            "avg_sentiment_score",
            "positive_count",
            "negative_count",
            "total_engagement",
            "unique_locations",
            "sentiment_trend",
            "overall_rank",
            "rank_change",
            "quality_status",
        )
    )


def _stream_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).stream("post_messages")

"""Queries that load, refresh and restate the analytics marts."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs import marts, posts, refresh
from earshot.jobs.runs import RunLog
from earshot.jobs.sql_access import run_sql
from earshot.operators.marts import DAILY_KEY, daily_brand_metrics
from earshot.plans.scratch import materialize
from earshot.queries.snapshot import (
    TODAY,
    brand_master,
    create_temp_warehouse,
    create_loaded_warehouse,
    raw_posts,
    staged_posts,
)
from earshot.sources.readers import Inputs
from earshot.sources.table import Table
from earshot.streaming.ingestion import stage_change_feed
from earshot.streaming.runner import AVAILABLE_NOW

logger = logging.getLogger(__name__)

BRAND_BRIEFING = """
WITH peaks AS (
    SELECT date_key, brand_name,
        min_by(hour_of_day, (-mentions_count, hour_of_day)) AS peak_hour
    FROM hourly_sentiment_trends GROUP BY ALL
), places AS (
    SELECT date_key, brand_name, min_by(location, (-mentions_count, location)) AS top_location
    FROM location_sentiment GROUP BY ALL
), viral AS (
    SELECT post_date AS date_key, brand_name, count(*) AS viral_posts
    FROM viral_content GROUP BY ALL
), spikes AS (
    SELECT date_key, brand_name, count(*) AS anomalies
    FROM (
        SELECT anomaly_id, brand_name, max(processing_date) AS date_key
        FROM stage_posts JOIN sentiment_anomalies USING (post_id) GROUP BY ALL
    )
    GROUP BY ALL
), ranks AS (
    SELECT ranking_date AS date_key, brand_name, overall_rank FROM brand_rankings
), grades AS (
    SELECT check_date AS date_key, quality_status
    FROM data_quality_metrics WHERE table_name = 'staging_social_posts'
)
SELECT date_key, brand_name, total_mentions, avg_sentiment_score, overall_rank, quality_status,
    peak_hour, top_location,
    coalesce(viral_posts, 0) AS viral_posts, coalesce(anomalies, 0) AS anomalies
FROM daily_brand_sentiment
LEFT JOIN ranks USING (date_key, brand_name)
LEFT JOIN peaks USING (date_key, brand_name)
LEFT JOIN places USING (date_key, brand_name)
LEFT JOIN viral USING (date_key, brand_name)
LEFT JOIN spikes USING (date_key, brand_name)
LEFT JOIN grades USING (date_key)
"""


def daily_brand_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, sentiment, engagement, platform mix and trend per brand and day."""
    warehouse = create_temp_warehouse(spark)
    marts.load_daily_sentiment(warehouse, staged_posts(spark, folder))
    return warehouse.daily_sentiment.read().drop("created_at")


def load_daily_brand_metrics(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return the daily mart's last two days after their nightly loads and a rerun for ``as_of``."""
    warehouse = create_temp_warehouse(spark)
    staged_df = staged_posts(spark, folder)
    yesterday = as_of - timedelta(days=1)
    marts.load_daily_sentiment(
        warehouse, staged_df.filter(F.col("processing_date") < yesterday)
    )
    for day in (yesterday, as_of, as_of):
        logger.info(marts.load_daily_brand_metrics(warehouse, staged_df, day))
    return warehouse.daily_sentiment.read([yesterday, as_of]).drop("created_at")


def refresh_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to staging and recompute the affected dates in the daily mart."""
    warehouse = create_temp_warehouse(spark)
    change_stream = Inputs(spark, folder).stream("post_changes")
    posts.load_staging(warehouse, raw_posts(spark, folder))
    marts.load_daily_sentiment(warehouse, warehouse.staged_posts.read())
    stage_change_feed(warehouse, change_stream, AVAILABLE_NOW).awaitTermination()
    marts.refresh_daily_metrics(warehouse)
    return warehouse.daily_sentiment.read().drop("created_at")


def hourly_sentiment_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each brand's mentions, sentiment and engagement by posting hour."""
    warehouse = create_temp_warehouse(spark)
    marts.load_hourly_sentiment(warehouse, staged_posts(spark, folder))
    return warehouse.hourly_sentiment.read().select(*schemas.HOURLY_SENTIMENT.names)


def location_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each brand's daily sentiment by author-reported location."""
    warehouse = create_temp_warehouse(spark)
    marts.load_location_sentiment(warehouse, staged_posts(spark, folder))
    return warehouse.location_sentiment.read().drop("created_at")


def brand_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank brands daily by sentiment, engagement and volume, including the change in rank."""
    warehouse = create_temp_warehouse(spark)
    marts.load_brand_rankings(
        warehouse, daily_brand_metrics(staged_posts(spark, folder))
    )
    return warehouse.rankings.read().drop("created_at")


def viral_content(spark: SparkSession, folder: str, as_of: date = TODAY) -> DataFrame:
    """Return each brand's top 100 posts by engagement in the past week, with virality scores."""
    warehouse = create_temp_warehouse(spark)
    marts.load_viral_content(warehouse, staged_posts(spark, folder), as_of)
    return warehouse.viral_content.read().drop("created_at")


def sentiment_anomalies(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Find posts in the past 30 days scoring three standard deviations from their brand's mean."""
    warehouse = create_temp_warehouse(spark)
    marts.load_anomalies(warehouse, staged_posts(spark, folder), as_of)
    return warehouse.anomalies.read().drop("created_at")


def warehouse_refresh(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Refresh staging, resume the full refresh, and return each table's row count and status."""
    warehouse = create_temp_warehouse(spark)
    raw_df = raw_posts(spark, folder)
    warehouse.brands.append(brand_master(spark, folder))
    refresh.refresh_warehouse(warehouse, as_of, raw_df, layers=[refresh.STAGING])
    refresh.refresh_warehouse(warehouse, as_of, raw_df)
    row_count_dfs = (
        table.read().agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in refresh.refreshed_tables(warehouse).items()
    )
    executions_df = RunLog(warehouse, as_of).executions()
    statuses_df = executions_df.select(F.col("job_name").alias("table_name"), "status")
    return reduce(DataFrame.unionByName, row_count_dfs).join(
        statuses_df, "table_name", "left"
    )


def restate_warehouse(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Compare daily brand metrics before and after propagating the CDC records to all marts."""
    warehouse = create_loaded_warehouse(spark, folder, as_of)
    join_keys = list(DAILY_KEY)

    def read_daily_with_rankings() -> DataFrame:
        rankings_df = warehouse.rankings.read().withColumnRenamed(
            "ranking_date", "date_key"
        )
        return warehouse.daily_sentiment.read().join(rankings_df, join_keys, "left")

    def sum_mentions(mart: Table, output_col: str) -> DataFrame:
        return (
            mart.read()
            .groupBy(*join_keys)
            .agg(F.sum("mentions_count").alias(output_col))
        )

    before_exprs = ["total_mentions AS mentions_before", "overall_rank AS rank_before"]
    daily_before_df = materialize(
        read_daily_with_rankings().selectExpr(*join_keys, *before_exprs)
    )
    hourly_keys_before_df = materialize(
        warehouse.hourly_sentiment.read().select(*join_keys).distinct()
    )
    refresh.restate_warehouse(
        warehouse, Inputs(spark, folder).read("post_changes"), as_of
    )
    metric_cols = [
        "total_mentions",
        "avg_sentiment_score",
        "total_engagement",
        "sentiment_trend",
    ]
    return (
        daily_before_df.join(hourly_keys_before_df, join_keys, "full")
        .join(
            read_daily_with_rankings().select(
                *join_keys, *metric_cols, "overall_rank", "rank_change"
            ),
            join_keys,
            "full",
        )
        .join(
            sum_mentions(warehouse.hourly_sentiment, "hourly_mentions"),
            join_keys,
            "full",
        )
        .join(
            sum_mentions(warehouse.location_sentiment, "located_mentions"),
            join_keys,
            "left",
        )
    )


def sql_brand_briefing(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Query each brand's daily rank, peak hour, top location, viral posts and anomalies in SQL."""
    return run_sql(create_loaded_warehouse(spark, folder, as_of), as_of, BRAND_BRIEFING)

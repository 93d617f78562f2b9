"""Reporting views computed directly from the raw posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import audience, marts, views
from earshot.plans.scratch import materialize
from earshot.queries.snapshot import TODAY, brand_master, staged_posts


def brand_sentiment_summary(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Summarize the past 30 days for each master brand, with industry and a five-level label."""
    return views.brand_sentiment_summary(
        _build_daily_sentiment(spark, folder), brand_master(spark, folder), as_of
    )


def recent_brand_metrics(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's mentions and average daily metrics over the past week."""
    return views.recent_brand_metrics(_build_daily_sentiment(spark, folder), as_of)


def sentiment_dashboard(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's metrics for the past week with yesterday's overall rank and its trend."""
    daily_df = materialize(
        _build_daily_sentiment(spark, folder).drop(
            "unique_posts", "unique_locations", "sentiment_trend"
        )
    )
    return views.sentiment_dashboard(daily_df, marts.brand_rankings(daily_df), as_of)


def brand_sentiment_trends(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's day-over-day sentiment change and daily rank over the past 30 days."""
    return views.brand_sentiment_trends(_build_daily_sentiment(spark, folder), as_of)


def engagement_quadrants(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Assign a sentiment/engagement quadrant to each brand and day in the past week."""
    return views.engagement_quadrants(_build_daily_sentiment(spark, folder), as_of)


def platform_metrics(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return volume, sentiment and engagement per brand and platform over the past week."""
    return views.platform_metrics(staged_posts(spark, folder), as_of)


def platform_analysis(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Rank brands within each platform and platforms within each brand over the past week."""
    return views.platform_analysis(staged_posts(spark, folder), as_of)


def top_viral_content(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's top five posts by engagement in the past week."""
    viral_df = audience.viral_content(
        staged_posts(spark, folder), as_of, k=views.TOP_POSTS
    )
    return views.top_viral_content(viral_df, as_of)


def _build_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_brand_sentiment(staged_posts(spark, folder))

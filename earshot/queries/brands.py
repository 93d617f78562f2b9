"""Exact and approximate brand analytics beyond the standard marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.marts import load_author_sketches
from earshot.operators import (
    anomalies,
    audience,
    baselines,
    bursts,
    correlation,
    geography,
    market,
    marts,
    signals,
    sketches,
)
from earshot.queries.snapshot import (
    TODAY,
    brand_master,
    create_temp_warehouse,
    stage_combined_posts,
    raw_posts,
    staged_posts,
)


def share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's weekly share of mentions and net sentiment relative to its industry."""
    return market.share_of_voice(
        staged_posts(spark, folder), brand_master(spark, folder)
    )


def rolling_brand_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series of rolling seven-day volume and sentiment per brand."""
    return marts.rolling_brand_sentiment(staged_posts(spark, folder))


def engagement_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate engagement with sentiment score and sentiment intensity for each brand."""
    return correlation.engagement_sentiment_correlation(staged_posts(spark, folder))


def negative_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods when a brand's negative post volume far exceeds its hourly baseline."""
    return anomalies.negative_surges(staged_posts(spark, folder))


def clipped_sentiment_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's sentiment mean and deviation with outliers permanently excluded."""
    return baselines.clipped_sentiment_baselines(staged_posts(spark, folder))


def geo_sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each brand's sentiment at the city, region, country and global levels."""
    return geography.geo_sentiment_rollup(staged_posts(spark, folder))


def trending_hashtags(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's top five hashtags by week-over-week growth."""
    return audience.trending_hashtags(raw_posts(spark, folder), as_of)


def top_brand_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's top ten authors by engagement, with their stance."""
    return audience.top_brand_authors(staged_posts(spark, folder))


def brand_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find brands mentioned in the same posts and measure their overlap."""
    return market.brand_co_mentions(
        raw_posts(spark, folder), brand_master(spark, folder)
    )


def competitor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group brands into markets using connected components of frequent co-mentions."""
    return market.competitor_groups(
        raw_posts(spark, folder), brand_master(spark, folder)
    )


def unlisted_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged brands missing from the brand master, with their most likely match."""
    return market.unlisted_brands(
        staged_posts(spark, folder), brand_master(spark, folder)
    )


def sentiment_shift(spark: SparkSession, folder: str, as_of: date = TODAY) -> DataFrame:
    """Compute each platform's contribution to a brand's week-over-week sentiment change."""
    return signals.sentiment_shift(staged_posts(spark, folder), as_of)


def copied_post_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate texts posted about a brand by multiple authors."""
    return signals.copied_post_campaigns(staged_posts(spark, folder))


def copy_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of duplicate text from five or more authors, with no gap over an hour."""
    return bursts.copy_bursts(stage_combined_posts(spark, folder))


def copy_adjusted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute brand volume and sentiment before and after deduplicating each burst to one post."""
    return bursts.copy_adjusted_sentiment(stage_combined_posts(spark, folder))


def fastest_rising_posts(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return each brand's top five posts by engagement velocity over the past week."""
    return signals.fastest_rising_posts(raw_posts(spark, folder), as_of)


def brand_tag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often posts tagged with a brand mention it in their text."""
    return signals.brand_tag_agreement(
        staged_posts(spark, folder), brand_master(spark, folder)
    )


def approx_daily_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct post, author and location counts per brand and day."""
    return sketches.approx_daily_uniques(staged_posts(spark, folder))


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each brand's distinct authors over 7 and 30 days from stored daily sketches."""
    warehouse = create_temp_warehouse(spark)
    load_author_sketches(warehouse, staged_posts(spark, folder))
    return sketches.rolling_reach(warehouse.author_sketches.read())


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles for typical and viral engagement per brand and platform."""
    return sketches.approx_engagement_quantiles(staged_posts(spark, folder))


def approx_frequent_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent hashtags across all collected posts, with approximate counts."""
    return sketches.approx_frequent_hashtags(raw_posts(spark, folder))

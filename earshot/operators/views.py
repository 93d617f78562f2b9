"""The reporting views over the marts.

Lookback windows start ``days`` days before ``as_of`` and have no upper bound. For a point-in-time
view, filter the input first.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.clock import within_days
from earshot.functions.logic import round_for_comparison, first_label
from earshot.functions.sentiment import sentiment_band
from earshot.functions.text import brand_key
from earshot.plans.ranking import rank_rows

WEEK, MONTH = 7, 30
# Thresholds above which a brand's daily average sentiment and engagement are labelled "High".
HIGH_SENTIMENT, HIGH_ENGAGEMENT = 0.3, 100
# Dashboard trend indicators for a rank that improved, dropped or stayed the same.
CLIMBED, FELL, HELD = "📈", "📉", "➡️"
TOP_POSTS = 5


def _filter_recent(df: DataFrame, date_col: str, as_of: date, days: int) -> DataFrame:
    return df.filter(within_days(F.col(date_col), as_of, days))


def brand_sentiment_summary(
    daily_df: DataFrame, master_df: DataFrame, as_of: date, days: int = MONTH
) -> DataFrame:
    """Join recent daily metrics to the brand master and add a five-level sentiment label."""
    brands_df = master_df.withColumn("brand_key", brand_key(F.col("brand_name")))
    return (
        _filter_recent(daily_df, "date_key", as_of, days)
        .withColumnRenamed("brand_name", "brand_key")
        .join(brands_df, "brand_key")
        .select(
            "brand_id",
            "brand_name",
            "industry",
            "date_key",
            "total_mentions",
            "avg_sentiment_score",
            "positive_ratio",
            "negative_ratio",
            "total_engagement",
            "sentiment_trend",
            sentiment_band(F.col("avg_sentiment_score")).alias("sentiment_label"),
        )
    )


def recent_brand_metrics(
    daily_df: DataFrame, as_of: date, days: int = WEEK
) -> DataFrame:
    """Aggregate recent daily metrics per brand into total mentions and unweighted averages."""
    return (
        _filter_recent(daily_df, "date_key", as_of, days)
        .groupBy("brand_name")
        .agg(
            F.avg("avg_sentiment_score").alias("avg_sentiment"),
            F.sum("total_mentions").alias("total_mentions"),
            F.avg("positive_ratio").alias("avg_positive_ratio"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
        )
    )


def sentiment_dashboard(
    daily_df: DataFrame, rankings_df: DataFrame, as_of: date, days: int = WEEK
) -> DataFrame:
    """Join recent brand metrics to the previous day's rankings, sorted by descending sentiment."""
    prev_ranks_df = rankings_df.filter(
        F.col("ranking_date") == as_of - timedelta(days=1)
    )
    change = F.col("rank_change")
    return (
        recent_brand_metrics(daily_df, as_of, days)
        .join(
            prev_ranks_df.select("brand_name", "overall_rank", change),
            "brand_name",
            "left",
        )
        .withColumn(
            "trend_indicator",
            first_label({CLIMBED: change > 0, FELL: change < 0}, HELD),
        )
        .orderBy(F.desc_nulls_first("avg_sentiment"), "brand_name")
    )


def brand_sentiment_trends(
    daily_df: DataFrame, as_of: date, days: int = MONTH
) -> DataFrame:
    """Compute each brand's daily rank and sentiment change since its prior date in the period."""
    avg_sentiment = F.col("avg_sentiment_score")
    brand_window = Window.partitionBy("brand_name").orderBy("date_key")
    changes_df = (
        _filter_recent(daily_df, "date_key", as_of, days)
        .select("brand_name", "date_key", avg_sentiment, "total_mentions")
        .withColumn("prev_sentiment", F.lag(avg_sentiment).over(brand_window))
        .withColumn("sentiment_change", avg_sentiment - F.col("prev_sentiment"))
    )
    order_by = [
        round_for_comparison(avg_sentiment).desc_nulls_first(),
        F.col("brand_name"),
    ]
    return rank_rows(changes_df, ["date_key"], order_by, "daily_rank", "brand_name")


def engagement_quadrants(
    daily_df: DataFrame, as_of: date, days: int = WEEK
) -> DataFrame:
    """Classify recent daily brand metrics into quadrants. Null sentiment is low on both axes."""
    avg_sentiment = F.col("avg_sentiment_score")
    avg_engagement = F.col("avg_engagement_per_post")
    is_high_sentiment = round_for_comparison(avg_sentiment) > HIGH_SENTIMENT
    is_high_engagement = avg_sentiment.isNotNull() & (avg_engagement > HIGH_ENGAGEMENT)
    quadrant = F.format_string(
        "%s Sentiment, %s Engagement",
        first_label({"High": is_high_sentiment}, "Low"),
        first_label({"High": is_high_engagement}, "Low"),
    )
    return _filter_recent(daily_df, "date_key", as_of, days).select(
        "brand_name",
        "date_key",
        avg_sentiment,
        avg_engagement,
        "total_mentions",
        quadrant.alias("engagement_sentiment_quadrant"),
    )


def platform_metrics(staged_df: DataFrame, as_of: date, days: int = WEEK) -> DataFrame:
    """Aggregate recent post volume, sentiment and engagement by platform and brand."""
    return (
        _filter_recent(staged_df, "processing_date", as_of, days)
        .groupBy("platform", "brand_mentioned")
        .agg(
            F.count("*").alias("post_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.avg("total_engagement").alias("avg_engagement"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
        )
    )


def platform_analysis(staged_df: DataFrame, as_of: date, days: int = WEEK) -> DataFrame:
    """Rank ``platform_metrics`` by sentiment within each platform and within each brand."""
    order_by = round_for_comparison(F.col("avg_sentiment")).desc_nulls_first()
    df = platform_metrics(staged_df, as_of, days)
    df = rank_rows(
        df, ["platform"], [order_by], "sentiment_rank_on_platform", "brand_mentioned"
    )
    brand_window = Window.partitionBy("brand_mentioned").orderBy(order_by)
    return df.withColumn(
        "platform_rank_for_brand", F.rank().over(brand_window).cast("long")
    )


def top_viral_content(
    viral_df: DataFrame, as_of: date, days: int = WEEK, k: int = TOP_POSTS
) -> DataFrame:
    """Return recent posts ranked in their brand's top ``k`` in the viral mart."""
    top_df = _filter_recent(viral_df, "post_date", as_of, days).filter(
        F.col("engagement_rank") <= k
    )
    return top_df.select(
        "brand_name",
        "post_text",
        "platform",
        "sentiment_category",
        "total_engagement",
        "engagement_rank",
        "virality_score",
        "post_date",
    )

"""ML queries: topic discovery and predictions using a time-based holdout of the snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from earshot.learning import models, topics
from earshot.queries.snapshot import (
    TODAY,
    create_temp_warehouse,
    read_posts_and_replies,
    raw_posts,
    staged_posts,
)

# Number of most recent days of posts and analysis runs held out from training.
POST_HOLDOUT_DAYS = 14
RUN_HOLDOUT_DAYS = 4


def impute_sentiment_scores(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Predict sentiment scores from text for recent posts and any post without a valid score."""
    holdout_start = _window_start_date(POST_HOLDOUT_DAYS, as_of)
    return models.impute_scores(
        raw_posts(spark, folder), _temp_model_folder(spark), holdout_start
    )


def predict_sentiment_labels(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Predict sentiment labels for recent posts with a local classifier trained on LLM labels."""
    holdout_start = _window_start_date(RUN_HOLDOUT_DAYS, as_of)
    return models.classify_sentiment(
        *read_posts_and_replies(spark, folder), _temp_model_folder(spark), holdout_start
    )


def predict_response_probability(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Predict the probability that each recent post needs a response, without calling the LLM."""
    holdout_start = _window_start_date(RUN_HOLDOUT_DAYS, as_of)
    return models.triage_responses(
        *read_posts_and_replies(spark, folder), _temp_model_folder(spark), holdout_start
    )


def predict_engagement(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Predict each recent post's engagement from features available at posting time."""
    holdout_start = _window_start_date(POST_HOLDOUT_DAYS, as_of)
    return models.forecast_engagement(
        staged_posts(spark, folder), _temp_model_folder(spark), holdout_start
    )


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover topics across all raw posts, with each topic's terms, posts and mean score."""
    return topics.discover_topics(raw_posts(spark, folder))


def post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discovered topics assigned to each post."""
    return topics.assign_post_topics(raw_posts(spark, folder))


def _window_start_date(days: int, end_date: date) -> date:
    return end_date - timedelta(days=days - 1)


def _temp_model_folder(spark: SparkSession) -> str:
    return create_temp_warehouse(spark).model_folder("model")

"""Ingestion defaults, validation and lexicon-based sentiment scoring for raw posts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import time_literal
from earshot.functions.engagement import engagement_rate, total_engagement
from earshot.functions.logic import first_label
from earshot.functions.sentiment import (
    LEXICON,
    WordLists,
    lexicon_score,
    sentiment_category,
)
from earshot.functions.text import longer_than
from earshot.sources.readers import CORRUPT_RECORD_COLUMN

# Maximum length, in code points, of each text column in the raw table.
RAW_MAX_LENGTHS = {
    "id": 100,
    "text": 5000,
    "brand_mentioned": 100,
    "user_id": 100,
    "location": 200,
    "platform": 50,
    "language": 10,
    "subreddit": 100,
}


def with_ingestion_defaults(posts: DataFrame, load_time: datetime) -> DataFrame:
    """Fill null ``processing_timestamp`` and ``ingestion_date`` values from ``load_time``."""
    now = time_literal(load_time)
    return posts.withColumns(
        {
            "processing_timestamp": F.coalesce("processing_timestamp", now),
            "ingestion_date": F.coalesce("ingestion_date", now.cast("date")),
        }
    )


def flag_invalid_posts(posts: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to posts read from files; null if they meet raw table constraints."""
    rules = {
        "unreadable": F.col(CORRUPT_RECORD_COLUMN).isNotNull(),
        "null_id": F.col("id").isNull(),
    }
    for column, limit in RAW_MAX_LENGTHS.items():
        rules[f"{column}_too_long"] = longer_than(F.col(column), limit)
    return posts.withColumn("reject_reason", first_label(rules))


def score_raw_posts(raw: DataFrame, lexicon: WordLists = LEXICON) -> DataFrame:
    """Compute lexicon-based sentiment and engagement for every raw post, without cleaning it."""
    return (
        raw.withColumn("calculated_sentiment", lexicon_score(F.col("text"), lexicon))
        .withColumns(
            {
                "sentiment_category": sentiment_category(F.col("calculated_sentiment")),
                "total_engagement": total_engagement(),
                "engagement_rate": engagement_rate(),
            }
        )
        .select(*schemas.SCORED_POSTS.names)
    )

"""Explicit schemas for all tables. Schemas are never inferred from files.

All timestamps are ``timestamp_ntz`` and are interpreted as UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Inputs

POST = build_schema(
    id=STRING,
    text=STRING,
    brand_mentioned=STRING,
    timestamp=TIMESTAMP_NTZ,
    user_id=STRING,
    user_followers=LONG,
    retweets=LONG,
    likes=LONG,
    replies=LONG,
    location=STRING,
    platform=STRING,
    language=STRING,
    verified_user=BOOLEAN,
    original_sentiment_score=DOUBLE,
    hashtags=STRING_ARRAY,
    subreddit=STRING,
    upvotes=LONG,
    downvotes=LONG,
    comments=LONG,
)
RAW_POSTS = build_schema(POST, processing_timestamp=TIMESTAMP_NTZ, ingestion_date=DATE)
POST_MESSAGES = build_schema(
    message_id=LONG, message_key=STRING, payload=STRING, enqueued_at=TIMESTAMP_NTZ
)
MESSAGE_REPAIRS = build_schema(
    repair_id=LONG,
    message_id=LONG,
    action=STRING,
    payload=STRING,
    repaired_at=TIMESTAMP_NTZ,
)
POST_CHANGES = build_schema(
    build_schema(change_id=LONG, change_action=STRING, is_update=BOOLEAN), RAW_POSTS
)
ANALYSIS_POSTS = build_schema(
    post_seq=LONG, run_date=DATE, id=STRING, text=STRING, brand=STRING, platform=STRING
)
MODEL_REPLIES = build_schema(
    reply_id=LONG,
    post_seq=LONG,
    kind=STRING,
    reply=STRING,
    call_error=STRING,
    received_at=TIMESTAMP_NTZ,
)
EXECUTION_LOG = build_schema(
    execution_id=STRING,
    job_name=STRING,
    execution_date=DATE,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    duration_seconds=LONG,
    status=STRING,
    records_processed=LONG,
    error_message=STRING,
    created_at=TIMESTAMP_NTZ,
)
BRAND = build_schema(
    brand_name=STRING,
    industry=STRING,
    company_size=STRING,
    headquarters_country=STRING,
    is_active=BOOLEAN,
)
BRAND_MASTER = build_schema(
    build_schema(brand_id=LONG),
    BRAND,
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)
BRAND_FEED = build_schema(build_schema(feed_id=LONG), BRAND, submitted_at=TIMESTAMP_NTZ)
PLATFORM_LIST = build_schema(
    position=LONG, platform_name=STRING, platform_type=STRING, is_active=BOOLEAN
)
PLATFORM_MASTER = build_schema(
    platform_id=LONG,
    platform_name=STRING,
    platform_type=STRING,
    is_active=BOOLEAN,
    created_at=TIMESTAMP_NTZ,
)

# Raw and staging layers

DEAD_LETTER_OUTCOME = build_schema(
    letter_status=STRING, repairs=LONG, repair_id=LONG, closed_at=TIMESTAMP_NTZ
)
SCORED_POSTS = build_schema(
    id=STRING,
    text=STRING,
    brand_mentioned=STRING,
    timestamp=TIMESTAMP_NTZ,
    platform=STRING,
    calculated_sentiment=DOUBLE,
    sentiment_category=STRING,
    total_engagement=LONG,
    engagement_rate=DOUBLE,
    location=STRING,
    processing_timestamp=TIMESTAMP_NTZ,
    ingestion_date=DATE,
)
STAGED_POSTS = build_schema(
    post_id=STRING,
    post_text=STRING,
    brand_mentioned=STRING,
    post_timestamp=TIMESTAMP_NTZ,
    user_id=STRING,
    user_followers=LONG,
    platform=STRING,
    location_clean=STRING,
    language_code=STRING,
    is_verified_user=BOOLEAN,
    total_engagement=LONG,
    engagement_rate=DOUBLE,
    sentiment_score=DOUBLE,
    sentiment_category=STRING,
    processing_date=DATE,
    data_quality_score=DOUBLE,
)
PARSED_LOCATION = build_schema(country=STRING, region=STRING, city=STRING)

# Marts

DAILY_BRAND_SENTIMENT = build_schema(
    date_key=DATE,
    brand_name=STRING,
    total_mentions=LONG,
    unique_posts=LONG,
    avg_sentiment_score=DOUBLE,
    sentiment_volatility=DOUBLE,
    positive_count=LONG,
    negative_count=LONG,
    neutral_count=LONG,
    positive_ratio=DOUBLE,
    negative_ratio=DOUBLE,
    neutral_ratio=DOUBLE,
    total_engagement=LONG,
    avg_engagement_per_post=DOUBLE,
    max_engagement=LONG,
    twitter_mentions=LONG,
    reddit_mentions=LONG,
    instagram_mentions=LONG,
    unique_locations=LONG,
    engagement_rate=DOUBLE,
    sentiment_trend=STRING,
)
HOURLY_SENTIMENT = build_schema(
    date_key=DATE,
    hour_of_day=LONG,
    brand_name=STRING,
    mentions_count=LONG,
    avg_sentiment=DOUBLE,
    hourly_engagement=LONG,
)
VIRAL_CONTENT = build_schema(
    content_id=STRING,
    brand_name=STRING,
    post_text=STRING,
    platform=STRING,
    sentiment_score=DOUBLE,
    sentiment_category=STRING,
    total_engagement=LONG,
    engagement_rank=LONG,
    post_date=DATE,
    virality_score=DOUBLE,
)
SENTIMENT_ANOMALIES = build_schema(
    anomaly_id=STRING,
    brand_name=STRING,
    post_id=STRING,
    post_text=STRING,
    sentiment_score=DOUBLE,
    z_score=DOUBLE,
    total_engagement=LONG,
    anomaly_type=STRING,
    detection_date=DATE,
)
LOCATION_SENTIMENT = build_schema(
    build_schema(location_key=STRING, brand_name=STRING, location=STRING),
    PARSED_LOCATION,
    date_key=DATE,
    mentions_count=LONG,
    avg_sentiment=DOUBLE,
    total_engagement=LONG,
    sentiment_category_dominant=STRING,
)
BRAND_RANKINGS = build_schema(
    ranking_date=DATE,
    brand_name=STRING,
    overall_rank=LONG,
    sentiment_rank=LONG,
    engagement_rank=LONG,
    mention_volume_rank=LONG,
    composite_score=DOUBLE,
    previous_rank=LONG,
    rank_change=LONG,
)
AUTHOR_SKETCHES = build_schema(brand_name=STRING, date_key=DATE, authors=BinaryType())

# Monitoring

QUALITY_METRICS = build_schema(
    check_date=DATE,
    table_name=STRING,
    total_records=LONG,
    null_sentiment_count=LONG,
    invalid_scores=LONG,
    duplicate_records=LONG,
    data_freshness_hours=DOUBLE,
    quality_score=DOUBLE,
    quality_status=STRING,
)
CURRENT_EXECUTIONS = build_schema(EXECUTION_LOG, attempts=LONG)
QUALITY_ALERTS = build_schema(alert_date=DATE, message=STRING)
FAILURE_ALERTS = build_schema(poll_time=TIMESTAMP_NTZ, failed_runs=LONG, message=STRING)

# Text analysis

SENTIMENT = build_schema(
    sentiment_score=DOUBLE,
    sentiment_label=STRING,
    confidence=DOUBLE,
    emotions=STRING_ARRAY,
    key_phrases=STRING_ARRAY,
    reasoning=STRING,
)
MENTION = build_schema(
    brand_name=STRING,
    context=STRING,
    sentiment_towards_brand=STRING,
    comparison_with=STRING_ARRAY,
    purchase_intent=STRING,
)
FINDINGS = build_schema(
    brands=ArrayType(MENTION),
    topics=STRING_ARRAY,
    user_intent=STRING,
    urgency=STRING,
    requires_response=BOOLEAN,
    response_priority=STRING,
)
ANALYZED_POST = build_schema(
    post_seq=LONG, run_date=DATE, post_id=STRING, platform=STRING, original_text=STRING
)
PROVENANCE = build_schema(
    error=STRING, source=STRING, processed_at=TIMESTAMP_NTZ, analyzed_at=TIMESTAMP_NTZ
)
INSIGHTS = build_schema(ANALYZED_POST, SENTIMENT, FINDINGS, PROVENANCE)
INSIGHT_DOCUMENTS = build_schema(
    ANALYZED_POST, build_schema(sentiment=SENTIMENT), FINDINGS, PROVENANCE
)
KEYWORD_RESULTS = build_schema(
    post_seq=LONG,
    run_date=DATE,
    text=STRING,
    brand=STRING,
    sentiment=STRING,
    score=DOUBLE,
)
ACTION_ITEMS = build_schema(
    post_seq=LONG,
    run_date=DATE,
    post_id=STRING,
    text=STRING,
    priority=STRING,
    urgency=STRING,
    sentiment=STRING,
    brands=STRING_ARRAY,
    reason=STRING,
)
PRIORITY_ALERTS = build_schema(
    run_date=DATE, item_number=LONG, item_count=LONG, post_id=STRING, preview=STRING
)
RUN_REPORTS = build_schema(
    run_date=DATE,
    analysis_type=STRING,
    total_analyzed=LONG,
    high_priority=LONG,
    requires_response=LONG,
    positive=LONG,
    negative=LONG,
    neutral=LONG,
    summary=STRING,
    generated_at=TIMESTAMP_NTZ,
)
EXECUTIVE_REPORTS = build_schema(
    run_date=DATE, total_posts=LONG, source=STRING, report=STRING, call_error=STRING
)
TEXT_REPORTS = build_schema(value=STRING, run_date=DATE)

# Streaming tables

LIVE_BRAND_DAYS = build_schema(
    date_key=DATE,
    brand_name=STRING,
    total_mentions=LONG,
    avg_sentiment_score=DOUBLE,
    positive_ratio=DOUBLE,
    engagement_rate=DOUBLE,
)
LIVE_DASHBOARD = build_schema(
    brand_name=STRING,
    avg_sentiment=DOUBLE,
    total_mentions=LONG,
    avg_positive_ratio=DOUBLE,
    avg_engagement_rate=DOUBLE,
)
VIRAL_LEADERS = build_schema(
    brand_name=STRING, engagement_rank=LONG, post_id=STRING, total_engagement=LONG
)
LIVE_ANOMALIES = build_schema(
    message_id=LONG,
    post_id=STRING,
    brand_name=STRING,
    sentiment_score=DOUBLE,
    z_score=DOUBLE,
    anomaly_type=STRING,
    processing_date=DATE,
)
LIVE_ACTION_ITEMS = build_schema(
    post_seq=LONG,
    reply_id=LONG,
    post_id=STRING,
    text=STRING,
    priority=STRING,
    urgency=STRING,
    sentiment=STRING,
    run_date=DATE,
)
JOB_ATTEMPTS = build_schema(
    execution_id=STRING,
    start_time=TIMESTAMP_NTZ,
    job_name=STRING,
    deadline=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
)

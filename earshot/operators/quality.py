"""Data quality metrics (completeness, validity, timeliness) and reconciliation between layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import SECONDS_PER_HOUR, midnight, seconds_between
from earshot.functions.logic import first_label
from earshot.functions.sentiment import is_usable_score
from earshot.operators.staging import FILTER_REASONS, flag_rejects, stage_posts
from earshot.plans.ranking import exact_percentiles
from earshot.plans.scratch import materialize

RAW_TABLE = "raw_social_posts"
PROCESSED_TABLE = "raw_sentiment_processed"
STAGING_TABLE = "staging_social_posts"
# Each table's columns for post id, sentiment score, post timestamp and ingestion date.
GRADED_COLUMNS = {
    RAW_TABLE: ("id", "original_sentiment_score", "timestamp", "ingestion_date"),
    PROCESSED_TABLE: ("id", "calculated_sentiment", "timestamp", "ingestion_date"),
    STAGING_TABLE: ("post_id", "sentiment_score", "post_timestamp", "processing_date"),
}


def data_quality_metrics(
    staged: DataFrame,
    table_name: str = STAGING_TABLE,
    pass_percent: int = 2,
    warn_percent: int = 5,
) -> DataFrame:
    """Compute quality metrics and a status for each day of staged posts.

    Null scores, invalid scores and duplicate posts count as defects. The status is PASS for a
    defect rate up to ``pass_percent``, WARN up to ``warn_percent``, and FAIL otherwise.
    Freshness is the time from the day's latest post to the end of the day.
    """
    score, row_count, defects = map(
        F.col, ("sentiment_score", "total_records", "defects")
    )
    checks = {
        "null_sentiment_count": F.count_if(score.isNull()),
        "invalid_scores": F.count_if(~is_usable_score(score)),
        "duplicate_records": F.count("*") - F.count_distinct("post_id"),
    }
    age_seconds = seconds_between(
        F.col("newest"), midnight(F.date_add("check_date", 1))
    )
    status_rules = {
        "PASS": defects * 100 <= row_count * pass_percent,
        "WARN": defects * 100 <= row_count * warn_percent,
    }
    return (
        staged.groupBy(F.col("processing_date").alias("check_date"))
        .agg(
            F.count("*").alias("total_records"),
            F.max("post_timestamp").alias("newest"),
            *(count.alias(name) for name, count in checks.items()),
        )
        .withColumn("defects", sum(F.col(name) for name in checks))
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "data_freshness_hours": age_seconds.cast("double") / SECONDS_PER_HOUR,
                "quality_score": F.greatest(
                    (row_count - defects) / row_count, F.lit(0.0)
                ),
                "quality_status": first_label(status_rules, "FAIL"),
            }
        )
        .select(*schemas.QUALITY_METRICS.names)
    )


def layer_quality(df: DataFrame, table_name: str, as_of: date) -> DataFrame:
    """Run ``data_quality_metrics`` on a table in ``GRADED_COLUMNS``. Null dates use ``as_of``."""
    renamed = df.select(*GRADED_COLUMNS[table_name]).toDF(
        *GRADED_COLUMNS[STAGING_TABLE]
    )
    day = F.coalesce("processing_date", F.lit(as_of))
    return data_quality_metrics(renamed.withColumn("processing_date", day), table_name)


def layer_reconciliation(raw: DataFrame) -> DataFrame:
    """Count filtered, rejected, staged, current and superseded rows per ingestion date.

    A post is current on the last date it was staged, and counts as lost if it was never staged.
    """
    reason = F.col("reject_reason")
    day = F.col("ingestion_date")
    counts = {
        "raw_rows": F.count("*"),
        "filtered_rows": F.count_if(reason.isin(*FILTER_REASONS)),
        "rejected_rows": F.count_if(~reason.isin(*FILTER_REASONS)),
        "staged_rows": F.count_if(reason.isNull()),
    }
    # Pre-aggregate to one row per id and date, regardless of the number of duplicates.
    post_days = (
        flag_rejects(raw)
        .groupBy("id", day)
        .agg(*(n.alias(name) for name, n in counts.items()))
    )
    last_staged = F.max(F.when(F.col("staged_rows") > 0, day)).over(
        Window.partitionBy("id")
    )
    current_count = F.count_if(F.col("last_staged") == day)
    return (
        post_days.withColumn("last_staged", last_staged)
        .groupBy(day)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            current_count.alias("current_posts"),
            (F.sum("staged_rows") - current_count).alias("superseded_rows"),
            F.count_if(F.col("last_staged").isNull()).alias("lost_posts"),
        )
    )


def ingestion_lag(raw: DataFrame) -> DataFrame:
    """Summarize staged posts' ingestion lag (seconds) by day and platform, with exact percentiles."""
    keys = ["ingestion_date", "platform"]
    posted_at, ingested_at, lag = map(
        F.col, ("post_timestamp", "processing_timestamp", "lag")
    )
    lags = materialize(
        stage_posts(raw, keep=["processing_timestamp", "ingestion_date"])
        .filter(ingested_at.isNotNull())
        .select(
            *keys,
            seconds_between(posted_at, ingested_at).cast("double").alias("lag"),
            (posted_at.cast("date") < F.col("ingestion_date")).alias("late"),
        )
    )
    totals = lags.groupBy(*keys).agg(
        F.count("*").alias("posts"),
        F.max(lag).alias("max_lag"),
        F.count_if("late").alias("late_posts"),
        F.count_if(lag < 0).alias("future_posts"),
    )
    percentiles = exact_percentiles(
        lags, keys, "lag", {"median_lag": 50, "p95_lag": 95}
    )
    return totals.join(percentiles, keys).select(
        *keys, "posts", "median_lag", "p95_lag", "max_lag", "late_posts", "future_posts"
    )

"""Anomaly detection for post sentiment and hourly negative volume against per-brand baselines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import epoch_hour, hour_start, within_days
from earshot.functions.logic import first_label, is_finite, rounding_lower_bound
from earshot.operators.staging import deduplicate_posts, latest_versions
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import MeasuredFrame, materialize_and_measure

BASELINE_DAYS = 30
SPIKE_Z_THRESHOLD = 3.0
HOURS_PER_WEEK = 168


def recent_scored_posts(
    staged: DataFrame, as_of: date, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return the latest brand, score and engagement of each post from the last ``days`` days.

    Posts whose latest score is not finite are excluded.
    """
    latest = latest_versions(
        _filter_recent(staged, as_of, days), "brand_mentioned", "sentiment_score"
    )
    return latest.filter(is_finite(F.col("sentiment_score")))


def sentiment_baselines(scored: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation per brand with two or more distinct scores."""
    score = F.col("sentiment_score")
    return (
        scored.groupBy("brand_mentioned")
        .agg(
            F.avg(score).alias("mean"),
            F.stddev_samp(score).alias("deviation"),
            (F.min(score) < F.max(score)).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def flag_spikes(
    posts: DataFrame,
    baselines: DataFrame | MeasuredFrame,
    z_threshold: float = SPIKE_Z_THRESHOLD,
) -> DataFrame:
    """Return posts at least ``z_threshold`` standard deviations from their brand's baseline."""
    score = F.col("sentiment_score")
    z_score = F.col("z_score")
    return (
        lookup_join(posts.filter(is_finite(score)), baselines, ["brand_mentioned"])
        .withColumn("z_score", F.try_divide(score - F.col("mean"), "deviation"))
        .filter(F.abs(z_score) >= rounding_lower_bound(z_threshold))
        .withColumn(
            "anomaly_type",
            first_label({"positive_spike": z_score > 0}, "negative_spike"),
        )
        .withColumnRenamed("brand_mentioned", "brand_name")
        .drop("mean", "deviation")
    )


def sentiment_anomalies(
    staged: DataFrame,
    as_of: date,
    days: int = BASELINE_DAYS,
    z_threshold: float = SPIKE_Z_THRESHOLD,
) -> DataFrame:
    """Return recent posts whose sentiment is an outlier among their brand's recent posts."""
    scored = recent_scored_posts(staged, as_of, days)
    spikes = materialize_and_measure(
        flag_spikes(scored, sentiment_baselines(scored), z_threshold)
    )
    versions = lookup_join(
        _filter_recent(staged, as_of, days), spikes, ["post_id"], "semi"
    )
    return (
        spikes.rows.join(
            deduplicate_posts(versions).select("post_id", "post_text"), "post_id"
        )
        .withColumn("anomaly_id", F.concat("post_id", F.lit(f"@{as_of}")))
        .withColumn("detection_date", F.lit(as_of))
        .select(*schemas.SENTIMENT_ANOMALIES.names)
    )


def negative_surges(
    staged: DataFrame,
    min_posts: int = 5,
    factor: int = 4,
    baseline_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Find episodes of consecutive hours in which a brand's negative post volume surges.

    A surge hour has at least ``min_posts`` negative posts and at least ``factor`` times the
    hourly mean of the preceding ``baseline_hours``.
    """
    # The minimum of this struct is the post with the most engagement; ties go to the lowest id.
    top_post_key = F.struct((-F.col("total_engagement")).alias("quietness"), "post_id")
    hourly = (
        latest_versions(
            staged, "brand_mentioned", "post_timestamp", "sentiment_category"
        )
        .filter(F.col("sentiment_category") == "negative")
        .groupBy(
            F.col("brand_mentioned").alias("brand_name"),
            epoch_hour(F.col("post_timestamp")).alias("hour"),
        )
        .agg(F.count("*").alias("posts"), F.min(top_post_key).alias("loudest"))
    )
    window = Window.partitionBy("brand_name").orderBy("hour")
    post_count = F.col("posts")
    surge_hours = (
        hourly.withColumn(
            "before", F.sum(post_count).over(window.rangeBetween(-baseline_hours, -1))
        )
        .fillna({"before": 0})
        .filter(
            (post_count >= min_posts)
            & (post_count * baseline_hours >= F.col("before") * factor)
        )
    )
    return (
        surge_hours.withColumn("episode", F.col("hour") - F.row_number().over(window))
        .groupBy("brand_name", "episode")
        .agg(
            hour_start(F.min("hour")).alias("surge_start"),
            hour_start(F.max("hour") + 1).alias("surge_end"),
            F.sum(post_count).alias("negative_posts"),
            F.max(post_count).alias("peak_posts"),
            F.min("loudest")["post_id"].alias("top_post_id"),
        )
        .drop("episode")
    )


def _filter_recent(staged: DataFrame, as_of: date, days: int) -> DataFrame:
    # A post's latest version has its latest processing date, so older dates can be pruned.
    return staged.filter(within_days(F.col("processing_date"), as_of, days))

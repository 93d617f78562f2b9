"""Top posts, top authors and trending hashtags per brand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import within_days
from earshot.functions.logic import round_for_comparison, first_label
from earshot.functions.sentiment import NEUTRAL_MARGIN
from earshot.functions.text import hashtag_key
from earshot.operators.staging import deduplicate_posts, latest_versions, stage_posts
from earshot.plans.ranking import top_per_group


def top_posts_by_engagement(posts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` posts by engagement for each ``brand_name``, with their rank."""
    order_by = [F.desc("total_engagement"), F.asc("post_id")]
    return top_per_group(posts, ["brand_name"], order_by, k, "engagement_rank")


def viral_content(
    staged: DataFrame, as_of: date, days: int = 7, k: int = 100
) -> DataFrame:
    """Return each brand's top ``k`` posts by engagement, posted in the last ``days`` days.

    The virality score is a post's engagement divided by the brand's mean over that period.
    """
    post_date = F.col("post_timestamp").cast("date")
    processing_date = F.col("processing_date")
    is_recent = within_days(post_date, as_of, days)
    # Prune earlier dates: a version processed before all recent ones cannot supersede any of them.
    min_processing_date = (
        staged.filter(is_recent).agg(F.min(processing_date)).first()[0] or as_of
    )
    candidates = (
        deduplicate_posts(staged.filter(processing_date >= min_processing_date))
        .filter(is_recent)
        .withColumns({"brand_name": F.col("brand_mentioned"), "post_date": post_date})
    )
    brand_means = candidates.groupBy("brand_name").agg(
        F.avg("total_engagement").alias("norm")
    )
    return (
        top_posts_by_engagement(candidates, k)
        .join(brand_means, "brand_name")
        .withColumn("virality_score", F.try_divide("total_engagement", "norm"))
        .withColumnRenamed("post_id", "content_id")
        .select(*schemas.VIRAL_CONTENT.names)
    )


def top_brand_authors(staged: DataFrame, k: int = 10) -> DataFrame:
    """Return each brand's top ``k`` authors by engagement, with their stance on the brand."""
    authors = (
        latest_versions(
            staged, "brand_mentioned", "user_id", "user_followers", "sentiment_score"
        )
        .filter(F.col("user_id").isNotNull())
        .groupBy(F.col("brand_mentioned").alias("brand_name"), "user_id")
        .agg(
            F.count("*").alias("posts"),
            F.sum("total_engagement").alias("total_engagement"),
            F.max("user_followers").alias("followers"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
    )
    mean = round_for_comparison(F.col("avg_sentiment"))
    stances = {"advocate": mean > NEUTRAL_MARGIN, "critic": mean < -NEUTRAL_MARGIN}
    order_by = [F.desc("total_engagement"), F.asc("user_id")]
    return top_per_group(authors, ["brand_name"], order_by, k, "author_rank").select(
        "brand_name",
        "author_rank",
        "user_id",
        "posts",
        "total_engagement",
        "followers",
        "avg_sentiment",
        first_label(stances, "neutral").alias("stance"),
    )


def trending_hashtags(
    raw: DataFrame, as_of: date, days: int = 7, k: int = 5
) -> DataFrame:
    """Return each brand's top ``k`` hashtags by period-over-period increase in post count.

    Both periods are ``days`` days long, and the current one ends on ``as_of``. A post counts
    once per period, however often it was collected.
    """
    day = F.col("processing_date")
    is_current = day > as_of - timedelta(days=days)
    tagged_posts = (
        stage_posts(raw, keep=["hashtags"])
        .filter((day > as_of - timedelta(days=2 * days)) & (day <= as_of))
        .withColumn("hashtag", F.explode("hashtags"))
        .withColumn("hashtag", hashtag_key(F.col("hashtag")))
        .filter(F.col("hashtag") != "")
        .groupBy(F.col("brand_mentioned").alias("brand_name"), "hashtag", "post_id")
        .agg(F.bool_or(is_current).alias("now"), F.bool_or(~is_current).alias("before"))
    )
    trending = (
        tagged_posts.groupBy("brand_name", "hashtag")
        .agg(
            F.count_if("now").alias("posts_now"),
            F.count_if("before").alias("posts_before"),
        )
        .withColumn("gain", F.col("posts_now") - F.col("posts_before"))
        .filter(F.col("gain") > 0)
    )
    order_by = [F.desc("gain"), F.asc("hashtag")]
    return top_per_group(trending, ["brand_name"], order_by, k, "trend_rank").select(
        "brand_name", "trend_rank", "hashtag", "posts_now", "posts_before", "gain"
    )

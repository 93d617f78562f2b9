"""Drivers of brand metric changes: platform mix, duplicate text, trending posts and mistagging."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.enrichment.brands import filter_active_brands, with_known_brands
from earshot.functions.clock import SECONDS_PER_HOUR, seconds_between, within_days
from earshot.functions.sentiment import is_usable_score
from earshot.functions.text import brand_key
from earshot.operators.masters import brands_by_key
from earshot.operators.staging import deduplicate_posts, stage_posts
from earshot.plans.ranking import top_per_group


def sentiment_shift(staged: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Decompose the period-over-period change in each brand's mean score by platform.

    ``tone_effect`` comes from the change in a platform's sentiment, and ``mix_effect`` from the
    change in its share of posts. Summed over a brand's platforms, they equal ``brand_change``.
    Compares the ``days`` ending on ``as_of`` with the prior period; a brand must appear in both.
    """
    day = F.col("processing_date")
    score = F.col("sentiment_score")
    is_current = day > as_of - timedelta(days=days)
    brand_window = Window.partitionBy("brand_name")
    platform_metrics = (
        staged.filter((day > as_of - timedelta(days=2 * days)) & (day <= as_of))
        .filter(is_usable_score(score))
        .groupBy(F.col("brand_mentioned").alias("brand_name"), "platform")
        .agg(
            F.count_if(~is_current).alias("posts_before"),
            F.count_if(is_current).alias("posts_now"),
            F.avg(F.when(~is_current, score)).alias("sentiment_before"),
            F.avg(F.when(is_current, score)).alias("sentiment_now"),
        )
    )
    share_before = F.col("share_before")
    share_now = F.col("share_now")
    # A platform with no posts in one period has only a mix effect and no tone effect.
    mean_before = F.coalesce("sentiment_before", "sentiment_now")
    mean_now = F.coalesce("sentiment_now", "sentiment_before")
    shares = {
        f"share_{period}": F.try_divide(
            f"posts_{period}", F.sum(f"posts_{period}").over(brand_window)
        )
        for period in ("before", "now")
    }
    return (
        platform_metrics.withColumns(shares)
        .dropna(subset=list(shares))
        .withColumn(
            "tone_effect", (mean_now - mean_before) * (share_now + share_before) / 2
        )
        .withColumn(
            "mix_effect", (share_now - share_before) * (mean_now + mean_before) / 2
        )
        .withColumn(
            "brand_change",
            F.sum(F.col("tone_effect") + F.col("mix_effect")).over(brand_window),
        )
        .drop(*shares)
    )


def copied_post_campaigns(staged: DataFrame, min_authors: int = 3) -> DataFrame:
    """Find identical texts posted about a brand by at least ``min_authors`` distinct authors.

    These copies bias a brand's metrics because they are not independent opinions.
    """
    keys = [F.col("brand_mentioned").alias("brand_name"), "post_text"]
    return (
        deduplicate_posts(staged)
        .filter(F.col("post_text") != "")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.min("post_timestamp").alias("first_posted"),
            F.max("post_timestamp").alias("last_posted"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.sum("total_engagement").alias("total_engagement"),
        )
        .filter(F.col("authors") >= min_authors)
    )


def fastest_rising_posts(
    raw: DataFrame, as_of: date, days: int = 7, k: int = 5
) -> DataFrame:
    """Return each brand's top ``k`` posts by engagement gained per hour in the last ``days``.

    The gain is measured between a post's first and last snapshots in that period, so it is only
    available for posts that were collected more than once.
    """
    snapshot = F.struct("processing_timestamp", "total_engagement", "brand_mentioned")
    first, last = F.col("first"), F.col("last")
    elapsed_seconds = seconds_between(
        first["processing_timestamp"], last["processing_timestamp"]
    )
    rising_posts = (
        stage_posts(raw, keep=["processing_timestamp"])
        .filter(within_days(F.col("processing_date"), as_of, days))
        .dropna(subset="processing_timestamp")
        .groupBy("post_id")
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .select(
            last["brand_mentioned"].alias("brand_name"),
            "post_id",
            last["total_engagement"].alias("total_engagement"),
            (last["total_engagement"] - first["total_engagement"]).alias("gain"),
            (elapsed_seconds.cast("double") / SECONDS_PER_HOUR).alias("hours"),
        )
        .filter((F.col("gain") > 0) & (F.col("hours") > 0))
        .withColumn("gain_per_hour", F.try_divide("gain", "hours"))
    )
    order = [F.desc("gain_per_hour"), F.asc("post_id")]
    return top_per_group(rising_posts, ["brand_name"], order, k, "rise_rank")


def brand_tag_agreement(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Count each active brand's tagged posts that mention it, only other brands, or no brand.

    The marts rely on the collector's tag, so a low ``agreement`` means that a brand's metrics
    are based on posts that may not be about it.
    """
    matches = F.col("known_brands")
    tag = F.col("brand_mentioned")
    mentions_tag = F.exists(
        matches, lambda brand: brand_key(brand["brand_name"]) == tag
    )
    return (
        with_known_brands(staged.select(tag, "post_text"), F.col("post_text"), master)
        .select(
            tag.alias("brand_key"),
            mentions_tag.alias("names_tag"),
            F.size(matches).alias("named"),
        )
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("names_tag").alias("naming_it"),
            F.count_if(~F.col("names_tag") & (F.col("named") > 0)).alias(
                "naming_others"
            ),
            F.count_if(F.col("named") == 0).alias("naming_none"),
        )
        .join(brands_by_key(filter_active_brands(master)), "brand_key", "semi")
        .withColumnRenamed("brand_key", "brand_name")
        .withColumn("agreement", F.col("naming_it") / F.col("posts"))
    )

"""Identify and prioritize posts that need a response from a brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment.replies import LEVELS
from earshot.functions.logic import is_true
from earshot.functions.text import brand_key, empty_string_array
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import max_row_per_key, number_rows, top_per_group
from earshot.plans.scratch import materialize

MAX_PREVIEW_ITEMS = 3
PREVIEW_LENGTH = 100


def is_high_priority() -> Column:
    """Return whether an insight has high response priority."""
    return F.col("response_priority") == "high"


def needs_action() -> Column:
    """Return whether an insight requires a response or has high priority."""
    return is_true(F.col("requires_response") | is_high_priority())


def action_items(insights: DataFrame) -> DataFrame:
    """Filter to insights that need action and select the columns used by customer care."""
    return insights.filter(needs_action()).select(
        "post_seq",
        "run_date",
        "post_id",
        F.col("original_text").alias("text"),
        F.col("response_priority").alias("priority"),
        "urgency",
        F.col("sentiment_label").alias("sentiment"),
        F.coalesce("brands.brand_name", empty_string_array()).alias("brands"),
        F.coalesce("reasoning", F.lit("")).alias("reason"),
    )


def priority_alerts(items: DataFrame, k: int = MAX_PREVIEW_ITEMS) -> DataFrame:
    """Return previews of each run's first ``k`` action items by arrival, with the run's total."""
    counts = items.groupBy("run_date").agg(F.count("*").alias("item_count"))
    preview = F.concat(F.substring("text", 1, PREVIEW_LENGTH), F.lit("..."))
    return (
        top_per_group(items, ["run_date"], [F.asc("post_seq")], k, "item_number")
        .withColumn("preview", preview)
        .join(counts, "run_date")
        .select(*schemas.PRIORITY_ALERTS.names)
    )


def response_queue(
    items: DataFrame, posts: DataFrame, raw_posts: DataFrame
) -> DataFrame:
    """Build a queue per brand, ordered by priority, urgency, follower count and then arrival.

    Posts analyzed more than once are deduplicated, keeping the latest action item.
    """
    post_brands = posts.select(
        "post_seq", F.coalesce(brand_key(F.col("brand")), F.lit("")).alias("brand_name")
    )
    latest_items = materialize(
        max_row_per_key(
            items.join(post_brands, "post_seq"),
            ["post_id"],
            ["post_seq", "brand_name", "priority", "urgency"],
        )
    )
    with_followers = raw_posts.filter(F.col("user_followers") > 0).withColumnRenamed(
        "id", "post_id"
    )
    follower_counts = (
        lookup_join(with_followers, latest_items.select("post_id"), ["post_id"], "semi")
        .groupBy("post_id")
        .agg(F.max("user_followers").alias("followers"))
    )
    queue_items = latest_items.join(follower_counts, "post_id", "left").fillna(
        {"followers": 0}
    )

    def order_by_level(column: str) -> Column:
        # Index levels from low to high so that unknown values (position 0) sort last.
        position = F.array_position(F.lit(list(reversed(LEVELS))), F.col(column))
        return F.coalesce(position, F.lit(0)).desc()

    order = [
        order_by_level("priority"),
        order_by_level("urgency"),
        F.desc("followers"),
        F.asc("post_seq"),
    ]
    return number_rows(queue_items, ["brand_name"], order, "queue_position").select(
        "brand_name",
        "queue_position",
        "post_id",
        "post_seq",
        "priority",
        "urgency",
        "followers",
    )

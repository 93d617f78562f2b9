"""Detect bursts of copied posts and adjust brand metrics for them.

Posts with the same normalized text are sessionized into runs by time gap; a burst is a run with
enough distinct authors. The data can be heavily skewed towards one text, so individual posts are
never sorted: they are pre-aggregated into time buckets, and only the buckets are sessionized.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.clock import EPOCH, midnight, seconds_between
from earshot.functions.sentiment import is_usable_score
from earshot.operators.staging import latest_versions
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize

RUN_KEY = ["wording_key", "first_posted"]
# ASCII whitespace and Unicode separators, such as the no-break space.
WHITE_SPACE = r"[\x09-\x0D\p{Z}]+"


@dataclass(frozen=True)
class BurstRule:
    """Burst thresholds: a gap over ``max_gap`` ends a run; a burst has at least ``min_authors``."""

    max_gap: timedelta = timedelta(hours=1)
    min_authors: int = 5

    def __post_init__(self) -> None:
        if self.max_gap < timedelta(seconds=1):
            raise ValueError(
                "The longest pause within a burst must be at least a second."
            )


def normalize_text(text: Column) -> Column:
    """Normalize text for comparison: collapse whitespace, trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))


def copy_bursts(staged: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return each burst with its normalized text, time span, first post and aggregate metrics.

    Only the latest version of a post counts. Blank texts form no burst, and posts without an author
    add to the post count but not the author count. Ties for the first post go to the lowest id.
    """
    bursts = materialize(_aggregate_bursts(_assign_runs(staged, rule), rule))
    first_post_ids = bursts.select(F.col("first_post_id").alias("post_id"))
    texts = lookup_join(staged, first_post_ids, ["post_id"], "semi").select(
        _normalized_text_hash().alias("wording_key"),
        normalize_text(F.col("post_text")).alias("wording"),
    )
    return texts.distinct().join(bursts, "wording_key").drop("wording_key")


def copy_adjusted_sentiment(
    staged: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return each brand's post count and mean score, unadjusted and with each burst counted once.

    A burst contributes the mean of its usable scores for the brand. ``copy_effect`` is the
    unadjusted mean minus the adjusted mean, and is null for a brand without a usable score.
    """
    posts = _assign_runs(staged, rule)
    bursts = _aggregate_bursts(posts, rule).select(
        *RUN_KEY, F.struct(*RUN_KEY).alias("burst")
    )
    group_stats = (
        lookup_join(posts, bursts, RUN_KEY, "left")
        .groupBy(F.col("brand_mentioned").alias("brand_name"), "burst")
        .agg(
            F.count("*").alias("posts"),
            F.count("score").alias("scored"),
            F.avg("score").alias("mean"),
        )
    )

    def adjusted_count(count_col: str) -> Column:
        return F.least(count_col, F.when(F.col("burst").isNotNull(), 1))

    def weighted_mean(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col("mean")), F.sum(weight))

    return (
        group_stats.groupBy("brand_name")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("burst").alias("bursts"),
            F.sum(adjusted_count("posts")).alias("voices"),
            weighted_mean(F.col("scored")).alias("avg_sentiment"),
            weighted_mean(adjusted_count("scored")).alias("adjusted_sentiment"),
        )
        .withColumn("copy_effect", F.col("avg_sentiment") - F.col("adjusted_sentiment"))
    )


def _normalized_text_hash() -> Column:
    """Return a 128-bit hash to shuffle in place of the normalized text; null for blank text."""
    return F.unhex(F.md5(F.nullif(normalize_text(F.col("post_text")), F.lit(""))))


def _assign_runs(staged: DataFrame, rule: BurstRule) -> DataFrame:
    """Return each post's latest version with its ``RUN_KEY`` columns and ``score``, but no text."""
    posted_at = F.col("post_timestamp")
    score = F.col("sentiment_score")
    # A time bucket is no longer than max_gap, so it never contains more than one run.
    bucket_seconds = rule.max_gap // timedelta(seconds=1)
    bucket = F.floor(
        seconds_between(midnight(F.lit(EPOCH)), posted_at) / bucket_seconds
    )
    columns = ["brand_mentioned", "post_timestamp", "user_id", "sentiment_score"]
    posts = latest_versions(
        staged, *columns, wording_key=_normalized_text_hash()
    ).withColumns({"slot": bucket, "score": F.when(is_usable_score(score), score)})

    window = Window.partitionBy("wording_key").orderBy("slot")
    gap = F.col("first") - F.lag("last").over(window)
    buckets = (
        posts.dropna(subset="wording_key")
        .groupBy("wording_key", "slot")
        .agg(
            F.min(posted_at).alias("first"),
            F.max(posted_at).alias("last"),
            F.count("*").alias("posts"),
        )
        .withColumn(
            "opens", F.when(gap.isNull() | (gap > F.lit(rule.max_gap)), F.col("first"))
        )
        .withColumn("first_posted", F.max("opens").over(window))
        .withColumn("posts", F.sum("posts").over(Window.partitionBy(*RUN_KEY)))
    )
    # Most texts are posted once. Runs with too few posts to be a burst get a null first_posted.
    candidate_buckets = buckets.filter(F.col("posts") >= rule.min_authors).select(
        "slot", *RUN_KEY
    )
    return lookup_join(posts, candidate_buckets, ["wording_key", "slot"], "left")


def _aggregate_bursts(posts: DataFrame, rule: BurstRule) -> DataFrame:
    return (
        posts.dropna(subset="first_posted")
        .groupBy(*RUN_KEY)
        .agg(
            F.max("post_timestamp").alias("last_posted"),
            F.min(F.struct("post_timestamp", "post_id"))["post_id"].alias(
                "first_post_id"
            ),
            F.count("*").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.avg("score").alias("avg_sentiment"),
            F.sum("total_engagement").alias("total_engagement"),
        )
        .filter(F.col("authors") >= rule.min_authors)
    )

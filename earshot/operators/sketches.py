"""Approximate aggregates using mergeable, bounded-size sketches to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import distinct_keys, hashtag_key
from earshot.operators.marts import brand_day_keys

# 2 ** 13 registers: a standard error of 1.15% in at most 8 KB.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of intermediate groups in the two-stage merge of frequent-item sketches.
MERGE_GROUPS = 512


def _distinct_sketch(column: str) -> Column:
    # Hash the values because the sketch ignores empty strings. Nulls are still excluded.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, HLL_PRECISION)


def approx_daily_uniques(staged: DataFrame) -> DataFrame:
    """Count mentions and estimate distinct posts, authors and locations per brand and day."""
    distinct_columns = {
        "unique_posts": "post_id",
        "unique_authors": "user_id",
        "unique_locations": "location_clean",
    }
    return staged.groupBy(*brand_day_keys()).agg(
        F.count("*").alias("total_mentions"),
        *(
            F.hll_sketch_estimate(_distinct_sketch(column)).alias(name)
            for name, column in distinct_columns.items()
        ),
    )


def daily_author_sketches(staged: DataFrame) -> DataFrame:
    """Build an HLL sketch of authors per brand and day, to estimate reach over any date range."""
    return staged.groupBy(*brand_day_keys()).agg(
        _distinct_sketch("user_id").alias("authors")
    )


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct authors per brand and date over each trailing window in ``window_days``."""
    brand_window = Window.partitionBy("brand_name").orderBy("day_number")

    def estimate_authors(days: int) -> Column:
        merged = F.hll_union_agg("authors").over(brand_window.rangeBetween(1 - days, 0))
        return F.hll_sketch_estimate(merged).alias(f"authors_{days}d")

    with_day_number = sketches.withColumn("day_number", F.unix_date("date_key"))
    return with_day_number.select(
        "brand_name", "date_key", *map(estimate_authors, window_days)
    )


def approx_engagement_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate engagement quantiles per brand and platform."""
    quantiles = F.percentile_approx(
        "total_engagement", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return staged.groupBy(F.col("brand_mentioned").alias("brand_name"), "platform").agg(
        F.count("*").alias("posts"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("total_engagement").alias("max_engagement"),
    )


def approx_frequent_hashtags(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find hashtags with at least ``min_share`` of all uses, without counting the long tail.

    A use is a row that contains the hashtag. No hashtag below ``min_share / 2`` is reported, and
    the error of each count is less than ``min_share / 4`` of total uses.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of total uses.
    max_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    uses = raw.select(
        F.explode(distinct_keys(F.col("hashtags"), hashtag_key)).alias("hashtag"),
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    merged = (
        uses.groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(hashtag, {max_tracked})").alias("sketch"),
            F.count("*").alias("uses"),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("uses").alias("total_uses"),
        )
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_uses"
        )
        .toDF("hashtag", "estimated_uses", "total_uses")
        .filter(F.col("estimated_uses") >= F.col("total_uses") * min_share * 0.75)
    )

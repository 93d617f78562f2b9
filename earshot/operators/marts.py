"""Daily and hourly brand metrics.

Posts are aggregated first. Window functions only run over the aggregates, which have one row per
brand and date. Brand tags are free text, so large inputs are ranked using range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.logic import round_for_comparison, first_label
from earshot.functions.sentiment import LABELS, label_counts
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import rank_rows, rows_per_task
from earshot.plans.scratch import materialize_and_measure

# Platforms with a dedicated mention count column in the daily mart.
COUNTED_PLATFORMS = ("twitter", "reddit", "instagram")
DAILY_KEY = ("date_key", "brand_name")


def brand_day_keys() -> list[Column]:
    """Return the date and brand grouping keys for staged posts, using the ingestion date."""
    return [
        F.col("processing_date").alias("date_key"),
        F.col("brand_mentioned").alias("brand_name"),
    ]


def daily_brand_metrics(staged: DataFrame) -> DataFrame:
    """Aggregate volume, sentiment, engagement and platform mix by brand and day, without trend."""
    metrics = staged.groupBy(*brand_day_keys()).agg(
        F.count("*").alias("total_mentions"),
        F.count_distinct("post_id").alias("unique_posts"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.stddev_samp("sentiment_score").alias("sentiment_volatility"),
        *label_counts(F.col("sentiment_category"), "_count"),
        F.sum("total_engagement").alias("total_engagement"),
        F.avg("total_engagement").alias("avg_engagement_per_post"),
        F.max("total_engagement").alias("max_engagement"),
        *(
            F.count_if(F.col("platform") == platform).alias(f"{platform}_mentions")
            for platform in COUNTED_PLATFORMS
        ),
        F.count_distinct("location_clean").alias("unique_locations"),
        F.avg("engagement_rate").alias("engagement_rate"),
    )
    ratios = {
        f"{name}_ratio": F.col(f"{name}_count") / F.col("total_mentions")
        for name in LABELS
    }
    columns = [
        name
        for name in schemas.DAILY_BRAND_SENTIMENT.names
        if name != "sentiment_trend"
    ]
    return metrics.withColumns(ratios).select(*columns)


def trend_label(mean: Column, previous_mean: Column) -> Column:
    """Return ``improving``, ``declining`` or ``stable``; ``stable`` if either mean is null."""
    current = round_for_comparison(mean)
    previous = round_for_comparison(previous_mean)
    return first_label(
        {"improving": current > previous, "declining": current < previous}, "stable"
    )


def sentiment_trend(daily: DataFrame) -> DataFrame:
    """Set ``sentiment_trend`` by comparing each daily mean with the brand's previous one."""
    mean = F.col("avg_sentiment_score")
    previous_mean = F.lag(mean).over(
        Window.partitionBy("brand_name").orderBy("date_key")
    )
    return (
        daily.withColumn("_previous", previous_mean)
        .withColumn("sentiment_trend", trend_label(mean, F.col("_previous")))
        .drop("_previous")
    )


def daily_brand_sentiment(staged: DataFrame) -> DataFrame:
    """Build the daily brand mart for all dates in ``staged``."""
    return sentiment_trend(daily_brand_metrics(staged))


def hourly_sentiment_trends(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate mentions, sentiment, engagement and ``extra_aggs`` by brand and hour posted."""
    return staged.groupBy(
        F.col("post_timestamp").cast("date").alias("date_key"),
        F.hour("post_timestamp").cast("long").alias("hour_of_day"),
        F.col("brand_mentioned").alias("brand_name"),
    ).agg(
        F.count("*").alias("mentions_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.sum("total_engagement").alias("hourly_engagement"),
        *extra_aggs,
    )


def brand_rankings(daily: DataFrame) -> DataFrame:
    """Rank brands within each date by sentiment, engagement, volume and all three combined.

    The composite score is 1 for a brand that ranks first in all three. ``rank_change`` is
    relative to the brand's previous date and is positive when the rank improves.
    """
    return with_rank_change(daily_ranks(daily)).select(*schemas.BRAND_RANKINGS.names)


def with_rank_change(ranks: DataFrame) -> DataFrame:
    """Set ``previous_rank`` and ``rank_change`` from each brand's previous date."""
    brand_window = Window.partitionBy("brand_name").orderBy("ranking_date")
    with_previous = ranks.withColumn(
        "previous_rank", F.lag("overall_rank").over(brand_window)
    )
    return with_previous.withColumn(
        "rank_change", F.col("previous_rank") - F.col("overall_rank")
    )


def daily_ranks(daily: DataFrame) -> DataFrame:
    """Compute the ``brand_rankings`` columns that do not depend on other dates."""
    criteria = {
        "sentiment_rank": round_for_comparison(F.col("avg_sentiment_score")),
        "engagement_rank": F.col("total_engagement"),
        "mention_volume_rank": F.col("total_mentions"),
    }
    columns = [
        "brand_name",
        "avg_sentiment_score",
        "total_engagement",
        "total_mentions",
    ]
    measured = materialize_and_measure(
        daily.select(F.col("date_key").alias("ranking_date"), *columns)
    )
    rank_sum = sum(F.col(name) for name in criteria)
    brand_count = F.col("count")
    sort_orders = {name: value.desc_nulls_last() for name, value in criteria.items()}
    sort_orders["overall_rank"] = rank_sum

    if measured.count <= rows_per_task(daily):
        date_window = Window.partitionBy("ranking_date")
        ranked = measured.rows.withColumn("count", F.count("*").over(date_window))
        for name, order in sort_orders.items():
            ranked = ranked.withColumn(
                name, F.rank().over(date_window.orderBy(order)).cast("long")
            )
    else:
        counts_by_date = measured.rows.groupBy("ranking_date").count()
        ranked = lookup_join(measured.rows, counts_by_date, ["ranking_date"])
        for name, order in sort_orders.items():
            ranked = rank_rows(ranked, ["ranking_date"], [order], name, "brand_name")

    composite = (len(criteria) * (brand_count + 1) - rank_sum) / (
        len(criteria) * brand_count
    )
    return ranked.select(
        "ranking_date",
        "brand_name",
        "overall_rank",
        *criteria,
        composite.alias("composite_score"),
    )


def rolling_brand_sentiment(staged: DataFrame, days: int = 7) -> DataFrame:
    """Build a gap-filled daily series per brand with rolling volume and sentiment over ``days``.

    All posts are weighted equally, unlike in a mean of daily means.
    """
    aggs = {
        "mentions": F.count("*"),
        "negative": F.count_if(F.col("sentiment_category") == "negative"),
        "scored": F.count("sentiment_score"),
        "score": F.sum("sentiment_score"),
    }
    daily = staged.groupBy(*brand_day_keys()).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )

    # Fill date gaps by exploding each active date up to the next one, avoiding a calendar join.
    next_active = F.lead("active").over(
        Window.partitionBy("brand_name").orderBy("active")
    )
    is_active = F.col("date_key") == F.col("active")
    gap_filled = (
        daily.withColumnRenamed("date_key", "active")
        .withColumn("until", F.coalesce(F.date_sub(next_active, 1), "active"))
        .withColumn("date_key", F.explode(F.sequence("active", "until")))
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in aggs}
        )
    )

    brand_window = Window.partitionBy("brand_name").orderBy(F.unix_date("date_key"))
    totals = {
        name: F.sum(name).over(brand_window.rangeBetween(1 - days, 0)) for name in aggs
    }
    return gap_filled.select(
        "brand_name",
        "date_key",
        "mentions",
        totals["mentions"].alias(f"mentions_{days}d"),
        F.try_divide(totals["score"], totals["scored"]).alias(f"avg_sentiment_{days}d"),
        F.try_divide(totals["negative"], totals["mentions"]).alias(
            f"negative_ratio_{days}d"
        ),
    )

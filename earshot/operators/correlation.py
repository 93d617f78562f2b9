"""Per-brand correlation between post sentiment and engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.logic import round_for_comparison
from earshot.functions.sentiment import is_usable_score
from earshot.operators.staging import latest_versions
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import running_total
from earshot.plans.scratch import materialize


def engagement_sentiment_correlation(staged: DataFrame) -> DataFrame:
    """Correlate engagement with sentiment score and with sentiment intensity, per brand.

    The score uses Pearson's coefficient. Intensity (the absolute score) uses Spearman's, which a
    few viral posts cannot dominate. Either is null if one of its inputs is constant.
    """
    score = F.col("sentiment_score")
    posts = materialize(
        latest_versions(staged, "brand_mentioned", "sentiment_score")
        .filter(is_usable_score(score))
        .select(
            F.col("brand_mentioned").alias("brand_name"),
            score,
            F.abs(score).alias("intensity"),
            F.col("total_engagement").alias("engagement"),
        )
    )
    ranked = posts
    for metric in ("intensity", "engagement"):
        ranked = lookup_join(ranked, _mean_ranks(posts, metric), ["brand_name", metric])
    return ranked.groupBy("brand_name").agg(
        F.count("*").alias("posts"),
        _pearson("sentiment_score", "engagement").alias("sentiment_correlation"),
        _pearson("intensity_rank", "engagement_rank").alias("intensity_correlation"),
    )


def _mean_ranks(posts: DataFrame, metric: str) -> DataFrame:
    """Rank each distinct value within its brand; ties get the mean of their ranks."""
    tie_count = F.col("count")
    value_counts = posts.groupBy("brand_name", metric).count()
    cumulative = running_total(
        value_counts, ["brand_name"], [F.col(metric)], tie_count, "last_rank"
    )
    rank = F.col("last_rank") - (tie_count - 1) / 2
    return cumulative.select("brand_name", metric, rank.alias(f"{metric}_rank"))


def _pearson(x: str, y: str) -> Column:
    # Spark's built-in corr raises on a constant input in ANSI mode.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, round_for_comparison(coefficient))

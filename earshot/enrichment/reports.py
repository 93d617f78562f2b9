"""Metrics and text summaries for analysis runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.enrichment.triage import is_high_priority
from earshot.functions.logic import first_label
from earshot.functions.sentiment import LABELS, label_counts
from earshot.functions.text import brand_key, empty_string_array
from earshot.operators.masters import brands_by_key
from earshot.plans.ranking import top_per_group
from earshot.plans.scratch import materialize

MODEL_ANALYSIS = "AI Analysis"
KEYWORD_ANALYSIS = "Basic Analysis"
DEFAULT_TOP_K = 10


def insight_metrics(insights: DataFrame) -> DataFrame:
    """Count posts, urgent posts and labels per run. Failed posts count only toward the total."""
    return insights.groupBy("run_date").agg(
        F.count("*").alias("total_analyzed"),
        F.count_if(is_high_priority()).alias("high_priority"),
        F.count_if("requires_response").alias("requires_response"),
        *label_counts(F.col("sentiment_label")),
    )


def keyword_metrics(results: DataFrame) -> DataFrame:
    """Count posts and keyword-based sentiment labels per run."""
    return results.groupBy("run_date").agg(
        F.count("*").alias("total_analyzed"), *label_counts(F.col("sentiment"))
    )


def run_report(metrics: DataFrame, analysis_type: str) -> DataFrame:
    """Add the analysis type and a one-line summary to each run's metrics."""
    type_col = F.lit(analysis_type)
    return metrics.select(
        "run_date",
        type_col.alias("analysis_type"),
        *(name for name in metrics.columns if name != "run_date"),
        F.format_string("Analyzed %d posts using %s", "total_analyzed", type_col).alias(
            "summary"
        ),
    )


def top_topics(insights: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent topics across all runs, breaking ties by first occurrence."""
    top_k = _count_occurrences(insights, "topics").orderBy(*_frequency_order()).limit(k)
    entry = F.struct(-F.col("occurrences"), "first_seen", "item", "occurrences")
    return (
        top_k.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select(
            (F.col("place") + 1).cast("long").alias("topic_rank"),
            F.col("entry.item").alias("topic"),
            "entry.occurrences",
        )
    )


def mentioned_brands(insights: DataFrame, master: DataFrame) -> DataFrame:
    """Count posts per brand spelling and flag whether the brand is in the master table."""
    master_keys = brands_by_key(master).select("brand_key")
    return (
        insights.select(
            "run_date",
            F.explode(F.array_distinct("brands.brand_name")).alias("brand_name"),
        )
        .groupBy("brand_name")
        .agg(F.count("*").alias("posts"), F.min("run_date").alias("first_run_date"))
        .join(master_keys, brand_key(F.col("brand_name")) == F.col("brand_key"), "left")
        .withColumn("in_master", F.col("brand_key").isNotNull())
        .drop("brand_key")
    )


def summary_digest(insights: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Summarize each run: label counts, high-priority count, and top ``k`` brands and topics."""
    insights = materialize(
        insights.select(
            "run_date",
            "post_seq",
            "sentiment_label",
            "requires_response",
            "response_priority",
            "brands.brand_name",
            "topics",
        )
    )
    brand_counts = _count_occurrences(insights, "brand_name", "run_date")
    topic_counts = _count_occurrences(insights, "topics", "run_date")

    def collect_top_items(counts: DataFrame, output_col: str) -> DataFrame:
        ranked = top_per_group(counts, ["run_date"], _frequency_order(), k, "rank")
        sorted_items = F.sort_array(F.collect_list(F.struct("rank", "item")))
        return ranked.groupBy("run_date").agg(sorted_items["item"].alias(output_col))

    return (
        insight_metrics(insights)
        .join(brand_counts.groupBy("run_date").count(), "run_date", "left")
        .join(collect_top_items(brand_counts, "brands"), "run_date", "left")
        .join(collect_top_items(topic_counts, "topics"), "run_date", "left")
        .select(
            "run_date",
            F.col("total_analyzed").alias("total_posts"),
            *LABELS,
            "high_priority",
            F.coalesce("count", F.lit(0)).alias("brand_count"),
            F.coalesce("brands", empty_string_array()).alias("brands"),
            F.coalesce("topics", empty_string_array()).alias("common_topics"),
        )
    )


def format_digest() -> Column:
    """Format a ``summary_digest`` row as multiline text."""
    fields = {
        "Run date": F.col("run_date"),
        "Posts": F.col("total_posts"),
        **{label.capitalize(): F.col(label) for label in LABELS},
        "High priority": F.col("high_priority"),
        "Different brands": F.col("brand_count"),
        "Leading brands": F.array_join("brands", ", "),
        "Leading topics": F.array_join("common_topics", ", "),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\n", *lines)


def format_fallback_report() -> Column:
    """Format a ``summary_digest`` row as an executive report, used when no model generates one."""
    positive, negative, high_priority = map(
        F.col, ("positive", "negative", "high_priority")
    )
    sentiment = first_label(
        {"positive": positive > negative, "negative": negative > positive}, "even"
    )
    recommendation = first_label(
        {
            "Answer the high-priority posts first.": high_priority > 0,
            "Look into the leading topics for the cause of the criticism.": negative
            > positive,
        },
        "No action is needed.",
    )
    return F.concat_ws(
        "\n",
        F.format_string(
            "Trend: the mood is %s, with %d positive and %d negative posts out of %d.",
            sentiment,
            positive,
            negative,
            "total_posts",
        ),
        *(
            F.when(
                F.size(column) > 0,
                F.concat(F.lit(f"{name}: "), F.array_join(column, ", ")),
            )
            for name, column in (("Brands", "brands"), ("Topics", "common_topics"))
        ),
        F.format_string("Urgent issues: %d posts have high priority.", high_priority),
        F.concat(F.lit("Recommendation: "), recommendation),
    )


def _count_occurrences(insights: DataFrame, array_col: str, *keys: str) -> DataFrame:
    exploded = insights.select(
        *keys, "post_seq", F.posexplode(array_col).alias("place", "item")
    )
    return exploded.groupBy(*keys, "item").agg(
        F.count("*").alias("occurrences"),
        F.min(F.struct("post_seq", "place")).alias("first_seen"),
    )


def _frequency_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("first_seen")]

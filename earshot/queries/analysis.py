"""Text analysis and reporting queries based on stored model replies and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.enrichment import (
    audits,
    insights,
    profiles,
    replies,
    reports,
    rules,
    triage,
)
from earshot.jobs import analysis
from earshot.plans.scratch import materialize
from earshot.queries.snapshot import (
    brand_master,
    create_temp_warehouse,
    model_replies,
    read_posts_and_replies,
    raw_posts,
)
from earshot.sources.exports import read_insights
from earshot.sources.readers import Inputs


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label each analyzed post with the keyword rule. Positive keywords take precedence."""
    return rules.keyword_sentiment(_read_posts(spark, folder)).drop("run_date")


def keyword_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts and keyword-based sentiment labels per run."""
    return reports.keyword_metrics(rules.keyword_sentiment(_read_posts(spark, folder)))


def rule_brand_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all mentions of known brands from raw post text."""
    return rules.rule_brand_mentions(
        raw_posts(spark, folder), brand_master(spark, folder)
    )


def rule_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full insight for each post using only the lexicons and known brands."""
    insights_df = rules.rule_insights(
        _read_posts(spark, folder), brand_master(spark, folder)
    )
    return insights.with_brand_names(insights_df)


def parse_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each stored model reply into its status and core fields."""
    return replies.parse_model_replies(model_replies(spark, folder))


def model_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's detailed sentiment for each post, falling back to the lexicons."""
    return insights.model_sentiment(*read_posts_and_replies(spark, folder))


def model_brand_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's brand mentions for each post, falling back to name matching."""
    master_df = brand_master(spark, folder)
    return insights.model_brand_mentions(
        *read_posts_and_replies(spark, folder), master_df
    )


def batch_analyze_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the insights table: one full model insight per post, with a rule-based fallback."""
    warehouse = create_temp_warehouse(spark)
    analysis.load_insights(
        warehouse, *read_posts_and_replies(spark, folder), brand_master(spark, folder)
    )
    insights_df = warehouse.insights.read().select(
        *schemas.ANALYZED_POST.names,
        "source",
        *schemas.SENTIMENT.names,
        *schemas.FINDINGS.names,
    )
    return insights.with_brand_names(insights_df)


def insight_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts, urgent posts and sentiment labels in each run's insights."""
    return reports.insight_metrics(_build_insights(spark, folder))


def export_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Export the insights as nested JSON documents and read them back."""
    warehouse = create_temp_warehouse(spark)
    analysis.export_insights(warehouse, _build_insights(spark, folder))
    documents_df = read_insights(spark, warehouse.insight_exports.path)
    return documents_df.drop("source", "processed_at", "analyzed_at")


def action_items(spark: SparkSession, folder: str) -> DataFrame:
    """Select the posts that require a brand response from each run's exported insights."""
    warehouse = create_temp_warehouse(spark)
    run_dates = analysis.export_insights(warehouse, _build_insights(spark, folder))
    analysis.export_action_items(warehouse, run_dates)
    return warehouse.action_item_exports.read()


def priority_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count action items per run and include a preview of the first three."""
    items_df = triage.action_items(_answered_insights(spark, folder))
    return triage.priority_alerts(
        materialize(items_df.select("run_date", "post_seq", "post_id", "text"))
    )


def response_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each brand's action items by priority, urgency and author reach."""
    items_df = triage.action_items(_answered_insights(spark, folder))
    return triage.response_queue(
        items_df, _read_posts(spark, folder), raw_posts(spark, folder)
    )


def summary_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize labels, urgent posts, brands and topics for each run's executive report."""
    return analysis.export_digests(
        create_temp_warehouse(spark), _build_insights(spark, folder)
    )


def daily_model_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily analysis with stored model replies and return each run's report."""
    posts_df, replies_df = read_posts_and_replies(spark, folder)
    reports_df = analysis.run_daily_analysis(
        create_temp_warehouse(spark),
        posts_df,
        brands=brand_master(spark, folder),
        replies=replies_df,
    )
    return reports_df.drop("generated_at")


def daily_keyword_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily analysis with no model configured and return each run's report."""
    reports_df = analysis.run_daily_analysis(
        create_temp_warehouse(spark), _read_posts(spark, folder)
    )
    return reports_df.drop("high_priority", "requires_response", "generated_at")


def top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most discussed topics across all analyzed posts."""
    return reports.top_topics(_answered_insights(spark, folder))


def mentioned_brands(spark: SparkSession, folder: str) -> DataFrame:
    """List the brands mentioned in the insights and flag whether each is in the brand master."""
    return reports.mentioned_brands(
        _build_insights(spark, folder), brand_master(spark, folder)
    )


def pending_model_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts that still lack a usable insight, so retries incur costs only for those."""
    return audits.pending_model_requests(*read_posts_and_replies(spark, folder))


def reply_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields in accepted insight replies that violate the insight schema."""
    return audits.reply_schema_violations(model_replies(spark, folder))


def model_fallback_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of failed or invalid model replies per run."""
    return audits.model_fallback_rates(*read_posts_and_replies(spark, folder))


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the model's labels with those of both rule-based scorers."""
    return audits.scorer_agreement(_answered_insights(spark, folder))


def brand_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the emotions the model detected in posts about each brand."""
    return profiles.brand_emotions(_answered_insights(spark, folder))


def brand_topic_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the topics that raise or lower each brand's sentiment."""
    return profiles.brand_topic_drivers(_answered_insights(spark, folder))


def brand_purchase_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase intent and stance by brand and day."""
    return profiles.brand_purchase_intent(_mentions(spark, folder))


def brand_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each brand is favored over each competitor in posts comparing them."""
    return profiles.head_to_head(_mentions(spark, folder))


def brand_comparison_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank brands by pairwise comparisons, giving more weight to wins over strong competitors."""
    return profiles.brand_comparison_rank(_mentions(spark, folder))


def _read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("analysis_posts")


def _build_insights(spark: SparkSession, folder: str) -> DataFrame:
    return insights.batch_analyze(
        *read_posts_and_replies(spark, folder), brand_master(spark, folder)
    )


def _answered_insights(spark: SparkSession, folder: str) -> DataFrame:
    return insights.get_model_only_insights(*read_posts_and_replies(spark, folder))


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.get_model_only_mentions(*read_posts_and_replies(spark, folder))

"""Build per-post insights from the latest valid model reply, with a rule-based fallback.

The ``source`` column records which was used. A post with null text and no valid reply gets the
source ``error`` and no analysis, without failing the batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment import rules
from earshot.enrichment.brands import Brands, with_known_brands
from earshot.enrichment.replies import BRANDS, INSIGHTS, SENTIMENT, get_latest_answers
from earshot.functions.clock import time_literal, utc_now
from earshot.functions.logic import first_label

MODEL, RULES, ERROR = "model", "rules", "error"
NO_ANALYSIS_MESSAGE = "The post has no text and no valid model reply."


def model_sentiment(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return detailed sentiment for each post, falling back to the lexicon scorer."""
    sentiment_cols = _apply_rule_fallback(rules.lexicon_sentiment(F.col("text")))
    return _join_model_answers(posts, replies, SENTIMENT).select(
        "post_seq", "source", *sentiment_cols
    )


def model_brand_mentions(
    posts: DataFrame, replies: DataFrame, brands: Brands = None
) -> DataFrame:
    """Return one row per brand mention in a post. The model may return brands not in ``brands``."""
    matched = _with_rule_brands(_join_model_answers(posts, replies, BRANDS), brands)
    mentions = _apply_rule_fallback(
        {"brands": rules.brand_mentions(F.col("text"), F.col("known_brands"))}
    )
    return _explode_mentions(matched.select("post_seq", "source", *mentions), "source")


def batch_analyze(
    posts: DataFrame,
    replies: DataFrame,
    brands: Brands = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the full insight for each post, with its identifiers and the analysis timestamp."""
    timestamp = time_literal(now or utc_now())
    return _with_rule_brands(
        _join_model_answers(posts, replies, INSIGHTS), brands
    ).select(
        "post_seq",
        "run_date",
        F.col("id").alias("post_id"),
        "platform",
        F.col("text").alias("original_text"),
        *_apply_rule_fallback(
            rules.rule_analysis(F.col("text"), F.col("known_brands"))
        ),
        F.when(F.col("source") == ERROR, NO_ANALYSIS_MESSAGE).alias("error"),
        "source",
        timestamp.alias("processed_at"),
        timestamp.alias("analyzed_at"),
    )


def get_model_only_insights(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return only model-generated insights, for reports on fields the rules cannot extract."""
    joined = posts.join(get_latest_answers(replies, INSIGHTS), "post_seq")
    return joined.withColumnsRenamed({"id": "post_id", "text": "original_text"})


def get_model_only_mentions(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return only model-extracted brand mentions, each with its post's run date."""
    return _explode_mentions(
        posts.join(get_latest_answers(replies, BRANDS), "post_seq"), "run_date"
    )


def with_brand_names(insights: DataFrame) -> DataFrame:
    """Replace the ``brands`` array of mention structs with a ``brand_names`` array."""
    brand_names = F.col("brands.brand_name").alias("brand_names")
    return insights.select(
        *(brand_names if name == "brands" else name for name in insights.columns)
    )


def nest_insights(insights: DataFrame) -> DataFrame:
    """Convert insights to export documents, nesting the sentiment fields in a struct."""
    nested = insights.withColumn(
        "sentiment",
        F.when(F.col("source") != ERROR, F.struct(*schemas.SENTIMENT.names)),
    )
    return nested.select(*schemas.INSIGHT_DOCUMENTS.names)


def flatten_insights(documents: DataFrame) -> DataFrame:
    """Flatten the sentiment struct into top-level columns; the inverse of ``nest_insights``."""
    return documents.select("*", "sentiment.*").select(*schemas.INSIGHTS.names)


def _join_model_answers(posts: DataFrame, replies: DataFrame, kind: str) -> DataFrame:
    source_conditions = {
        MODEL: F.col("reply_id").isNotNull(),
        RULES: F.col("text").isNotNull(),
    }
    joined = posts.join(get_latest_answers(replies, kind), "post_seq", "left")
    return joined.withColumn("source", first_label(source_conditions, ERROR))


def _with_rule_brands(posts: DataFrame, brands: Brands) -> DataFrame:
    return with_known_brands(
        posts, F.when(F.col("source") == RULES, F.col("text")), brands
    )


def _apply_rule_fallback(fallback_cols: Mapping[str, Column]) -> list[Column]:
    use_rules = F.col("source") == RULES
    return [
        F.when(use_rules, value).otherwise(F.col(name)).alias(name)
        for name, value in fallback_cols.items()
    ]


def _explode_mentions(posts: DataFrame, passthrough_col: str) -> DataFrame:
    exploded = posts.select(
        "post_seq",
        passthrough_col,
        F.posexplode_outer("brands").alias("place", "mention"),
    )
    mention_number = (F.col("place") + 1).cast("long").alias("mention_number")
    return exploded.filter(F.col("place").isNotNull()).select(
        "post_seq", mention_number, passthrough_col, "mention.*"
    )

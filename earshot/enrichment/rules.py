"""Rule-based fallback using word lists and brand names when no model or valid reply exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment.brands import Brands, with_known_brands
from earshot.functions.logic import alias_columns
from earshot.functions.sentiment import (
    KEYWORDS,
    LEXICON,
    WordLists,
    keyword_label,
    keyword_score,
    lexicon_score,
    sentiment_category,
)
from earshot.functions.text import empty_string_array

# Defaults for fields that only a model can infer.
RULE_CONFIDENCE = 0.5
RULE_REASONING = "Fallback rule-based analysis"
UNKNOWN = "unknown"
RULE_LEVEL = "low"


def lexicon_sentiment(text: Column, words: WordLists = LEXICON) -> dict[str, Column]:
    """Build an insight's sentiment columns using lexicon-based scoring."""
    score = lexicon_score(text, words)
    return {
        "sentiment_score": score,
        "sentiment_label": sentiment_category(score),
        "confidence": F.lit(RULE_CONFIDENCE),
        "emotions": empty_string_array(),
        "key_phrases": empty_string_array(),
        "reasoning": F.lit(RULE_REASONING),
    }


def brand_mentions(text: Column, known_brands: Column) -> Column:
    """Build a mention for each match in ``known_brands``, with the full ``text`` as context."""

    def build_mention(brand: Column) -> Column:
        return F.struct(
            brand["brand_name"].alias("brand_name"),
            text.alias("context"),
            F.lit(UNKNOWN).alias("sentiment_towards_brand"),
            empty_string_array().alias("comparison_with"),
            F.lit(UNKNOWN).alias("purchase_intent"),
        )

    return F.transform(known_brands, build_mention)


def rule_analysis(text: Column, known_brands: Column) -> dict[str, Column]:
    """Build all analysis columns of a rule-based insight. ``requires_response`` is always false."""
    return {
        **lexicon_sentiment(text),
        "brands": brand_mentions(text, known_brands),
        "topics": empty_string_array(),
        "user_intent": F.lit(UNKNOWN),
        "urgency": F.lit(RULE_LEVEL),
        "requires_response": F.lit(False),
        "response_priority": F.lit(RULE_LEVEL),
    }


def rule_insights(posts: DataFrame, brands: Brands = None) -> DataFrame:
    """Return a complete rule-based insight for each post with non-null text."""
    text = F.col("text")
    matched = with_known_brands(posts.filter(text.isNotNull()), text, brands)
    return matched.select(
        "post_seq", *alias_columns(rule_analysis(text, F.col("known_brands")))
    )


def rule_brand_mentions(raw_posts: DataFrame, brands: Brands = None) -> DataFrame:
    """Return one row per raw post and known brand mentioned in its text."""
    return (
        with_known_brands(raw_posts.select("id", "text"), F.col("text"), brands)
        .select(
            "id", "text", F.posexplode_outer("known_brands").alias("place", "brand")
        )
        .filter(F.col("place").isNotNull())
        .select(
            "id",
            (F.col("place") + 1).cast("long").alias("mention_number"),
            "brand.*",
            F.col("text").alias("context"),
            F.lit(UNKNOWN).alias("sentiment_towards_brand"),
            F.lit(UNKNOWN).alias("purchase_intent"),
        )
    )


def keyword_sentiment(posts: DataFrame, words: WordLists = KEYWORDS) -> DataFrame:
    """Return each post with its keyword-based sentiment label and score."""
    return (
        posts.withColumn("sentiment", keyword_label(F.col("text"), words))
        .withColumn("score", keyword_score(F.col("sentiment")))
        .select(*schemas.KEYWORD_RESULTS.names)
    )

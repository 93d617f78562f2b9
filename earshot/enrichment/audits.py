"""Model reply audits: pending requests, schema violations, fallback rates and scorer agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from earshot import schemas
from earshot.enrichment.replies import (
    ALLOWED_RANGES,
    ALLOWED_VALUES,
    BODY_COLUMN,
    INSIGHTS,
    REPLY_SCHEMAS,
    VALID,
    decode_replies,
)
from earshot.functions import strict_json
from earshot.functions.logic import first_label, is_true
from earshot.functions.sentiment import keyword_label, lexicon_score, sentiment_category
from earshot.plans.execution import evaluate_once

CALL_OUTCOMES = {
    "valid_calls": VALID,
    "failed_calls": "no_reply",
    "not_json_calls": "not_json",
    "wrong_shape_calls": "wrong_shape",
}


def pending_model_requests(
    posts: DataFrame, replies: DataFrame, kind: str = INSIGHTS
) -> DataFrame:
    """Return posts with non-null text but no valid reply, with their latest attempt's status."""
    history = (
        decode_replies(replies, kind)
        .groupBy("post_seq")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status") == VALID).alias("answered"),
            F.max(F.struct("reply_id", "status", "call_error")).alias("last"),
        )
    )
    return (
        posts.filter(F.col("text").isNotNull())
        .join(history, "post_seq", "left")
        .filter(~is_true(F.col("answered")))
        .select(
            "post_seq",
            "run_date",
            F.col("id").alias("post_id"),
            "text",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.coalesce("last.status", F.lit("not_sent")).alias("last_status"),
            F.col("last.call_error").alias("last_error"),
        )
    )


def reply_schema_violations(replies: DataFrame) -> DataFrame:
    """Return the ``missing``, ``wrong_type`` or ``not_allowed`` fields in valid insight replies."""
    findings = strict_json.parse_object(
        F.col(BODY_COLUMN), REPLY_SCHEMAS[INSIGHTS].names
    )
    sentiment = strict_json.get_member(F.col("findings"), "sentiment")
    parsed_cols = {
        "findings": findings,
        "sentiment": strict_json.as_object(sentiment, schemas.SENTIMENT.names),
    }
    checks = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            _violation_type(
                strict_json.get_member(F.col(col_name), field.name), field
            ).alias("problem"),
        )
        for col_name, schema in (
            ("sentiment", schemas.SENTIMENT),
            ("findings", schemas.FINDINGS),
        )
        for field in schema
    )
    valid_replies = decode_replies(replies, INSIGHTS).filter(F.col("status") == VALID)
    return (
        evaluate_once(valid_replies, parsed_cols)
        .select("reply_id", F.inline(F.array(*checks)))
        .dropna()
    )


def model_fallback_rates(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute call outcome counts and the fallback rate per run date and request kind."""
    per_post = (
        decode_replies(replies)
        .groupBy("post_seq", "kind")
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in CALL_OUTCOMES.items()
            ),
        )
    )
    return (
        per_post.join(posts.select("post_seq", "run_date"), "post_seq")
        .groupBy("run_date", "kind")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", *CALL_OUTCOMES)),
            F.count("*").alias("posts_asked"),
            F.count_if(F.col("calls") > 1).alias("posts_retried"),
            F.count_if(F.col("valid_calls") == 0).alias("posts_unanswered"),
        )
        .withColumn("fallback_rate", F.col("posts_unanswered") / F.col("posts_asked"))
    )


def scorer_agreement(model_insights: DataFrame) -> DataFrame:
    """Cross-tabulate model labels against the lexicon and keyword scorers' labels."""
    text = F.col("original_text")
    confidence = F.col("confidence")
    labels = {
        "model_label": F.col("sentiment_label"),
        "lexicon_label": sentiment_category(F.col("lexicon_score")),
        "keyword_label": keyword_label(text),
    }
    in_range = confidence.between(*ALLOWED_RANGES["confidence"])
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("model_label"))
    return (
        model_insights.filter(text.isNotNull())
        .withColumn("lexicon_score", lexicon_score(text))
        .withColumns(labels)
        .groupBy(*labels)
        .agg(
            F.count("*").alias("posts"),
            F.avg(F.when(in_range, confidence)).alias("avg_confidence"),
        )
        .select(*labels, "posts", share.alias("share"), "avg_confidence")
    )


def _violation_type(value: Column, field: StructField) -> Column:
    parsers = {
        schemas.STRING: strict_json.as_string,
        schemas.STRING_ARRAY: strict_json.as_string_array,
        schemas.DOUBLE: strict_json.as_number,
        schemas.BOOLEAN: strict_json.as_boolean,
    }
    parsed = parsers.get(field.dataType, strict_json.as_array)(value)
    rules = {"missing": value.isNull(), "wrong_type": parsed.isNull()}
    if field.dataType == schemas.STRING_ARRAY:
        rules["wrong_type"] |= F.exists(parsed, lambda element: element.isNull())
    if field.name in ALLOWED_VALUES:
        rules["not_allowed"] = ~parsed.isin(*ALLOWED_VALUES[field.name])
    if field.name in ALLOWED_RANGES:
        rules["not_allowed"] = ~parsed.between(*ALLOWED_RANGES[field.name])
    return first_label(rules)

"""Cleaning and validation of raw posts, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.engagement import engagement_rate, total_engagement
from earshot.functions.logic import any_of, first_label, alias_columns
from earshot.functions.sentiment import sentiment_category
from earshot.functions.text import brand_key, longer_than
from earshot.plans.execution import built_once
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import max_row_per_key
from earshot.plans.scratch import (
    BYTES_PER_FIELD,
    MeasuredFrame,
    materialize,
    materialize_with,
)

# Required raw columns, mapped to the reject reason used when the value is null.
REQUIRED_COLUMNS = {
    "text": "null_text",
    "brand_mentioned": "null_brand",
    "timestamp": "null_timestamp",
    "platform": "null_platform",
    "ingestion_date": "null_date",
}
# Posts with these reasons have nothing to analyze; the other reasons indicate a data defect.
FILTER_REASONS = ("null_text", "null_brand")
# Maximum length, in code points, of each text column in the staging table.
STAGED_MAX_LENGTHS = {
    "post_id": 100,
    "post_text": 5000,
    "brand_mentioned": 100,
    "user_id": 100,
    "platform": 50,
    "location_clean": 200,
    "language_code": 10,
}
DEFAULT_LANGUAGE = "en"
# Quality scores for posts with a missing text, brand or timestamp, respectively.
NO_TEXT_QUALITY = 0.5
NO_BRAND_QUALITY = 0.6
NO_TIME_QUALITY = 0.7
# Deduplication keeps the version with the latest date, then the highest engagement.
VERSION_ORDER = ("processing_date", "total_engagement")


def row_quality_score() -> Column:
    """Score a raw post's completeness from 0.5 to 1, using the lowest score that applies."""

    def is_blank(column: str) -> Column:
        return F.coalesce(F.trim(column), F.lit("")) == ""

    return (
        F.when(is_blank("text"), NO_TEXT_QUALITY)
        .when(is_blank("brand_mentioned"), NO_BRAND_QUALITY)
        .when(F.col("timestamp").isNull(), NO_TIME_QUALITY)
        .otherwise(1.0)
    )


@built_once
def _staged_columns() -> dict[str, Column]:
    score = F.col("original_sentiment_score")
    return {
        "post_id": F.col("id"),
        "post_text": F.trim("text"),
        "brand_mentioned": brand_key(F.col("brand_mentioned")),
        "post_timestamp": F.col("timestamp"),
        "user_id": F.col("user_id"),
        "user_followers": F.coalesce("user_followers", F.lit(0)),
        "platform": F.lower("platform"),
        "location_clean": F.trim("location"),
        "language_code": F.coalesce("language", F.lit(DEFAULT_LANGUAGE)),
        "is_verified_user": F.coalesce("verified_user", F.lit(False)),
        "total_engagement": total_engagement(),
        "engagement_rate": engagement_rate(),
        "sentiment_score": score,
        "sentiment_category": sentiment_category(score),
        "processing_date": F.col("ingestion_date"),
        "data_quality_score": row_quality_score(),
    }


@built_once
def _reject_rules() -> dict[str, Column]:
    staged = _staged_columns()
    null_checks = {
        reason: F.col(column).isNull() for column, reason in REQUIRED_COLUMNS.items()
    }
    too_long = any_of(
        longer_than(staged[name], limit) for name, limit in STAGED_MAX_LENGTHS.items()
    )
    return {**null_checks, "too_long": too_long}


def inserted_posts(changes: DataFrame) -> DataFrame:
    """Filter change records to inserts. An update appears as an insert of the new version."""
    return changes.filter(F.col("change_action") == "INSERT")


def normalize_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map raw posts to the staging schema, followed by the ``keep`` columns, without validation."""
    return raw.select(*alias_columns(_staged_columns()), *keep)


def flag_rejects(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first staging rule that a raw post violates, or null."""
    return raw.withColumn("reject_reason", first_label(_reject_rules()))


def stage_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize the raw posts that pass validation, without deduplicating or shuffling."""
    return normalize_posts(raw.filter(~any_of(_reject_rules().values())), keep)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Return the raw posts that ``stage_posts`` drops, unchanged, with their reject reason."""
    return flag_rejects(raw).filter(F.col("reject_reason").isNotNull())


def deduplicate_posts(staged: DataFrame) -> DataFrame:
    """Return the latest version of each staged post.

    Ties on date and engagement are broken by the remaining columns, so the result is
    independent of row order and never mixes values from two versions.
    """
    names = schemas.STAGED_POSTS.names
    tiebreakers = [name for name in names if name not in ("post_id", *VERSION_ORDER)]
    return max_row_per_key(staged, ["post_id"], [*VERSION_ORDER, *tiebreakers]).select(
        *names
    )


def latest_versions(staged: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Deduplicate like ``deduplicate_posts``, keeping the id, ``VERSION_ORDER`` and ``columns``.

    Only these and the ``derived`` columns, such as a text hash, are shuffled. Full rows are
    compared only for the rare posts whose latest versions tie but differ in a selected column.
    """
    output_columns = ["post_id", *VERSION_ORDER, *columns, *derived]
    is_tied = F.col("tied")
    id_bytes = F.octet_length("post_id") + BYTES_PER_FIELD
    latest, tie_stats = materialize_with(
        latest_values(staged.withColumns(derived), [*columns, *derived]),
        count=F.count_if(is_tied),
        size=F.sum(F.when(is_tied, id_bytes)),
    )
    untied = latest.filter(~is_tied).select(*output_columns)
    if not tie_stats["count"]:
        return untied
    tied_ids = MeasuredFrame(
        latest.filter(is_tied).select("post_id"), tie_stats["count"], tie_stats["size"]
    )
    resolved_ties = deduplicate_posts(
        lookup_join(staged, tied_ids, ["post_id"], "semi")
    )
    return untied.union(
        materialize(resolved_ties.withColumns(derived).select(*output_columns))
    )


def latest_values(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each post's latest version; ``tied`` flags conflicting ties."""
    values = F.struct(*columns).alias("values")
    day, engagement = VERSION_ORDER
    descending_keys = [F.bitwise_not(F.unix_date(day)), F.bitwise_not(engagement)]
    return (
        staged.groupBy("post_id")
        .agg(
            F.max(F.struct(day, engagement, values)).alias("high"),
            F.min(F.struct(*descending_keys, values)).alias("low"),
        )
        .select(
            "post_id",
            "high.*",
            (F.col("high.values") != F.col("low.values")).alias("tied"),
        )
        .select("post_id", *VERSION_ORDER, "values.*", "tied")
    )

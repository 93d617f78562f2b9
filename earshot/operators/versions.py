"""Version ordering and deduplication of raw posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.plans.joins import broadcast_limit, lookup_join
from earshot.plans.ranking import max_row_per_key
from earshot.plans.scratch import materialize_and_measure

# Versions are ordered by ingestion time, message id, then engagement counts, which only increase.
RECENCY_COLUMNS = (
    "processing_timestamp",
    "message_id",
    "likes",
    "upvotes",
    "retweets",
    "replies",
    "comments",
    "text",
    "brand_mentioned",
    "original_sentiment_score",
    "ingestion_date",
)
VERSION_ORDER = (
    *RECENCY_COLUMNS,
    *(name for name in schemas.RAW_POSTS.names if name not in ("id", *RECENCY_COLUMNS)),
)


def freshest_versions(posts: DataFrame) -> DataFrame:
    """Return the latest full row per id. On a timestamp tie, a null ``message_id`` ranks lowest."""
    if "message_id" not in posts.columns:
        posts = posts.withColumn("message_id", F.lit(None).cast("long"))
    latest = max_row_per_key(posts, ["id"], VERSION_ORDER)
    return latest.select(*schemas.RAW_POSTS.names, "message_id")


def split_single_version_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into rows whose id is known to be unique and possible duplicates.

    Only id hashes are shuffled. If too many repeat to be broadcast, the first result is empty.
    """
    hashed = posts.withColumn("_hash", F.xxhash64("id"))
    duplicate_hashes = materialize_and_measure(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.size_in_bytes > broadcast_limit(posts):
        return posts.limit(0), posts
    unique, others = (
        lookup_join(hashed, duplicate_hashes, ["_hash"], how)
        for how in ("anti", "semi")
    )
    return unique.drop("_hash"), others.drop("_hash")


def filter_new_or_updated(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` rows that are new or supersede ``existing``. Both need unique ids."""
    version = F.struct(*VERSION_ORDER)
    matched = lookup_join(existing, incoming.select("id"), ["id"], "semi")
    return (
        incoming.join(matched.select("id", version.alias("rival")), "id", "left")
        .filter(F.col("rival").isNull() | (version > F.col("rival")))
        .drop("rival")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest insert or delete per id, which determines the post's final state."""
    valid_changes = changes.filter(F.col("change_action").isin("INSERT", "DELETE"))
    tiebreakers = [name for name in changes.columns if name not in ("id", "change_id")]
    return max_row_per_key(valid_changes, ["id"], ["change_id", *tiebreakers])

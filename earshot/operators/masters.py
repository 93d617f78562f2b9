"""Brand and platform master tables. Ids are stable, and duplicate names are never inserted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.clock import time_literal
from earshot.functions.logic import any_of, first_label
from earshot.functions.text import brand_key, longer_than, term_key
from earshot.plans.ranking import max_row_per_key, number_rows

MAX_BRAND_NAME_LENGTH = 100
MAX_PLATFORM_NAME_LENGTH = 50
BRAND_ATTRIBUTES = ("industry", "company_size", "headquarters_country", "is_active")
PLATFORM_ATTRIBUTES = ("platform_type", "is_active")
# The well-known platforms and their types.
STANDARD_PLATFORMS = {
    "twitter": "social_media",
    "reddit": "forum",
    "instagram": "social_media",
    "facebook": "social_media",
    "linkedin": "professional_network",
    "youtube": "video_platform",
    "tiktok": "social_media",
}


def brands_by_key(master: DataFrame) -> DataFrame:
    """Deduplicate the master by ``brand_key``, keeping the row with the lowest id."""
    grouped = master.groupBy(brand_key(F.col("brand_name")).alias("brand_key"))
    earliest = F.min(F.struct("brand_id", "brand_name", "industry")).alias("brand")
    return grouped.agg(earliest).select("brand_key", "brand.*")


def flag_brand_rejects(feed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to the brand feed. It is null if the name is valid."""
    name = F.trim("brand_name")
    rules = {
        "null_name": name.isNull(),
        "empty_name": name == "",
        "too_long": longer_than(name, MAX_BRAND_NAME_LENGTH),
    }
    return feed.withColumn("reject_reason", first_label(rules))


def brand_dimension(master: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Upsert ``feed`` into the brand master and return every row with its ``merge_action``.

    Only the latest feed row per name is used, and nulls do not overwrite existing values.
    """
    key = brand_key(F.col("brand_name"))
    valid = flag_brand_rejects(feed).filter(F.col("reject_reason").isNull())
    incoming = max_row_per_key(
        valid.withColumn("key", key),
        ["key"],
        ["feed_id", "brand_name", *BRAND_ATTRIBUTES],
    )
    existing = master.withColumn("key", key)
    update_time = F.when(F.col("merge_action") == "updated", time_literal(now))
    merged = _apply_non_null_updates(existing, incoming, BRAND_ATTRIBUTES).withColumn(
        "updated_at", F.coalesce(update_time, "updated_at")
    )
    unmatched = incoming.join(existing, "key", "anti")
    inserts = _with_new_ids(unmatched, "feed_id", master, "brand_id").withColumns(
        {
            "brand_name": F.trim("brand_name"),
            "is_active": F.coalesce("is_active", F.lit(True)),
            "created_at": time_literal(now),
            "updated_at": time_literal(now),
            "merge_action": F.lit("inserted"),
        }
    )
    columns = [*schemas.BRAND_MASTER.names, "merge_action"]
    return merged.select(*columns).unionByName(inserts.select(*columns))


def platform_dimension(master: DataFrame, raw: DataFrame, now: datetime) -> DataFrame:
    """Return the platform master plus any new platforms in ``raw``, flagged with ``is_new``."""
    name = F.col("platform_name")
    unmatched = (
        raw.select(term_key(F.col("platform")).alias("platform_name"))
        .distinct()
        .filter(F.length(name).between(1, MAX_PLATFORM_NAME_LENGTH))
        .join(
            master.select(term_key(name).alias("platform_name")),
            "platform_name",
            "anti",
        )
    )
    inserts = _with_new_ids(
        unmatched, "platform_name", master, "platform_id"
    ).withColumns(
        {
            "is_active": F.lit(True),
            "created_at": time_literal(now),
            "is_new": F.lit(True),
        }
    )
    return master.withColumn("is_new", F.lit(False)).unionByName(
        inserts, allowMissingColumns=True
    )


def prepend_standard_platforms(
    spark: SparkSession, platforms: DataFrame | None = None
) -> DataFrame:
    """Return the standard platforms, followed by ``platforms`` if provided."""
    entries = (
        F.struct(*map(F.lit, (position, name, platform_type, None))).cast(
            schemas.PLATFORM_LIST
        )
        for position, (name, platform_type) in enumerate(STANDARD_PLATFORMS.items())
    )
    standard = spark.range(0, 1, 1, 1).select(F.inline(F.array(*entries)))
    if platforms is None:
        return standard
    first, second = (
        df.select(
            F.array(F.lit(index), "position").alias("position"), *standard.columns[1:]
        )
        for index, df in enumerate([standard, platforms])
    )
    return first.union(second)


def merge_platform_list(
    master: DataFrame, platforms: DataFrame, now: datetime
) -> DataFrame:
    """Upsert ``platforms`` into the master and return every row with its ``merge_action``.

    Only the highest ``position`` per name is used, and nulls do not overwrite existing values.
    """
    key = term_key(F.col("platform_name"))
    valid = platforms.withColumn("key", key).filter(
        F.length("key").between(1, MAX_PLATFORM_NAME_LENGTH)
    )
    incoming = max_row_per_key(valid, ["key"], ["position", *PLATFORM_ATTRIBUTES])
    existing = master.withColumn("key", key)
    unmatched = incoming.join(existing, "key", "anti")
    inserts = _with_new_ids(unmatched, "position", master, "platform_id").withColumns(
        {
            "platform_name": F.col("key"),
            "is_active": F.coalesce("is_active", F.lit(True)),
            "created_at": time_literal(now),
            "merge_action": F.lit("inserted"),
        }
    )
    merged = _apply_non_null_updates(existing, incoming, PLATFORM_ATTRIBUTES)
    columns = [*schemas.PLATFORM_MASTER.names, "merge_action"]
    return merged.select(*columns).unionByName(inserts.select(*columns))


def _apply_non_null_updates(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update ``existing`` by ``key`` with non-null ``incoming`` values and add ``merge_action``."""
    merged = {name: F.coalesce(F.col("given")[name], name) for name in columns}
    has_changed = any_of(
        ~value.eqNullSafe(F.col(name)) for name, value in merged.items()
    )
    updates = incoming.select("key", F.struct(*columns).alias("given"))
    action = F.when(has_changed, "updated").otherwise("unchanged")
    return existing.join(updates, "key", "left").withColumns(
        {**merged, "merge_action": action}
    )


def _with_new_ids(
    df: DataFrame, order_by: str, master: DataFrame, id_column: str
) -> DataFrame:
    max_id = master.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    numbered = number_rows(df, [], [F.col(order_by)], "_number")
    return numbered.withColumn(id_column, F.col("_number") + max_id).drop("_number")

"""Queries that load the raw, staging and master tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs import masters, posts, retention
from earshot.operators import geography, messages, staging, versions
from earshot.operators.masters import prepend_standard_platforms
from earshot.plans.execution import repartition_small_scan
from earshot.queries.snapshot import (
    TODAY,
    create_temp_warehouse,
    end_of_day,
    raw_posts,
    staged_posts,
)
from earshot.sources.readers import Inputs
from earshot.streaming import ingestion
from earshot.streaming.runner import AVAILABLE_NOW, replay


def land_raw_posts(spark: SparkSession, folder: str, as_of: date = TODAY) -> DataFrame:
    """Ingest the post files into the raw table, quarantining rows that do not conform to it."""
    warehouse = create_temp_warehouse(spark)
    source_path = Inputs(spark, folder).path("raw_social_posts")
    ingestion.ingest_raw_posts(
        warehouse, source_path, "parquet", end_of_day(as_of)
    ).awaitTermination()
    return warehouse.raw_posts.read().select(*schemas.RAW_POSTS.names)


def ingest_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the message queue and return the raw posts with their source message IDs."""
    warehouse = create_temp_warehouse(spark)
    message_stream = Inputs(spark, folder).stream("post_messages")
    ingestion.ingest_post_messages(
        warehouse, message_stream, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.raw_posts.read().select("message_id", *schemas.RAW_POSTS.names)


def message_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead-lettered queue messages, unmodified, with their rejection reasons."""
    dead_letter_table = create_temp_warehouse(spark).dead_letters
    decoded_df = messages.decode_post_messages(_read_post_messages(spark, folder))
    dead_letter_table.insert_missing(messages.dead_letters(decoded_df), ["message_id"])
    return dead_letter_table.read().drop(*schemas.DEAD_LETTER_OUTCOME.names)


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the submitted repairs and return each dead letter's outcome and any recovered post."""
    warehouse = create_temp_warehouse(spark)
    inputs = Inputs(spark, folder)
    message_stream = inputs.stream("post_messages")
    ingestion.ingest_post_messages(
        warehouse, message_stream, AVAILABLE_NOW
    ).awaitTermination()
    posts.replay_dead_letters(warehouse, inputs.read("message_repairs"))
    outcome_exprs = [
        "letter_status AS status",
        "repairs AS attempts",
        "repair_id",
        "closed_at",
    ]
    dead_letters_df = warehouse.dead_letters.read().selectExpr(
        "message_id", "reason", *outcome_exprs
    )
    return dead_letters_df.join(warehouse.raw_posts.read(), "message_id", "left")


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview staging: normalize all raw posts and derive metrics without dropping invalid rows."""
    return staging.normalize_posts(
        staging.flag_rejects(raw_posts(spark, folder)), ["reject_reason"]
    )


def stage_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging table with the normalized raw posts that pass validation."""
    warehouse = create_temp_warehouse(spark)
    posts.load_staging(warehouse, raw_posts(spark, folder))
    return warehouse.staged_posts.read().select(*schemas.STAGED_POSTS.names)


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw posts rejected from staging, with the validation rule each one failed."""
    quarantine_table = create_temp_warehouse(spark).staging_rejects
    quarantine_table.replace(staging.staging_rejects(raw_posts(spark, folder)))
    return quarantine_table.read().select(
        "id", *staging.REQUIRED_COLUMNS, "reject_reason"
    )


def stage_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the raw table's change feed and return the staging table."""
    warehouse = create_temp_warehouse(spark)
    change_stream = Inputs(spark, folder).stream("post_changes")
    ingestion.stage_change_feed(
        warehouse, change_stream, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.staged_posts.read().select(
        "change_id", *schemas.STAGED_POSTS.names
    )


def stage_posts_incremental(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stage the raw posts in ``deliveries`` batches, restarting the stream after each one."""
    warehouse = create_temp_warehouse(spark)
    job = partial(ingestion.stage_new_posts, warehouse, cadence=AVAILABLE_NOW)
    replay(raw_posts(spark, folder), F.unix_date("ingestion_date"), job, deliveries)
    return warehouse.staged_posts.read().select(*schemas.STAGED_POSTS.names)


def deduplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest staged version of each post."""
    return staging.deduplicate_posts(staged_posts(spark, folder))


def parse_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each staged post's location into country, region and city."""
    parsed_df = geography.parse_location(staged_posts(spark, folder))
    return parsed_df.select("post_id", "location_clean", *schemas.PARSED_LOCATION.names)


def score_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the processed table with each raw post's lexicon-based sentiment and engagement."""
    warehouse = create_temp_warehouse(spark)
    posts.load_scored_posts(warehouse, raw_posts(spark, folder))
    return warehouse.scored_posts.read()


def upsert_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert queued posts into the stored posts and return the latest version of each."""
    warehouse = create_temp_warehouse(spark)
    posts.merge_posts(warehouse.current_posts, raw_posts(spark, folder))
    posts.merge_post_messages(warehouse, _read_post_messages(spark, folder))
    return warehouse.current_posts.read().select("id", *versions.RECENCY_COLUMNS)


def apply_post_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the CDC records to a replica of the raw table and return the replica."""
    replica = create_temp_warehouse(spark).replica_posts
    replica.append_scan(raw_posts(spark, folder))
    posts.apply_post_changes(replica, Inputs(spark, folder).read("post_changes"))
    return replica.read()


def purge_expired_raw_posts(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Delete posts older than 90 days from a copy of the raw table and return the rest."""
    warehouse = create_temp_warehouse(spark)
    warehouse.raw_posts.append_scan(raw_posts(spark, folder))
    retention.purge_raw_posts(warehouse, as_of)
    return warehouse.raw_posts.read().select(*schemas.RAW_POSTS.names)


def load_brand_master(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Merge the brand feed into the brand master and return each row with its merge action."""
    inputs = Inputs(spark, folder)
    warehouse = create_temp_warehouse(spark)
    warehouse.brands.append(inputs.read("brand_master"))
    merged_df = masters.load_brand_master(
        warehouse, inputs.read("brand_feed"), end_of_day(as_of)
    )
    return merged_df.drop("created_at", "updated_at")


def load_platform_master(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Return the platform master after inserting any new platforms found in the posts."""
    warehouse = create_temp_warehouse(spark)
    warehouse.platforms.append(Inputs(spark, folder).read("platform_master"))
    platforms_df = masters.load_platform_master(
        warehouse, raw_posts(spark, folder), end_of_day(as_of)
    )
    return platforms_df.drop("created_at")


def load_platform_types(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Merge the standard and snapshot platform lists into the platforms found in the posts."""
    warehouse = create_temp_warehouse(spark)
    load_time = end_of_day(as_of)
    masters.load_platform_master(warehouse, raw_posts(spark, folder), load_time)
    snapshot_df = (
        Inputs(spark, folder)
        .read("platform_master")
        .withColumnRenamed("platform_id", "position")
    )
    merged_df = masters.load_platform_types(
        warehouse, prepend_standard_platforms(spark, snapshot_df), load_time
    )
    actions_df = merged_df.select("platform_id", "merge_action")
    return warehouse.platforms.read().drop("created_at").join(actions_df, "platform_id")


def _read_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(Inputs(spark, folder).read("post_messages"))

"""Load and merge jobs for the post-level tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.geography import parse_location
from earshot.operators.landing import score_raw_posts
from earshot.operators.messages import (
    accepted_posts,
    dead_letters,
    decode_post_messages,
    validate_repairs,
    dead_letter_outcomes,
)
from earshot.operators.staging import inserted_posts, stage_posts, staging_rejects
from earshot.operators.versions import (
    latest_changes,
    filter_new_or_updated,
    freshest_versions,
    split_single_version_posts,
)
from earshot.plans.execution import run_in_parallel
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with
from earshot.sources.table import Partition, Table
from earshot.sources.warehouse import Warehouse


def load_staging(
    warehouse: Warehouse,
    raw: DataFrame,
    dates: Collection[Partition] = (),
    aligned: bool = False,
) -> None:
    """Load ``raw`` into staging and quarantine the rows that fail validation.

    Both tables are overwritten for the ingestion dates in ``raw``, so each row lands in exactly one
    of them. Any ``dates`` missing from ``raw`` are cleared. Set ``aligned`` if ``raw`` is already
    partitioned by ingestion date to avoid shuffling the staged posts.
    """
    staging = warehouse.staged_posts
    quarantine = warehouse.staging_rejects
    staged_dates, rejected_dates = run_in_parallel(
        warehouse.spark,
        [
            lambda: staging.replace(parse_location(stage_posts(raw)), dates, aligned),
            lambda: quarantine.replace(staging_rejects(raw), dates),
        ],
    )
    staging.clear(rejected_dates - staged_dates)
    quarantine.clear(staged_dates - rejected_dates)


def load_scored_posts(
    warehouse: Warehouse,
    raw: DataFrame,
    dates: Collection[Partition] = (),
    aligned: bool = False,
) -> None:
    """Load lexicon-scored posts into the processed table. See ``load_staging`` for the arguments."""
    warehouse.scored_posts.replace(score_raw_posts(raw), dates, aligned)


def merge_posts(table: Table, versions: DataFrame) -> int:
    """Upsert the latest version of each post by id and return the number of posts upserted.

    Only new or updated posts are written, so repeating a merge modifies no files.
    """
    table.recover()
    if table.is_new():
        rows_before = table.rows_written
        single_version, remaining = split_single_version_posts(versions)
        deduplicated = freshest_versions(remaining).hint("rebalance", "ingestion_date")
        incoming = deduplicated.unionByName(single_version, allowMissingColumns=True)
        table.replace(incoming, aligned=table.is_aligned(single_version))
        return table.rows_written - rows_before
    new_or_updated = filter_new_or_updated(
        materialize(freshest_versions(versions)), table.read()
    )
    upserts, counts = materialize_with(new_or_updated, posts=F.count("*"))
    table.upsert(upserts, ["id"], compact=False)
    return counts["posts"]


def merge_post_messages(warehouse: Warehouse, messages: DataFrame) -> int:
    """Merge queue messages into current posts via ``merge_posts``, dead-lettering invalid ones."""
    decoded = materialize(decode_post_messages(messages))
    _, upsert_count = run_in_parallel(
        warehouse.spark,
        [
            lambda: warehouse.dead_letters.insert_missing(
                dead_letters(decoded), ["message_id"]
            ),
            lambda: merge_posts(warehouse.current_posts, accepted_posts(decoded)),
        ],
    )
    return upsert_count


def replay_dead_letters(warehouse: Warehouse, repairs: DataFrame) -> int:
    """Close the open dead letters resolved by ``repairs`` and return the number closed.

    ``repairs`` must contain all repairs submitted so far. Replayed posts are appended to the raw
    table first, skipping message ids already present, so an interrupted run is safe to retry.
    """
    dlq = warehouse.dead_letters
    join_keys = ["message_id"]
    dlq.recover()
    pending = (
        dlq.read()
        .filter("letter_status = 'open'")
        .drop(*schemas.DEAD_LETTER_OUTCOME.names)
    )
    validated = materialize(
        validate_repairs(
            lookup_join(repairs, pending.select(*join_keys), join_keys, "semi")
        )
    )
    outcomes, counts = materialize_with(
        dead_letter_outcomes(validated), closed=F.count("repair_id")
    )
    replayed = validated.join(
        outcomes.filter("letter_status = 'replayed'"), "repair_id", "semi"
    )
    warehouse.raw_posts.insert_missing(accepted_posts(replayed), join_keys)
    dlq.upsert(pending.join(outcomes, join_keys), join_keys)
    return counts["closed"]


def get_affected_dates(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ``ingestion_date`` for which ``apply_post_changes`` would modify ``existing``."""
    latest = materialize(latest_changes(changes))
    columns = schemas.RAW_POSTS.names
    old_rows = lookup_join(existing, latest.select("id"), ["id"], "semi")
    new_rows = inserted_posts(latest).select(*columns, F.lit(1).alias("gain"))
    return (
        new_rows.union(old_rows.select(*columns, F.lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
        .select("ingestion_date")
        .distinct()
    )


def apply_post_changes(replica: Table, changes: DataFrame) -> None:
    """Apply CDC inserts, updates and deletes to a replica of the raw table.

    For each id, ``changes`` must be no older than the changes already applied.
    """
    is_delete = F.col("change_action") == "DELETE"
    replica.upsert(latest_changes(changes), ["id"], is_delete, compact=False)

"""Streaming jobs that load posts into the raw and staging tables with exactly-once semantics.

All are stateless and use no watermark: a late post is loaded under its own ingestion date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.clock import utc_now
from earshot.jobs import marts, monitoring
from earshot.operators.geography import parse_location
from earshot.operators.landing import (
    flag_invalid_posts,
    score_raw_posts,
    with_ingestion_defaults,
)
from earshot.operators.messages import (
    accepted_posts,
    dead_letters,
    decode_post_messages,
)
from earshot.operators.staging import inserted_posts, stage_posts, staging_rejects
from earshot.plans.execution import cached, run_in_parallel
from earshot.session import temporary_settings
from earshot.sources import folders
from earshot.sources.readers import read_raw_posts
from earshot.sources.table import Table, get_write_settings
from earshot.sources.warehouse import Warehouse
from earshot.streaming.runner import AVAILABLE_NOW, EVERY_FIVE_MINUTES, start


def ingest_raw_posts(
    warehouse: Warehouse,
    source_path: str,
    file_format: str = "parquet",
    load_time: datetime | None = None,
    cadence: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally load new post files from ``source_path`` into the raw table.

    Posts with no ingestion time get ``load_time``, which defaults to the micro-batch's processing
    time. Invalid rows are quarantined with a reject reason.
    """
    spark = warehouse.spark
    raw_table = warehouse.raw_posts

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        is_valid = F.col("reject_reason").isNull()
        valid_df = with_ingestion_defaults(
            batch_df.filter(is_valid), load_time or utc_now()
        )
        run_in_parallel(
            spark,
            [
                lambda: raw_table.append_once(
                    valid_df, load_id, raw_table.is_aligned(valid_df)
                ),
                lambda: warehouse.raw_rejects.append_once(
                    batch_df.filter(~is_valid), load_id
                ),
            ],
        )

    source_df = read_raw_posts(spark, source_path, file_format, streaming=True)
    source_id = uuid5(NAMESPACE_URL, folders.qualify_path(spark, source_path))
    checkpoint = warehouse.checkpoint(f"land_raw_posts-{source_id.hex}")
    # A streaming query sizes its input splits using the settings in effect when it starts.
    with temporary_settings(spark, get_write_settings(spark, aligned=True)):
        return start(flag_invalid_posts(source_df), checkpoint, write_batch, cadence)


def ingest_post_messages(
    warehouse: Warehouse, messages: DataFrame, cadence: str = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Append valid posts from a message stream to the raw table and dead-letter the rest."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(decode_post_messages(batch_df)) as decoded_df:
            _append(
                load_id,
                (warehouse.raw_posts, accepted_posts(decoded_df)),
                (warehouse.dead_letters, dead_letters(decoded_df)),
            )

    return start(
        messages, warehouse.checkpoint("ingest_post_messages"), write_batch, cadence
    )


def queue_to_warehouse(
    warehouse: Warehouse, messages: DataFrame, cadence: str = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Run the end-to-end streaming pipeline on queue messages, e.g. from ``stream_messages``.

    Each micro-batch is appended to the raw, processed, staging and quarantine tables. The daily
    mart, rankings and quality metrics are then recomputed for the dates it staged.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(decode_post_messages(batch_df)) as decoded_df:
            raw_df = accepted_posts(decoded_df)
            staged_dates = (
                stage_posts(raw_df).agg(F.collect_set("processing_date")).first()[0]
            )
            _append(
                load_id,
                (warehouse.dead_letters, dead_letters(decoded_df)),
                (warehouse.raw_posts, raw_df),
                (warehouse.scored_posts, score_raw_posts(raw_df)),
                *_build_staging_loads(warehouse, (), raw_df),
            )
        if staged_dates:
            _refresh_daily_partitions(warehouse, staged_dates)

    return start(
        messages, warehouse.checkpoint("queue_to_warehouse"), write_batch, cadence
    )


def stage_new_posts(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Stage a stream of raw posts, by default the files added to the warehouse's raw table."""
    raw = warehouse.raw_posts.stream() if raw is None else raw
    write_batch = partial(_stage_batch, warehouse, ())
    return start(raw, warehouse.checkpoint("stage_new_posts"), write_batch, cadence)


def stage_change_feed(
    warehouse: Warehouse, changes_df: DataFrame, cadence: str = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Stage the inserted posts from a CDC stream. Deletes are not propagated to staging."""
    write_batch = partial(_stage_batch, warehouse, ["change_id"])
    return start(
        inserted_posts(changes_df),
        warehouse.checkpoint("stage_change_feed"),
        write_batch,
        cadence,
    )


def _stage_batch(
    warehouse: Warehouse, keep: Sequence[str], raw: DataFrame, load_id: str
) -> None:
    _append(load_id, *_build_staging_loads(warehouse, keep, raw))


def _build_staging_loads(
    warehouse: Warehouse, keep: Sequence[str], raw: DataFrame
) -> list[tuple[Table, DataFrame]]:
    return [
        (warehouse.staged_posts, parse_location(stage_posts(raw, keep))),
        (warehouse.staging_rejects, staging_rejects(raw)),
    ]


def _refresh_daily_partitions(warehouse: Warehouse, dates: Sequence[date]) -> None:
    staged_df = warehouse.staged_posts.read()

    def refresh_marts() -> None:
        marts.load_daily_sentiment(warehouse, staged_df, dates)
        marts.load_brand_rankings(warehouse, warehouse.daily_sentiment.read(), dates)

    refresh_quality_metrics = partial(
        monitoring.load_quality_metrics, warehouse, staged_df, dates
    )
    run_in_parallel(warehouse.spark, [refresh_marts, refresh_quality_metrics])


def _append(load_id: str, *loads: tuple[Table, DataFrame]) -> None:
    spark = loads[0][0].spark
    run_in_parallel(
        spark, [partial(table.append_once, df, load_id) for table, df in loads]
    )

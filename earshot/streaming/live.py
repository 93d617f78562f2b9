"""Streaming jobs that keep results up to date between nightly loads.

Rows can arrive arbitrarily late, so no watermarks are used. State is always an aggregate: rows
are partially aggregated before the shuffle, and even a hot key needs only one state row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.enrichment.replies import INSIGHTS, get_valid_answers
from earshot.enrichment.triage import needs_action
from earshot.functions.clock import time_literal, utc_now
from earshot.operators.anomalies import flag_spikes
from earshot.operators.audience import top_posts_by_engagement
from earshot.operators.executions import ATTEMPT_KEY, ATTEMPT_TIMEOUT, attempt_progress
from earshot.operators.marts import brand_day_keys, hourly_sentiment_trends
from earshot.operators.messages import accepted_posts, decode_post_messages
from earshot.operators.staging import stage_posts
from earshot.operators.views import TOP_POSTS, WEEK, recent_brand_metrics
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with, materialize_and_measure
from earshot.sources.warehouse import UTC_NOW, Warehouse
from earshot.streaming.runner import EVERY_FIVE_MINUTES, start, with_heartbeat


def hourly_sentiment(
    warehouse: Warehouse, messages: DataFrame, cadence: str = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Upsert hourly brand metrics from the queue. Late posts update their event-time hour."""

    def write_batch(batch_df: DataFrame, _: str) -> None:
        key_columns = ["date_key", "hour_of_day", "brand_name"]
        warehouse.live_hourly_sentiment.upsert(batch_df, key_columns)

    hourly_df = hourly_sentiment_trends(_stage_messages(messages))
    return start(
        hourly_df,
        warehouse.checkpoint("hourly_sentiment"),
        write_batch,
        cadence,
        "update",
    )


def first_posts(
    warehouse: Warehouse, messages: DataFrame, cadence: str = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Deduplicate posts, keeping the lowest message ID from the first batch containing each post.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state (three
    values per post ID) identifies the messages to keep, and the payloads bypass the state store.
    """
    batch_time = F.col("batch_time")
    first_message_ids_df = (
        accepted_posts(decode_post_messages(messages))
        # In a streaming query this is the batch timestamp, which is stable across retries.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min("message_id").alias("opener"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
        .filter("is_new")
        .select("opener")
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # The batch must be evaluated to commit its state, even if its rows were already written.
        df = materialize(batch_df)
        deduped_df = df.join(
            df.select(F.col("opener").alias("message_id")), "message_id", "semi"
        )
        warehouse.first_posts.append_once(
            accepted_posts(decode_post_messages(deduped_df)), load_id
        )

    combined_df = messages.unionByName(first_message_ids_df, allowMissingColumns=True)
    return start(
        combined_df, warehouse.checkpoint("first_posts"), write_batch, cadence, "update"
    )


def brand_dashboard(
    warehouse: Warehouse,
    raw_posts: DataFrame | None = None,
    as_of: date | None = None,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Refresh each brand's trailing-week metrics as raw posts arrive.

    State holds one row per brand and day, and each batch emits only the rows it updated.
    Without ``as_of``, the window follows the current UTC date and older days are ignored.
    """
    raw_posts = warehouse.raw_posts.stream() if raw_posts is None else raw_posts
    window_start = F.date_sub(
        F.lit(as_of) if as_of else F.expr(UTC_NOW).cast("date"), WEEK
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        daily_table = warehouse.live_brand_days
        daily_table.upsert(batch_df, ["date_key", "brand_name"])
        weekly_df = recent_brand_metrics(daily_table.read(), as_of or utc_now().date())
        warehouse.live_dashboard.replace_all(weekly_df)

    daily_df = (
        stage_posts(raw_posts)
        .filter(F.col("processing_date") >= window_start)
        .groupBy(*brand_day_keys())
        .agg(
            F.count("*").alias("total_mentions"),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
            F.avg((F.col("sentiment_category") == "positive").cast("int")).alias(
                "positive_ratio"
            ),
            F.avg("engagement_rate").alias("engagement_rate"),
        )
    )
    return start(
        daily_df,
        warehouse.checkpoint("brand_dashboard"),
        write_batch,
        cadence,
        "update",
    )


def viral_leaders(
    warehouse: Warehouse,
    messages: DataFrame,
    k: int = TOP_POSTS,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Maintain the top ``k`` posts per brand, ranked by maximum reported engagement.

    Stored values never decrease, so an evicted post can only re-enter with a new, higher value.
    The output table is therefore the only state needed, and batch retries are idempotent.
    """
    top_posts_table = warehouse.viral_leaders

    def write_batch(batch_df: DataFrame, _: str) -> None:
        top_posts_table.recover()
        candidates_df = (
            batch_df.unionByName(top_posts_table.read().drop("engagement_rank"))
            .groupBy("brand_name", "post_id")
            .agg(F.max("total_engagement").alias("total_engagement"))
        )
        top_posts_table.rewrite(top_posts_by_engagement(candidates_df, k))

    engagement_df = _stage_messages(messages).select(
        F.col("brand_mentioned").alias("brand_name"), "post_id", "total_engagement"
    )
    return start(
        engagement_df, warehouse.checkpoint("viral_leaders"), write_batch, cadence
    )


def sentiment_anomalies(
    warehouse: Warehouse,
    messages: DataFrame,
    baselines: DataFrame,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Flag sentiment spikes in queued posts against ``baselines``, read once at startup."""
    baseline_snapshot = materialize_and_measure(baselines)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.live_anomalies.append_once(
            flag_spikes(batch_df, baseline_snapshot), load_id
        )

    posts_df = _stage_messages(messages).select(
        "message_id", "post_id", "brand_mentioned", "sentiment_score", "processing_date"
    )
    return start(
        posts_df, warehouse.checkpoint("sentiment_anomalies"), write_batch, cadence
    )


def action_items(
    warehouse: Warehouse,
    posts: DataFrame,
    replies: DataFrame,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Create an action item once a post and an actionable reply have arrived, in either order.

    The streams are unioned and aggregated into one state row per post. A stream-stream join would
    retain every reply instead of only the first actionable one. State holds a run date and a triage
    result. Posts bypass the state store and are written to a table used to look up the item text.
    """
    triage_result = F.struct(
        "reply_id",
        F.col("response_priority").alias("priority"),
        "urgency",
        F.col("sentiment_label").alias("sentiment"),
    )
    actionable_df = get_valid_answers(replies, INSIGHTS).filter(needs_action())
    triage_df = actionable_df.select("post_seq", triage_result.alias("verdict"))
    items_df = (
        posts.select("post_seq", "run_date")
        .unionByName(triage_df, allowMissingColumns=True)
        .groupBy("post_seq")
        .agg(F.min("run_date").alias("run_date"), F.min("verdict").alias("verdict"))
        .dropna()
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        key_columns = ["run_date", "post_seq"]
        is_item = F.col("verdict").isNotNull()
        df, stats = materialize_with(
            batch_df, runs=F.collect_set(F.when(is_item, F.col("run_date")))
        )
        warehouse.live_posts.append_once(df.filter(~is_item), load_id)
        updates_df = df.filter(is_item).select(*key_columns, "verdict.*")
        enriched_df = lookup_join(
            warehouse.live_posts.read(stats["runs"]), updates_df, key_columns
        )
        deduped_df = enriched_df.withColumnRenamed("id", "post_id").dropDuplicates(
            key_columns
        )
        warehouse.live_action_items.upsert(deduped_df, key_columns)

    combined_df = posts.unionByName(items_df, allowMissingColumns=True)
    return start(
        combined_df,
        warehouse.checkpoint("action_items"),
        write_batch,
        cadence,
        "update",
    )


def stalled_runs(
    warehouse: Warehouse,
    log_entries: DataFrame,
    now: datetime | None = None,
    timeout: timedelta = ATTEMPT_TIMEOUT,
    cadence: str = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Monitor a log stream for attempts that have not finished within ``timeout``.

    A hung job logs nothing, so deadlines are checked on every trigger, even without new entries.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        warehouse.open_attempts.upsert(batch_df, ATTEMPT_KEY, delete=~F.col("is_open"))
        report_stalled_attempts(warehouse, now or utc_now())

    attempts_df = attempt_progress(with_heartbeat(log_entries), timeout)
    return start(
        attempts_df,
        warehouse.checkpoint("stalled_runs"),
        write_batch,
        cadence,
        "update",
    )


def report_stalled_attempts(warehouse: Warehouse, now: datetime) -> None:
    """Overwrite ``stalled_attempts`` with the open attempts whose deadline has passed."""
    overdue_df = warehouse.open_attempts.read().filter(
        F.col("deadline") <= time_literal(now)
    )
    warehouse.stalled_attempts.replace_all(overdue_df)


def _stage_messages(messages: DataFrame) -> DataFrame:
    return stage_posts(
        accepted_posts(decode_post_messages(messages)), keep=["message_id"]
    )

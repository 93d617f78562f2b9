"""Streaming tests that restart queries between input batches and force a batch replay."""

import csv
import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from earshot import schemas
from earshot.functions.clock import utc_now
from earshot.operators.anomalies import sentiment_baselines
from earshot.plans.scratch import scratch_path
from earshot.sources.readers import messages_from_kafka, stream_files
from earshot.streaming import ingestion, live
from earshot.streaming.runner import AVAILABLE_NOW
from tests.support import (
    NOON,
    TODAY,
    make_analysis_post,
    list_data_files,
    append_parquet_file,
    make_log_entry,
    make_insight,
    june,
    make_message,
    payload,
    post,
    make_raw_df,
    make_reply,
    rows,
    make_staged_df,
    values,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that adds a file to a schema's input directory and streams that directory."""

    def append_and_stream(schema, *records):
        input_dir = tmp_path / schema.names[0]
        append_parquet_file(input_dir, schema, records)
        return stream_files(spark, str(input_dir), schema)

    return append_and_stream


def drain_and_simulate_crash(query):
    """Wait for the query to finish, then delete its last commit so a restart replays that batch."""
    query.awaitTermination()
    checkpoint_dir = (
        query._jsq.streamingQuery().resolvedCheckpointRoot().removeprefix("file:")
    )
    for commit_file in Path(checkpoint_dir, "commits").glob(
        f"*{query.lastProgress['batchId']}*"
    ):
        commit_file.unlink()


def write_posts(spark, directory, file_format, posts):
    if file_format != "csv":
        make_raw_df(spark, posts).write.save(str(directory), file_format, "append")
        return
    directory.mkdir(exist_ok=True)
    with open(
        directory / f"{posts[0]['id']}.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.DictWriter(
            file, schemas.RAW_POSTS.names, restval="\\N", quoting=csv.QUOTE_ALL
        )
        writer.writeheader()
        for record in posts:
            non_null = {
                name: value for name, value in record.items() if value is not None
            }
            writer.writerow(
                {
                    k: json.dumps(v) if k == "hashtags" else v
                    for k, v in non_null.items()
                }
            )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_ingestion_fills_defaults_and_loads_each_file_once(
    spark, warehouse, tmp_path, file_format
):
    input_dir = tmp_path / "files"
    edge_case = post(
        "a", text=' "two",\nlines 😀', location="", hashtags=["x", None], likes=3
    )
    undated = {**edge_case, "processing_timestamp": None, "ingestion_date": None}
    write_posts(
        spark,
        input_dir,
        file_format,
        [undated, undated, post("long", language=" " * 11)],
    )
    drain_and_simulate_crash(
        ingestion.ingest_raw_posts(warehouse, str(input_dir), file_format, NOON)
    )
    write_posts(spark, input_dir, file_format, [post("b")])
    drain_and_simulate_crash(
        ingestion.ingest_raw_posts(warehouse, str(input_dir), file_format)
    )

    ingested_df = warehouse.raw_posts.read().drop("message_id")
    assert rows(ingested_df) == rows(
        make_raw_df(spark, [edge_case, edge_case, post("b")])
    )
    assert rows(warehouse.raw_rejects.read(), "id", "reject_reason") == [
        ("long", "language_too_long")
    ]


def test_ingestion_quarantines_malformed_lines_with_raw_text(warehouse, tmp_path):
    # Synthetic records, intentionally malformed.
    malformed_lines = ['{"id": "b", "likes": "many"}', '{"id": "cut']
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "posts.json").write_text(
        "\n".join(['{"id": "a"}', *malformed_lines, '{"text": "no id"}'])
    )
    ingestion.ingest_raw_posts(warehouse, str(input_dir), "json").awaitTermination()
    assert values(warehouse.raw_posts.read(), "id") == ["a"]
    assert rows(warehouse.raw_rejects.read(), "reject_reason", "unreadable_record") == [
        ("null_id", None),
        *(("unreadable", line) for line in malformed_lines),
    ]


def test_messages_reach_raw_and_staging_exactly_once(warehouse, arrive):
    ingestion.stage_new_posts(warehouse, cadence=AVAILABLE_NOW).awaitTermination()
    month_ago = datetime(2024, 5, 30)
    batches = [
        [
            make_message(1, payload("a")),
            make_message(2, "cut {"),
            make_message(3, payload("b", text=None)),
        ],
        [make_message(4, payload("a")), make_message(5, payload("late"), month_ago)],
    ]
    for batch in batches:
        drain_and_simulate_crash(
            ingestion.ingest_post_messages(
                warehouse, arrive(schemas.POST_MESSAGES, *batch), AVAILABLE_NOW
            )
        )
        drain_and_simulate_crash(
            ingestion.stage_new_posts(warehouse, cadence=AVAILABLE_NOW)
        )
    files_before = list_data_files(warehouse.staged_posts.path)
    ingestion.stage_new_posts(warehouse, cadence=AVAILABLE_NOW).awaitTermination()

    assert list_data_files(warehouse.staged_posts.path) == files_before
    assert values(warehouse.raw_posts.read(), "message_id") == [1, 3, 4, 5]
    assert values(warehouse.dead_letters.read(), "payload") == ["cut {"]
    assert values(warehouse.staging_rejects.read(), "id") == ["b"]
    staged_rows = rows(warehouse.staged_posts.read(), "post_id", "processing_date")
    assert staged_rows == [("a", TODAY), ("a", TODAY), ("late", month_ago.date())]


def test_running_stream_reads_appends_to_initially_empty_raw_table(spark, warehouse):
    query = ingestion.stage_new_posts(warehouse, cadence="200 milliseconds")
    try:
        warehouse.raw_posts.append(
            make_raw_df(spark, [post("a", ingestion_date=june(3))])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.staged_posts.read(), "post_id", "processing_date") == [
        ("a", june(3))
    ]


def test_change_feed_stages_only_inserts(warehouse, arrive):
    def make_change(change_id, action, **fields):
        return {
            "change_id": change_id,
            "change_action": action,
            "is_update": True,
            **post(**fields),
        }

    first_batch = [make_change(1, "INSERT"), make_change(2, "DELETE", text=None)]
    for batch in (
        first_batch,
        [
            make_change(3, "INSERT"),
            make_change(4, "insert"),
            make_change(5, "INSERT", text=None),
        ],
    ):
        drain_and_simulate_crash(
            ingestion.stage_change_feed(
                warehouse, arrive(schemas.POST_CHANGES, *batch), AVAILABLE_NOW
            )
        )
    assert values(warehouse.staged_posts.read(), "change_id") == [1, 3]
    assert values(warehouse.staging_rejects.read(), "change_id") == [5]


def test_late_post_updates_its_event_time_hour(warehouse, arrive):
    old_timestamp = datetime(1970, 1, 1, 5)
    batches = [
        [
            payload(timestamp=old_timestamp, score=1.0),
            payload(timestamp=old_timestamp.replace(hour=6)),
            payload(),
        ],
        [
            payload(timestamp=old_timestamp, score=0.0),
            payload(timestamp=old_timestamp, score=None),
        ],
    ]
    for batch in batches:
        message_stream = arrive(
            schemas.POST_MESSAGES, *(make_message(0, body) for body in batch)
        )
        drain_and_simulate_crash(
            live.hourly_sentiment(warehouse, message_stream, AVAILABLE_NOW)
        )
    hourly_rows = rows(
        warehouse.live_hourly_sentiment.read(),
        "hour_of_day",
        "mentions_count",
        "avg_sentiment",
    )
    assert hourly_rows == [(5, 3, 0.5), (6, 1, 0.0), (12, 1, 0.0)]


def test_deduplication_keeps_first_valid_message_per_post(warehouse, arrive):
    years_later = NOON.replace(year=2030)
    batches = [
        [
            make_message(3, payload("a")),
            make_message(2, payload("a")),
            make_message(1, payload("b", likes="many")),
        ],
        [
            make_message(4, payload("a", text="changed"), years_later),
            make_message(5, payload("b")),
        ],
    ]
    for batch in batches:
        drain_and_simulate_crash(
            live.first_posts(
                warehouse, arrive(schemas.POST_MESSAGES, *batch), AVAILABLE_NOW
            )
        )
    assert rows(warehouse.first_posts.read(), "id", "message_id") == [
        ("a", 2),
        ("b", 5),
    ]


def test_live_dashboard_averages_daily_aggregates(warehouse, arrive):
    batches = [
        [
            post(score=1.0, ingestion_date=june(23)),
            post(score=0.5),
            post(brand="Old", ingestion_date=june(22)),
        ],
        [post(score=-0.5)],
    ]
    for batch in batches:
        drain_and_simulate_crash(
            live.brand_dashboard(
                warehouse, arrive(schemas.RAW_POSTS, *batch), TODAY, AVAILABLE_NOW
            )
        )
    assert rows(warehouse.live_dashboard.read()) == [("ACME", 0.5, 3, 0.75, 0.0)]
    assert warehouse.live_brand_days.partitions() == {june(23), TODAY}


def test_post_reenters_top_n_only_with_higher_value(warehouse, arrive):
    steps = [
        ({"a": 5, "b": 4, "c": 3}, [(1, "a", 5), (2, "b", 4)]),
        ({"a": 1, "c": 9, "b": 4}, [(1, "c", 9), (2, "a", 5)]),
    ]
    for likes, expected_leaders in steps:
        messages = (
            make_message(0, payload(post_id, likes=count))
            for post_id, count in likes.items()
        )
        drain_and_simulate_crash(
            live.viral_leaders(
                warehouse, arrive(schemas.POST_MESSAGES, *messages), 2, AVAILABLE_NOW
            )
        )
        assert (
            rows(warehouse.viral_leaders.read().drop("brand_name")) == expected_leaders
        )


def test_stream_flags_anomalies_against_static_baselines(spark, warehouse, arrive):
    baselines_df = sentiment_baselines(
        make_staged_df(spark, [post(score=score) for score in (-0.1, 0.0, 0.1)])
    )
    batches = [
        [make_message(1, payload(score=0.3)), make_message(2, payload(score=0.29))],
        [
            make_message(3, payload(score=-0.9)),
            make_message(4, payload(brand="Unknown", score=0.9)),
        ],
    ]
    for batch in batches:
        drain_and_simulate_crash(
            live.sentiment_anomalies(
                warehouse,
                arrive(schemas.POST_MESSAGES, *batch),
                baselines_df,
                AVAILABLE_NOW,
            )
        )
    anomalies = rows(warehouse.live_anomalies.read(), "message_id", "anomaly_type")
    assert anomalies == [(1, "positive_spike"), (3, "negative_spike")]


def test_stream_join_creates_action_items_in_any_arrival_order(
    spark, warehouse, arrive
):
    urgent = make_insight(response_priority="high")
    non_urgent = make_insight(requires_response="true")
    batches = [
        (
            [make_analysis_post(1), make_analysis_post(3)],
            [make_reply(20, 2, urgent), make_reply(31, 3, urgent)],
        ),
        (
            [make_analysis_post(2)],
            [
                make_reply(9, 1, non_urgent),
                make_reply(10, 1, urgent),
                make_reply(30, 3, urgent),
                make_reply(40, 4, urgent),
            ],
        ),
    ]
    for posts, replies in batches:
        streams = arrive(schemas.ANALYSIS_POSTS, *posts), arrive(
            schemas.MODEL_REPLIES, *replies
        )
        drain_and_simulate_crash(live.action_items(warehouse, *streams, AVAILABLE_NOW))
    assert rows(warehouse.live_action_items.read(), "post_seq", "reply_id") == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]
    assert set(values(warehouse.live_action_items.read(), "text")) == {"a post"}
    state_df = spark.read.format("statestore").load(
        warehouse.checkpoint("action_items")
    )
    assert "text" not in state_df.schema.simpleString()


def test_attempts_stall_on_timeout_and_clear_if_ended_by_deadline(warehouse, arrive):
    deadline = NOON + timedelta(hours=1)

    def get_stalled_ids():
        return values(warehouse.stalled_attempts.read(), "execution_id")

    start_events = [
        make_log_entry("on time", "RUNNING"),
        make_log_entry("slow", "RUNNING"),
        make_log_entry("young", "RUNNING", start_time=deadline),
    ]
    drain_and_simulate_crash(
        live.stalled_runs(
            warehouse,
            arrive(schemas.EXECUTION_LOG, *start_events),
            deadline,
            cadence=AVAILABLE_NOW,
        )
    )
    assert get_stalled_ids() == ["on time", "slow"]
    end_events = [
        make_log_entry("on time", "FAILED", end_time=deadline),
        make_log_entry("slow", None, end_time=deadline + timedelta.resolution),
    ]
    drain_and_simulate_crash(
        live.stalled_runs(
            warehouse,
            arrive(schemas.EXECUTION_LOG, *end_events),
            deadline,
            cadence=AVAILABLE_NOW,
        )
    )
    assert get_stalled_ids() == ["slow"]
    live.report_stalled_attempts(warehouse, deadline + timedelta(hours=1))
    assert get_stalled_ids() == ["slow", "young"]


def test_running_stream_reports_stall_without_new_log_entries(
    warehouse, arrive, monkeypatch
):
    log_stream = arrive(
        schemas.EXECUTION_LOG, make_log_entry("hung", "RUNNING", start_time=utc_now())
    )
    query = live.stalled_runs(warehouse, log_stream, cadence="200 milliseconds")

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not query.lastProgress or query.lastProgress["batchId"] < batch_id:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)

    try:
        await_batch(0)
        assert warehouse.stalled_attempts.rows_written == 0
        monkeypatch.setattr(live, "utc_now", lambda: utc_now() + timedelta(hours=2))
        await_batch(query.lastProgress["batchId"] + 2)
    finally:
        query.stop()
    assert warehouse.stalled_attempts.rows_written > 0


def test_stream_cleans_up_scratch_tables_after_each_batch(spark, warehouse, arrive):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    for message_id in range(2):
        message_stream = arrive(
            schemas.POST_MESSAGES, make_message(message_id, payload())
        )
        live.hourly_sentiment(
            warehouse, message_stream, AVAILABLE_NOW
        ).awaitTermination()
    assert set(scratch_dir.iterdir()) == paths_before


def test_messages_reach_marts_exactly_once_and_late_post_updates_trend(
    warehouse, arrive
):
    batches = [
        [make_message(1, payload("a", score=0.5)), make_message(2, "cut {")],
        [
            make_message(3, payload("b", score=0.9), datetime(2024, 6, 1)),
            make_message(4, payload(text=None)),
        ],
    ]
    for batch in batches:
        message_stream = arrive(schemas.POST_MESSAGES, *batch)
        drain_and_simulate_crash(
            ingestion.queue_to_warehouse(warehouse, message_stream, AVAILABLE_NOW)
        )
    daily_rows = rows(
        warehouse.daily_sentiment.read(),
        "date_key",
        "total_mentions",
        "sentiment_trend",
    )
    assert daily_rows == [(june(1), 1, "stable"), (TODAY, 1, "declining")]
    assert values(warehouse.rankings.read([TODAY]), "rank_change") == [0]
    assert values(warehouse.quality_metrics.read(), "total_records") == [1, 1]
    table_names = "raw_posts", "scored_posts", "dead_letters", "staging_rejects"
    assert [getattr(warehouse, name).read().count() for name in table_names] == [
        3,
        3,
        1,
        1,
    ]


def test_kafka_records_become_messages_with_distinct_ordered_ids(spark):
    sent_at = NOON.replace(tzinfo=UTC)
    kafka_df = spark.createDataFrame(
        [
            (b"k", "é".encode(), partition, offset, sent_at)
            for offset in (0, 1)
            for partition in (0, 1)
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages = messages_from_kafka(kafka_df).collect()
    ids = [row.message_id for row in messages]
    assert ids == sorted(set(ids))
    assert {tuple(row)[1:] for row in messages} == {("k", "é", NOON)}

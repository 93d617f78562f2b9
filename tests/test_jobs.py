"""Tests that batch jobs modify only the expected data and are idempotent."""

import shutil
from datetime import date, datetime, timedelta

import pytest

from earshot import schemas
from earshot.jobs import marts, masters, monitoring, posts, refresh, retention
from earshot.jobs.runs import Clock, RunLog
from earshot.jobs.sql_access import publish_tables, run_sql
from earshot.operators import quality
from earshot.operators.marts import daily_brand_sentiment
from earshot.operators.masters import prepend_standard_platforms
from earshot.operators.retention import retain_execution_log, retain_raw_posts
from earshot.sources.table import Table
from earshot.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    TODAY,
    assert_same_rows,
    list_data_files,
    make_df,
    june,
    make_brand_master_df,
    make_message,
    payload,
    post,
    make_raw_df,
    rows,
    make_staged_df,
    values,
)

LATER = NOON + timedelta(hours=1)


def test_restaging_a_date_moves_repaired_rows_out_of_quarantine(spark, warehouse):
    initial_posts = [
        post("old", ingestion_date=june(1), location="Town, Land"),
        post("broken", platform=None),
    ]
    posts.load_staging(warehouse, make_raw_df(spark, initial_posts))
    assert rows(warehouse.staging_rejects.read(), "id", "reject_reason") == [
        ("broken", "null_platform")
    ]

    posts.load_staging(warehouse, make_raw_df(spark, [post("broken")]))
    staged_df = warehouse.staged_posts.read()
    assert rows(staged_df, "post_id", "city") == [("broken", None), ("old", "Town")]
    assert staged_df.filter("created_at IS NULL OR updated_at IS NULL").isEmpty()
    assert warehouse.staging_rejects.read().isEmpty()


def test_daily_load_overwrites_one_partition_and_drops_it_when_empty(spark, warehouse):
    mart = warehouse.daily_sentiment
    scores = {1: 0.9, 5: 0.1, 6: 0.0}
    history = [
        post(score=score, ingestion_date=june(day)) for day, score in scores.items()
    ]
    marts.load_daily_sentiment(warehouse, make_staged_df(spark, history))

    today_df = make_staged_df(spark, [post(score=0.5), post(brand="New")])
    marts.load_daily_brand_metrics(warehouse, today_df, june(6))
    files_before = list_data_files(mart.path)
    for _ in range(2):
        report = marts.load_daily_brand_metrics(warehouse, today_df, TODAY)
    assert report == "Daily brand metrics loaded successfully for 2024-06-30"
    assert mart.partitions() == {
        june(1),
        june(5),
        TODAY,
    } and files_before <= list_data_files(mart.path)
    trends = rows(mart.read([TODAY]), "brand_name", "sentiment_trend")
    assert trends == [("ACME", "improving"), ("NEW", "stable")]


def test_backfill_recomputes_its_partition_and_the_next_trend(spark, warehouse):
    history = [post(score=day / 100, ingestion_date=june(day)) for day in (1, 10, 20)]
    posts.load_staging(warehouse, make_raw_df(spark, history))
    assert marts.refresh_daily_metrics(warehouse) == {june(1), june(10), june(20)}

    posts.load_staging(
        warehouse, make_raw_df(spark, [post(score=0.9, ingestion_date=june(5))])
    )
    assert marts.refresh_daily_metrics(warehouse) == {june(5), june(10)}
    assert marts.refresh_daily_metrics(warehouse) == set()
    assert_same_rows(
        rows(warehouse.daily_sentiment.read().drop("created_at")),
        rows(daily_brand_sentiment(warehouse.staged_posts.read())),
    )


def test_message_merge_keeps_latest_version_and_is_idempotent(
    spark, warehouse, any_size
):
    table = warehouse.current_posts
    existing_posts = [
        post("tied"),
        post("newer", processing_timestamp=LATER),
        post("untimed", processing_timestamp=None),
    ]
    posts.merge_posts(table, make_raw_df(spark, existing_posts * 2))
    ids = ["tied", "tied", "newer", "untimed", "unseen"]
    messages = [
        make_message(i, payload(post_id, text=f"message {i}"))
        for i, post_id in enumerate(ids)
    ]
    messages_df = make_df(
        spark, schemas.POST_MESSAGES, [*messages, make_message(9, "{")]
    )

    posts.merge_post_messages(warehouse, messages_df)
    files_before = list_data_files(table.path)
    posts.merge_post_messages(warehouse, messages_df)
    assert rows(table.read(), "id", "text") == [
        ("newer", "a post"),
        ("tied", "message 1"),
        ("unseen", "message 4"),
        ("untimed", "message 3"),
    ]
    assert list_data_files(table.path) == files_before
    assert values(warehouse.dead_letters.read(), "message_id") == [9]


def test_cdc_applies_latest_recognized_action_per_id(spark, warehouse):
    replica = warehouse.replica_posts
    replica.append(
        make_raw_df(
            spark, [post(post_id) for post_id in ("updated", "deleted", "same")] * 2
        )
    )
    change_log = [
        ("DELETE", post("updated")),
        ("INSERT", post("updated", text="new", ingestion_date=june(1))),
        ("INSERT", post("deleted")),
        ("DELETE", post("deleted")),
        ("DELETE", post("unknown")),
        ("delete", post("same")),
    ]
    records = [
        {"change_id": i, "change_action": action, **row}
        for i, (action, row) in enumerate(change_log)
    ]
    for _ in range(2):
        posts.apply_post_changes(replica, make_df(spark, schemas.POST_CHANGES, records))
    assert rows(replica.read(), "id", "text") == [("same", "a post")] * 2 + [
        ("updated", "new")
    ]


def test_brand_merge_preserves_ids_and_timestamps_only_changed_rows(spark, warehouse):
    warehouse.brands.append(
        make_brand_master_df(
            spark, "Acme", " ACME", "Same", industry=["Old", "Toys", "Food"]
        )
    )
    feed_entries = [
        ("Zeta", None),
        ("acme", "Early"),
        ("acme ", "Toys"),
        ("same", None),
        (" Beta ", "Air"),
    ]
    feed_entries += [(None, None), (" ", None), ("x" * 101, None)]
    records = [
        {"feed_id": i, "brand_name": name, "industry": industry}
        for i, (name, industry) in enumerate(feed_entries)
    ]
    feed_df = make_df(spark, schemas.BRAND_FEED, records)

    masters.load_brand_master(warehouse, feed_df, NOON)
    rerun_df = masters.load_brand_master(warehouse, feed_df, LATER)
    assert set(values(rerun_df, "merge_action")) == {"unchanged"}
    assert rows(
        warehouse.brands.read().drop("company_size", "headquarters_country")
    ) == [
        (1, "Acme", "Toys", None, None, NOON),
        (2, " ACME", "Toys", None, None, None),
        (3, "Same", "Food", None, None, None),
        (4, "Zeta", None, True, NOON, NOON),
        (5, "Beta", "Air", True, NOON, NOON),
    ]
    assert values(warehouse.brand_rejects.read(), "reject_reason") == [
        "empty_name",
        "null_name",
        "too_long",
    ]


def test_platform_load_assigns_ids_in_name_order_and_is_idempotent(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        [post(platform=name) for name in ("Zed ", "zed", "ant", " ", None, "x" * 51)],
    )
    for now in (NOON, LATER):
        masters.load_platform_master(warehouse, raw_df, now)
    assert rows(warehouse.platforms.read()) == [
        (1, "ant", None, True, NOON),
        (2, "zed", None, True, NOON),
    ]


def test_raw_purge_keeps_cutoff_date_and_deletes_expired_files(spark, warehouse):
    ingestion_dates = {
        "expired": date(2024, 3, 31),
        "boundary": date(2024, 4, 1),
        "undated": None,
    }
    raw_df = make_raw_df(
        spark,
        [post(post_id, ingestion_date=day) for post_id, day in ingestion_dates.items()],
    )
    warehouse.raw_posts.append(raw_df)
    retained_files = {
        file
        for file in list_data_files(warehouse.raw_posts.path)
        if "03-31" not in file.parent.name
    }
    for _ in range(2):
        retention.purge_raw_posts(warehouse, TODAY)
    assert values(spark.read.parquet(warehouse.raw_posts.path), "id") == [
        "boundary",
        "undated",
    ]
    assert values(retain_raw_posts(raw_df, TODAY), "id") == ["boundary", "undated"]
    assert retained_files <= list_data_files(warehouse.raw_posts.path)


def test_log_purge_retains_one_calendar_year_to_the_microsecond(spark, warehouse):
    now = datetime(2024, 2, 29, 3)
    cutoff = datetime(2023, 2, 28, 3)
    timestamps = {
        "old": datetime(2022, 1, 1),
        "just": cutoff - timedelta.resolution,
        "at": cutoff,
        "null": None,
    }
    log_df = make_df(
        spark,
        schemas.EXECUTION_LOG,
        [
            {"execution_id": execution_id, "created_at": ts}
            for execution_id, ts in timestamps.items()
        ],
    )
    warehouse.execution_log.append(log_df)
    for _ in range(2):
        retention.purge_execution_log(warehouse, now)
    assert values(warehouse.execution_log.read(), "execution_id") == ["at", "null"]
    assert values(retain_execution_log(log_df, now), "execution_id") == ["at", "null"]


def test_failed_refresh_is_logged_and_resumes_unfinished_jobs(
    spark, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    warehouse.raw_posts.append(
        make_raw_df(
            spark, [post("a", score=0.5), post("b", score=None), post(text=None)]
        )
    )
    warehouse.brands.append(make_brand_master_df(spark, "Acme"))
    run_log = RunLog(warehouse, TODAY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(marts, "load_viral_content", raise_disk_full)
        refresh.refresh_warehouse(warehouse, TODAY)
    failed_jobs = rows(
        run_log.executions().filter("status = 'FAILED'"), "job_name", "error_message"
    )
    assert failed_jobs == [("viral_content", "OSError: disk full")]
    assert warehouse.rankings.is_new()

    staged_files = list_data_files(warehouse.staged_posts.path)
    refresh.refresh_warehouse(warehouse, TODAY)
    assert list_data_files(warehouse.staged_posts.path) == staged_files
    assert set(run_log.finished()) == set(refresh.refreshed_tables(warehouse))
    assert rows(
        run_log.executions().filter("attempts > 1"), "job_name", "records_processed"
    ) == [("viral_content", 2)]
    assert values(warehouse.quality_outbox.read(), "alert_date") == [TODAY]
    assert rows(
        spark.sql("SELECT sentiment_label FROM vw_brand_sentiment_summary")
    ) == [("Very Positive",)]
    assert all(
        spark.table(view).count() for view in refresh.publish_views(warehouse, TODAY)
    )


def test_incremental_refresh_reads_earlier_partitions_without_rewriting_them(
    spark, warehouse
):
    history_df = make_raw_df(spark, [post(score=0.9, ingestion_date=june(1))])
    posts.load_staging(warehouse, history_df)
    marts.load_daily_sentiment(warehouse, warehouse.staged_posts.read())
    history_files = list_data_files(warehouse.staged_posts.path) | list_data_files(
        warehouse.daily_sentiment.path
    )

    raw_df = history_df.unionByName(make_raw_df(spark, [post("new", score=0.1)]))
    refresh.refresh_warehouse(warehouse, TODAY, raw_df, since=TODAY)
    assert all(file.exists() for file in history_files)
    trends = rows(warehouse.daily_sentiment.read(), "date_key", "sentiment_trend")
    assert trends == [(june(1), "stable"), (TODAY, "declining")]

    # Rerunning staging invalidates the finished status of the downstream marts.
    extended_df = raw_df.unionByName(make_raw_df(spark, [post("newer")]))
    refresh.refresh_warehouse(
        warehouse, TODAY, extended_df, layers=[refresh.STAGING], resume=False
    )
    refresh.refresh_warehouse(warehouse, TODAY, extended_df)
    assert values(warehouse.daily_sentiment.read([TODAY]), "total_mentions") == [2]


def make_post_on_day(post_id, day, **fields):
    return post(
        post_id,
        ingestion_date=june(day),
        **{"timestamp": datetime(2024, 6, day), **fields},
    )


INITIAL_POSTS = [
    make_post_on_day("far", 2),
    make_post_on_day("deleted", 5, brand="Gone"),
    make_post_on_day("misdated", 10, timestamp=datetime(1970, 1, 1), score=0.1),
    make_post_on_day("spoiled", 11, score=0.9, location="Town"),
    make_post_on_day("rival", 11, brand="Rival", score=1.0, likes=9),
    make_post_on_day("after", 12, score=0.5),
    make_post_on_day("late", 13, timestamp=datetime(2024, 6, 10)),
]
CORRECTIONS = {
    "deleted": None,
    "rival": None,
    "misdated": make_post_on_day("misdated", 10, score=0.1),
    "spoiled": make_post_on_day("spoiled", 11, text=None),
}
CORRECTED_POSTS = [
    kept
    for original in INITIAL_POSTS
    if (kept := CORRECTIONS.get(original["id"], original))
]


def collect_warehouse_rows(warehouse):
    tables = refresh.refreshed_tables(warehouse)
    return {
        name: rows(table.read().drop("created_at", "updated_at"))
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def freshly_loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("fresh")))
    refresh.refresh_warehouse(warehouse, TODAY, make_raw_df(spark, CORRECTED_POSTS))
    return collect_warehouse_rows(warehouse)


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    warehouse.raw_posts.append(make_raw_df(spark, INITIAL_POSTS))
    refresh.refresh_warehouse(warehouse, TODAY)
    return warehouse.root


@pytest.fixture
def loaded(loaded_once, warehouse):
    shutil.copytree(loaded_once, warehouse.root)
    return warehouse


def list_partition_files(warehouse, day):
    tables = refresh.refreshed_tables(warehouse).values()
    return {
        file
        for table in tables
        for file in list_data_files(table.path)
        if str(day) in file.parent.name
    }


@pytest.mark.parametrize("since", [None, june(5)])
def test_reload_matches_fresh_load(spark, loaded, freshly_loaded, since):
    unaffected_files = list_partition_files(loaded, june(2))
    loaded.raw_posts.replace_all(make_raw_df(spark, CORRECTED_POSTS))
    refresh.refresh_warehouse(loaded, TODAY, since=since, resume=False)
    assert collect_warehouse_rows(loaded) == freshly_loaded
    record_counts = dict(
        rows(RunLog(loaded, TODAY).executions(), "job_name", "records_processed")
    )
    assert record_counts["score_raw_posts"] == len(CORRECTED_POSTS) - (
        since is not None
    )
    assert since is None or list_partition_files(loaded, june(2)) == unaffected_files


def test_interrupted_restatement_completes_on_retry_and_is_idempotent(
    spark, loaded, freshly_loaded, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    records = [
        {
            "change_id": i,
            "change_action": "INSERT" if new_post else "DELETE",
            **(new_post or {"id": post_id}),
        }
        for i, (post_id, new_post) in enumerate(CORRECTIONS.items())
    ]
    changes_df = make_df(spark, schemas.POST_CHANGES, records)
    unaffected_files = list_partition_files(loaded, june(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(posts, "load_staging", raise_disk_full)
        refresh.restate_warehouse(loaded, changes_df, TODAY)
    refresh.restate_warehouse(loaded, changes_df, TODAY)
    assert (
        collect_warehouse_rows(loaded) == freshly_loaded
        and list_partition_files(loaded, june(2)) == unaffected_files
    )

    restated_files = list_partition_files(loaded, june(10))
    refresh.restate_warehouse(loaded, changes_df, TODAY)
    assert list_partition_files(loaded, june(10)) == restated_files


def test_refresh_preserves_staged_history_for_purged_dates(loaded):
    assert retention.purge_raw_posts(loaded, TODAY, days=26) == 1
    refresh.refresh_warehouse(loaded, TODAY, layers=[refresh.STAGING], resume=False)
    assert loaded.staged_posts.read().count() == len(INITIAL_POSTS)


def test_sql_can_query_all_tables_alongside_views(spark, loaded):
    join_query = "SELECT count(*) FROM brand_rankings JOIN vw_brand_sentiment_trends USING (brand_name)"
    assert run_sql(loaded, TODAY, join_query).first()[0] > 0
    table_names = publish_tables(loaded)
    assert {
        *refresh.refreshed_tables(loaded),
        "staging_platforms",
        "execution_log",
    } <= set(table_names)
    assert spark.table("staging_social_posts").count() == len(INITIAL_POSTS)


def test_rechecking_a_layer_preserves_quality_metrics_of_other_layers(spark, warehouse):
    valid_df = make_raw_df(spark, [post()])
    unscored_df = make_raw_df(spark, [make_post_on_day("a", 1, score=None)])
    layers = {
        quality.RAW_TABLE: unscored_df,
        quality.STAGING_TABLE: make_staged_df(spark, [post()]),
    }
    monitoring.run_quality_checks(warehouse, layers, TODAY)
    assert warehouse.quality_outbox.read().isEmpty()
    null_date_df = make_raw_df(spark, [post(ingestion_date=None)])
    monitoring.run_quality_checks(
        warehouse, {quality.RAW_TABLE: valid_df.union(null_date_df)}, TODAY
    )
    assert rows(
        warehouse.quality_metrics.read(), "check_date", "table_name", "quality_status"
    ) == [
        (TODAY, quality.RAW_TABLE, "FAIL"),
        (TODAY, quality.STAGING_TABLE, "PASS"),
    ]
    assert values(warehouse.quality_outbox.read(), "alert_date") == [TODAY]


def test_platform_list_is_upserted_into_platforms_derived_from_posts(spark, warehouse):
    masters.load_platform_master(
        warehouse, make_raw_df(spark, [post(platform="Reddit")]), NOON
    )
    entries = [(" Zed", "blog"), ("zed", "chat"), (" ", "none"), ("TIKTOK", None)]
    records = [
        {"position": -i, "platform_name": name, "platform_type": platform_type}
        for i, (name, platform_type) in enumerate(reversed(entries))
    ]
    platform_list_df = prepend_standard_platforms(
        spark, make_df(spark, schemas.PLATFORM_LIST, records)
    )
    masters.load_platform_types(warehouse, platform_list_df, LATER)
    rerun_df = masters.load_platform_types(
        warehouse, platform_list_df, LATER + timedelta(days=1)
    )
    assert set(values(rerun_df, "merge_action")) == {"unchanged"}
    platform_rows = rows(warehouse.platforms.read())
    assert platform_rows[0] == (1, "reddit", "forum", True, NOON)
    assert platform_rows[-2:] == [
        (7, "zed", "chat", True, LATER),
        (8, "tiktok", None, True, LATER),
    ]


def test_interrupted_replay_loads_each_repaired_post_exactly_once(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    # Synthetic messages with intentionally malformed payloads.
    malformed_df = make_df(
        spark, schemas.POST_MESSAGES, [make_message(i, "{") for i in (1, 2, 3)]
    )
    posts.merge_post_messages(warehouse, malformed_df)
    repairs = [(1, "replay", "{"), (1, "replay", '{"id": "a"}'), (1, "discard", None)]
    repairs += [
        (2, "REPLAY", '{"id": "b"}'),
        (9, "replay", '{"id": "c"}'),
        (2, "discard", None),
    ]
    columns = schemas.MESSAGE_REPAIRS.names
    records = [
        dict(zip(columns, (i, *repair, LATER))) for i, repair in enumerate(repairs)
    ]
    partial_df, full_df = (
        make_df(spark, schemas.MESSAGE_REPAIRS, batch)
        for batch in (records[:-1], records)
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", raise_interrupted)
        posts.replay_dead_letters(warehouse, partial_df)
    assert [
        posts.replay_dead_letters(warehouse, df)
        for df in (partial_df, full_df, full_df)
    ] == [1, 1, 0]
    assert rows(warehouse.raw_posts.read(), "id", "processing_timestamp") == [
        ("a", LATER)
    ]
    dead_letters_df = warehouse.dead_letters.read()
    assert rows(
        dead_letters_df, "message_id", "payload", "letter_status", "repairs"
    ) == [
        (1, "{", "replayed", 2),
        (2, "{", "discarded", 2),
        (3, "{", "open", 0),
    ]


class FakeClock(Clock):
    moment = NOON + timedelta(minutes=1)

    def now(self):
        return self.moment

    def wait(self, delay):
        self.moment += delay


def test_failed_job_is_retried_logs_full_error_and_does_not_block_others(warehouse):
    error_message = "x" * 9000 + "root cause"
    attempt_outcomes = iter([False, True])

    def failing_job():
        raise OSError(error_message)

    run_log = RunLog(warehouse, clock=FakeClock())
    jobs = {
        "sound": lambda: 7,
        "flaky": lambda: 3 if next(attempt_outcomes) else failing_job(),
        "broken": failing_job,
    }
    assert list(run_log.run_independently(jobs)) == ["broken"]
    assert rows(
        run_log.executions(),
        "job_name",
        "attempts",
        "records_processed",
        "error_message",
    ) == [
        ("broken", 2, 0, f"OSError: {error_message}"),
        ("flaky", 2, 3, None),
        ("sound", 1, 7, None),
    ]
    polls = rows(
        warehouse.failure_outbox.read().selectExpr("minute(poll_time)", "failed_runs")
    )
    assert polls == [(5, 2), (10, 2), (15, 1)]

"""Tests for insights, model calls, exports and the daily workflow. Models and replies are fakes."""

import json
import time
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest

from earshot import schemas
from earshot.enrichment import insights, reports, triage
from earshot.enrichment.calls import executive_reports
from earshot.enrichment.hosted import hosted_model
from earshot.enrichment.prompts import build_instructions
from earshot.jobs import analysis
from earshot.jobs.model_calls import collect_replies
from earshot.sources.exports import read_insights
from earshot.sources.table import Table
from tests.support import (
    NOON,
    TODAY,
    make_analysis_post,
    list_data_files,
    make_df,
    make_insight,
    june,
    make_brand_master_df,
    post,
    make_raw_df,
    make_reply,
    rows,
    values,
)


def analyze(spark, posts, replies):
    input_dfs = make_df(spark, schemas.ANALYSIS_POSTS, posts), make_df(
        spark, schemas.MODEL_REPLIES, replies
    )
    return insights.batch_analyze(*input_dfs, ["Acme"], NOON)


def make_recording_model(calls_dir: Path, pause: float = 0.0):
    """Return a factory for a fake model that records each call to a file.

    The model raises on the text "fail" and returns a high-priority insight otherwise.
    """
    calls_dir.mkdir()
    reply = json.dumps(
        make_insight("negative", -1.0, response_priority="high", topics=["price"])
    )

    def call_model(instructions, text):
        start_time = time.time()
        time.sleep(pause)
        (calls_dir / uuid4().hex).write_text(
            json.dumps([text, start_time, time.time()])
        )
        if text == "fail":
            raise ConnectionError("refused")
        return reply

    return lambda: call_model


def read_recorded_calls(calls_dir: Path) -> list:
    return [json.loads(file.read_text()) for file in calls_dir.iterdir()]


def test_uses_latest_valid_reply_and_falls_back_to_rules_or_error(spark):
    posts = [
        make_analysis_post(1),
        make_analysis_post(2, "acme is great"),
        make_analysis_post(3, None),
        make_analysis_post(4, None),
    ]
    replies = [
        make_reply(1, 1, make_insight("first")),
        make_reply(2, 1, make_insight("second")),
        make_reply(3, 1, "Sorry."),
        make_reply(4, 2, make_insight("other kind")["sentiment"], "sentiment"),
        make_reply(5, 3, make_insight("textless")),
        make_reply(6, 99, make_insight("stray")),
    ]
    insights_df = insights.with_brand_names(analyze(spark, posts, replies))
    result = rows(
        insights_df,
        "post_seq",
        "source",
        "sentiment_label",
        "brand_names",
        "urgency",
        "error",
    )
    assert result == [
        (1, "model", "second", [], None, None),
        (2, "rules", "positive", ["Acme"], "low", None),
        (3, "model", "textless", [], None, None),
        (4, "error", None, None, None, insights.NO_ANALYSIS_MESSAGE),
    ]


def test_alerts_preview_first_items_in_input_order(spark):
    texts = ["😀" * 101, None, " short", "fourth", "calm"]
    response_fields = [{"requires_response": True}] * 3 + [
        {"response_priority": "high"},
        {"response_priority": "High"},
    ]
    insights_df = analyze(
        spark,
        [make_analysis_post(i, text) for i, text in enumerate(texts)],
        [
            make_reply(i, i, make_insight(**fields))
            for i, fields in enumerate(response_fields)
        ],
    )
    alerts_df = triage.priority_alerts(triage.action_items(insights_df))
    assert rows(alerts_df, "item_number", "item_count", "preview") == [
        (1, 4, "😀" * 100 + "..."),
        (2, 4, None),
        (3, 4, " short..."),
    ]


def test_response_queue_orders_by_priority_urgency_and_followers(spark, any_size):
    levels = ["high", "medium", "low", None, "urgent"]
    items = [
        {
            "post_seq": 5 * p + u,
            "post_id": f"p{5 * p + u}",
            "priority": priority,
            "urgency": urgency,
        }
        for p, priority in enumerate(levels)
        for u, urgency in enumerate(levels)
    ]
    queue_df = triage.response_queue(
        make_df(spark, schemas.ACTION_ITEMS, items),
        make_df(
            spark, schemas.ANALYSIS_POSTS, [make_analysis_post(i) for i in range(25)]
        ),
        make_raw_df(
            spark,
            [post("p24", user_followers=n) for n in (7, 3)]
            + [post("p3", user_followers=-1)],
        ),
    )
    expected = sorted(
        range(25), key=lambda i: (min(i // 5, 3), min(i % 5, 3), i != 24, i)
    )
    assert rows(queue_df, "queue_position", "post_seq") == list(
        enumerate(expected, start=1)
    )
    assert set(rows(queue_df, "brand_name", "followers")) == {("", 0), ("", 7)}


def test_topic_ties_are_broken_by_first_occurrence(spark):
    topics = [["z", "b", "Z"], ["a", "a", "b", "z"]]
    insights_df = analyze(
        spark,
        [
            make_analysis_post(0),
            make_analysis_post(1),
            make_analysis_post(2, None, run_date=june(1)),
        ],
        [
            make_reply(i, i, make_insight(topics=post_topics))
            for i, post_topics in enumerate(topics)
        ],
    )
    assert rows(reports.top_topics(insights_df, 3)) == [
        (1, "z", 2),
        (2, "b", 2),
        (3, "a", 2),
    ]
    digest = rows(
        reports.summary_digest(insights_df),
        "run_date",
        "total_posts",
        "brands",
        "common_topics",
    )
    assert digest == [(june(1), 1, [], []), (TODAY, 2, [], ["z", "b", "a", "Z"])]


def test_exports_round_trip_as_json_lines_and_json_array(spark, warehouse):
    texts = ['Acme "quoted"\r\nnext\N{LINE SEPARATOR}line \\ 😀', "", None]
    insights_df = analyze(
        spark, [make_analysis_post(*pair) for pair in enumerate(texts)], []
    )
    expected = rows(insights.nest_insights(insights_df))
    path = warehouse.insight_exports.path
    for _ in range(2):
        analysis.export_insights(warehouse, insights_df)
    assert rows(read_insights(spark, path)) == expected

    lines = [
        line
        for file in list_data_files(path)
        for line in file.read_bytes().splitlines()
    ]
    array_file = Path(path, "run_date=2024-06-01", "part-00000.json")
    array_file.parent.mkdir()
    array_file.write_text(
        "\n" + json.dumps([json.loads(line) for line in lines], indent=2)
    )
    assert rows(read_insights(spark, path, [TODAY])) == expected
    assert rows(read_insights(spark, path, [june(1)])) == [
        (row[0], june(1), *row[2:]) for row in expected
    ]
    assert read_insights(spark, str(array_file)).count() == len(texts)


def test_interrupted_collection_resumes_with_only_unprocessed_posts(
    spark, warehouse, tmp_path, monkeypatch
):
    texts = [f"post {n}" for n in range(20)] + ["fail"]
    posts_df = make_df(
        spark,
        schemas.ANALYSIS_POSTS,
        [make_analysis_post(*pair) for pair in enumerate([*texts, None])],
    )
    model = make_recording_model(tmp_path / "calls")
    table = warehouse.model_replies
    original_append = Table.append

    def append_then_interrupt(self, outcomes):
        original_append(self, outcomes)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_interrupt)
        collect_replies(table, posts_df, model, posts_per_commit=8)
    committed_count = table.read().count()
    assert 0 < committed_count < len(texts)
    assert collect_replies(table, posts_df, model) == len(texts) - committed_count
    assert sorted(
        call[0] for call in read_recorded_calls(tmp_path / "calls")
    ) == sorted(texts)

    assert collect_replies(table, posts_df, model, max_attempts=2) == 1
    outcomes = rows(table.read(), "reply_id", "post_seq", "call_error")
    assert len({outcome[0] for outcome in outcomes}) == len(texts) + 1
    assert outcomes[-1][1:] == (20, "ConnectionError('refused')")


def test_prompt_includes_only_mentioned_brands_from_large_brand_master(
    spark, warehouse
):
    brand_master_df = make_brand_master_df(
        spark, *(f"Brand{number}x" for number in range(5000))
    )
    posts = [
        make_analysis_post(1, "brand4999x beats BRAND7X"),
        make_analysis_post(2, "no brand"),
    ]
    posts_df = make_df(spark, schemas.ANALYSIS_POSTS, posts)
    collect_replies(
        warehouse.model_replies,
        posts_df,
        lambda: lambda prompt, _: prompt,
        brands=brand_master_df,
    )
    (_, hinted_prompt), (_, base_prompt) = rows(
        warehouse.model_replies.read(), "post_seq", "reply"
    )
    assert hinted_prompt.endswith(
        '["Brand7x","Brand4999x"]'
    ) and base_prompt == build_instructions("insights")


def test_read_insights_prunes_partitions_by_run_date(spark, warehouse):
    posts = [make_analysis_post(1, run_date=june(1)), make_analysis_post(2)]
    analysis.export_insights(warehouse, analyze(spark, posts, []))
    path = warehouse.insight_exports.path
    (file,) = read_insights(spark, path, [TODAY]).inputFiles()
    assert str(TODAY) in file and read_insights(spark, path, [june(2)]).isEmpty()


def test_model_calls_respect_concurrency_limit(spark, warehouse, tmp_path):
    posts_df = make_df(
        spark, schemas.ANALYSIS_POSTS, [make_analysis_post(n) for n in range(40)]
    )
    model = make_recording_model(tmp_path / "calls", pause=0.1)
    collect_replies(warehouse.model_replies, posts_df, model, max_concurrent_calls=3)
    calls = read_recorded_calls(tmp_path / "calls")
    assert len(calls) == 40
    assert (
        max(sum(start <= call[1] < end for _, start, end in calls) for call in calls)
        <= 3
    )


def test_model_initialization_error_fails_job_without_writing_replies(spark, warehouse):
    def failing_model_factory():
        raise PermissionError("no credentials")

    with pytest.raises(Exception, match="no credentials"):
        collect_replies(
            warehouse.model_replies,
            make_df(spark, schemas.ANALYSIS_POSTS, [make_analysis_post(1)]),
            failing_model_factory,
        )
    assert warehouse.model_replies.is_new()


def test_hosted_model_sends_full_text_and_rejects_truncated_reply():
    requests = []

    def create(**request):
        requests.append(request)
        blocks = [
            SimpleNamespace(type="other"),
            SimpleNamespace(type="text", text="{}"),
        ]
        return SimpleNamespace(
            stop_reason="end_turn" if len(requests) == 1 else "max_tokens",
            content=blocks,
        )

    client = SimpleNamespace(messages=SimpleNamespace(create=create))
    call_model = hosted_model("some-model", open_client=lambda max_retries: client)()
    assert call_model("rules", "x" * 20_000) == "{}"
    assert (requests[0]["model"], requests[0]["system"]) == ("some-model", "rules")
    assert requests[0]["messages"] == [{"role": "user", "content": "x" * 20_000}]
    with pytest.raises(RuntimeError, match="max_tokens"):
        call_model("rules", "again")


def test_instructions_include_all_schema_fields_and_known_brands():
    instructions = build_instructions("insights", ["Crème & Co"])
    fields = [*schemas.SENTIMENT.names, *schemas.MENTION.names, *schemas.FINDINGS.names]
    assert all(f'"{name}"' in instructions for name in [*fields, "Crème & Co"])


def test_report_falls_back_to_template_on_model_failure(spark):
    def call_model(instructions, metrics_text):
        if "2024-06-01" in metrics_text:
            raise TimeoutError
        return f"All is well.\n{metrics_text}"

    posts = [
        make_analysis_post(1, "acme is bad", run_date=june(1)),
        make_analysis_post(2),
    ]
    digest_df = reports.summary_digest(analyze(spark, posts, []))
    fallback_row, model_row = sorted(
        executive_reports(digest_df, lambda: call_model).collect()
    )
    assert (fallback_row.source, fallback_row.call_error, model_row.source) == (
        "rules",
        "TimeoutError()",
        "model",
    )
    assert (
        "mood is negative" in fallback_row.report
        and "Brands: Acme" in fallback_row.report
    )
    assert "Posts: 1" in model_row.report


def test_daily_run_selects_analysis_type_and_overwrites_only_requested_dates(
    spark, warehouse, tmp_path
):
    records = [
        make_analysis_post(1, "great", run_date=june(1)),
        make_analysis_post(2, "great"),
        make_analysis_post(3, "fail"),
    ]
    posts_df = make_df(spark, schemas.ANALYSIS_POSTS, records)
    reports_df = analysis.run_daily_analysis(
        warehouse, posts_df, model=make_recording_model(tmp_path / "calls")
    )
    assert rows(reports_df, "run_date", "high_priority", "summary") == [
        (june(1), 1, "Analyzed 1 posts using AI Analysis"),
        (TODAY, 1, "Analyzed 2 posts using AI Analysis"),
    ]
    assert None not in values(reports_df, "generated_at")
    assert values(warehouse.priority_outbox.read(), "post_id") == ["p1", "p2"]
    assert "Leading topics: price" in warehouse.digests.read([TODAY]).first().value

    analysis.run_daily_analysis(warehouse, posts_df, [TODAY])
    assert rows(
        warehouse.run_reports.read(), "run_date", "analysis_type", "positive"
    ) == [
        (june(1), "AI Analysis", 0),
        (TODAY, "Basic Analysis", 1),
    ]
    assert values(warehouse.keyword_exports.read(), "post_seq") == [2, 3]
    assert values(warehouse.action_item_exports.read(), "post_id") == ["p1"]
    assert values(warehouse.priority_outbox.read(), "post_id") == ["p1"]

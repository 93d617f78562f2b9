"""Tests for physical plan properties that query results alone cannot verify."""

import re

import pytest

from earshot.jobs.posts import load_staging
from earshot.operators.landing import score_raw_posts
from earshot.operators.messages import accepted_posts, decode_post_messages
from earshot.operators.staging import latest_values
from earshot.operators.views import platform_analysis
from earshot.queries import analysis, brands, ingestion, views
from earshot.queries.snapshot import raw_posts, staged_posts
from earshot.sources.readers import Inputs
from earshot.sources.table import Table
from tests.support import TODAY, get_executed_plan, post, make_raw_df


@pytest.fixture
def snapshot(spark, data_root):
    return spark, str(data_root / "sf0.001")


def test_staging_and_scoring_avoid_shuffles_and_python_udfs(snapshot):
    for result_df in (staged_posts(*snapshot), score_raw_posts(raw_posts(*snapshot))):
        assert not re.search("Exchange|Python", get_executed_plan(result_df))


def test_staging_pushes_down_filters_and_prunes_columns(snapshot):
    plan = get_executed_plan(staged_posts(*snapshot).select("post_id"))
    assert "PushedFilters: [IsNotNull(text)" in plan
    assert not re.search("hashtags|likes|subreddit", plan)


def test_view_over_staging_table_prunes_date_partitions(spark, warehouse):
    load_staging(warehouse, make_raw_df(spark, [post()]))
    plan = get_executed_plan(platform_analysis(warehouse.staged_posts.read(), TODAY))
    assert re.search(
        r"PartitionFilters: \[[^]]*processing_date#\d+ >= 2024-06-23", plan
    )
    assert "post_text" not in plan


def test_deduplication_partially_aggregates_before_single_shuffle(snapshot):
    plan = get_executed_plan(ingestion.deduplicate_posts(*snapshot))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


def test_latest_values_does_not_shuffle_post_text(snapshot):
    plan = get_executed_plan(
        latest_values(staged_posts(*snapshot), ["brand_mentioned", "sentiment_score"])
    )
    assert plan.count("Exchange") == 1 and "post_text" not in plan


def test_date_partitioned_posts_are_staged_without_shuffle(
    spark, warehouse, monkeypatch
):
    plans, original_save = {}, Table._save

    def capture_plan_and_save(table, df, *args):
        plans[table.path] = get_executed_plan(df)
        original_save(table, df, *args)

    monkeypatch.setattr(Table, "_save", capture_plan_and_save)
    warehouse.raw_posts.append(make_raw_df(spark, [post()]))
    load_staging(warehouse, warehouse.raw_posts.read(), aligned=True)
    assert "Exchange" in plans[warehouse.raw_posts.path]
    assert "Exchange" not in plans[warehouse.staged_posts.path]


@pytest.mark.parametrize(
    "query",
    [views.top_viral_content, brands.top_brand_authors, analysis.model_sentiment],
)
def test_top_k_queries_apply_window_group_limit_before_shuffle(snapshot, query):
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(query(*snapshot)))


def test_payload_is_parsed_once_for_multiple_fields(snapshot):
    posts_df = accepted_posts(
        decode_post_messages(Inputs(*snapshot).read("post_messages"))
    )
    assert (
        get_executed_plan(posts_df.filter("likes > 0 AND text IS NOT NULL")).count(
            '{"items":['
        )
        == 1
    )


def test_brands_are_matched_in_one_pass_without_shuffle(snapshot):
    plan = get_executed_plan(analysis.rule_brand_mentions(*snapshot))
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|Join", plan)

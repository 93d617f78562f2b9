"""Tests for the signals that explain changes in brand metrics."""

from datetime import timedelta

from earshot.operators import signals
from tests.support import (
    NOON,
    TODAY,
    june,
    make_brand_master_df,
    post,
    make_raw_df,
    rows,
    make_staged_df,
)


def test_sentiment_shift_decomposes_into_tone_and_mix_effects(spark):
    posts = [
        post(score=0.5, ingestion_date=june(23)),
        post(score=1.0),
        post(score=-1.0, platform="forum"),
        post(score=9.0, platform="out of range"),
        post(brand="Newcomer", score=0.5),
    ]
    shift_df = signals.sentiment_shift(make_staged_df(spark, posts), TODAY)
    assert rows(shift_df, "platform", "tone_effect", "mix_effect", "brand_change") == [
        ("forum", 0.0, -0.5, -0.5),
        ("twitter", 0.375, -0.375, -0.5),
    ]


def test_campaigns_require_several_distinct_authors_and_ignore_duplicate_rows(spark):
    copied = [post(f"c{i}", text="copied", user_id=f"u{i % 3}") for i in range(4)]
    repeated = [
        post(f"r{i}", text="repeated", user_id=["u", "v", None][i]) for i in range(3)
    ]
    blank = [post(f"b{i}", text=" ", user_id=f"u{i}") for i in range(3)]
    campaigns_df = signals.copied_post_campaigns(
        make_staged_df(spark, copied * 2 + repeated + blank)
    )
    assert rows(campaigns_df, "post_text", "posts", "authors") == [("copied", 4, 3)]


def test_rising_posts_require_engagement_gain_over_time(spark):
    def make_post_version(post_id, likes, hours):
        return post(
            post_id, likes=likes, processing_timestamp=NOON + timedelta(hours=hours)
        )

    initial_posts = [
        make_post_version(post_id, 5, 0)
        for post_id in ("fast", "slow", "fading", "same time", "once")
    ]
    updates = [
        ("fast", 15, 0.5),
        ("slow", 45, 4),
        ("fading", 1, 1),
        ("same time", 99, 0),
    ]
    raw_df = make_raw_df(
        spark, [*initial_posts, *(make_post_version(*update) for update in updates)]
    )
    rising_df = signals.fastest_rising_posts(raw_df, TODAY)
    assert rows(rising_df, "rise_rank", "post_id", "gain_per_hour") == [
        (1, "fast", 20),
        (2, "slow", 10),
    ]


def test_brand_tags_are_checked_against_mentions_in_text(spark):
    texts = ["ACME beats Bolt", "only bolt", "neither", "acme"]
    staged_df = make_staged_df(
        spark, [*(post(text=text) for text in texts), post(brand="Unlisted")]
    )
    agreement_df = signals.brand_tag_agreement(
        staged_df, make_brand_master_df(spark, "Acme", "Bolt")
    )
    assert rows(agreement_df) == [("ACME", 4, 2, 1, 1, 0.5)]

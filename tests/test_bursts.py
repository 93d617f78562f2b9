"""Tests for detecting bursts of posts with duplicate text. All posts and authors are synthetic."""

from datetime import timedelta

import pytest

from earshot.operators.bursts import BurstRule, copy_adjusted_sentiment, copy_bursts
from tests.support import NOON, post, rows, make_staged_df

RULE = BurstRule(max_gap=timedelta(minutes=10), min_authors=3)


def copies(id_prefix, minute_offsets, text="Buy it", **fields):
    timestamps = {
        f"{id_prefix}{n}": NOON + timedelta(minutes=offset)
        for n, offset in enumerate(minute_offsets)
    }
    return [
        post(
            post_id,
            **{"text": text, "timestamp": timestamp, "user_id": post_id, **fields},
        )
        for post_id, timestamp in timestamps.items()
    ]


def test_bursts_split_when_max_gap_is_exceeded_and_ignore_case_and_whitespace(
    spark, any_size
):
    first_burst = copies("a", [0, 0, 10]) + copies("b", [20], " BUY\u00a0\n it")
    second_burst = copies("c", [30.01, 39, 41])
    tied_edit = copies("c", [30.01], "An earlier wording")
    single_author_posts = copies("d", [0, 1, 2], "Again", user_id="same")
    blank_posts = copies("e", [0, 1, 2], "\t")
    staged_df = make_staged_df(
        spark,
        first_burst * 2 + second_burst + tied_edit + single_author_posts + blank_posts,
    )
    assert rows(
        copy_bursts(staged_df, RULE), "first_post_id", "wording", "posts", "last_posted"
    ) == [
        ("a0", "buy it", 4, NOON + timedelta(minutes=20)),
        ("c0", "buy it", 3, NOON + timedelta(minutes=41)),
    ]


def test_adjusted_sentiment_counts_burst_once_per_brand(spark):
    burst = copies("a", [0, 1, 2], score=1.0) + copies(
        "b", [3], brand="Bolt", score=None
    )
    other_posts = [post("x", text="Bad", score=-1.0), post("y", text="", score=9.0)]
    adjusted_df = copy_adjusted_sentiment(
        make_staged_df(spark, burst + other_posts), RULE
    )
    assert rows(adjusted_df) == [
        ("ACME", 5, 1, 3, 0.5, 0.0, 0.5),
        ("BOLT", 1, 1, 1, None, None, None),
    ]


def test_empty_input_has_no_bursts_and_zero_max_gap_is_rejected(spark):
    assert rows(copy_bursts(make_staged_df(spark, []))) == []
    with pytest.raises(ValueError):
        BurstRule(max_gap=timedelta(0))

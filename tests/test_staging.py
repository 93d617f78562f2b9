"""Tests for cleaning, validation and deduplication of raw posts."""

import math
import random

import pytest

from earshot.operators import staging
from earshot.operators.geography import parse_location
from tests.support import (
    assert_same_rows,
    june,
    post,
    make_raw_df,
    rows,
    make_staged_df,
    values,
)


def test_cleaning_trims_only_spaces_and_uses_full_unicode_case_mapping(spark):
    raw_post = post(
        text="  hi\t ",
        brand=" straße\N{NO-BREAK SPACE}",
        platform=" İG",
        location=" X ",
    )
    (row,) = make_staged_df(spark, [raw_post]).collect()
    assert row.post_text == "hi\t"
    assert row.brand_mentioned == "STRASSE\N{NO-BREAK SPACE}"
    assert row.platform == " İG".lower()
    assert row.location_clean == "X"
    assert (row.user_followers, row.language_code) == (0, "en")
    assert row.is_verified_user is False


def test_forum_reactions_count_in_total_engagement_but_not_engagement_rate(spark):
    reactions = {
        "retweets": 1,
        "likes": 2,
        "replies": 3,
        "upvotes": 4,
        "comments": 5,
        "downvotes": 9,
    }
    followers = {"a": 12, "b": 0, "c": -1, "d": None}
    posts = [
        post(post_id, user_followers=count, **reactions)
        for post_id, count in followers.items()
    ]
    staged_df = make_staged_df(spark, [*posts, post("e", user_followers=5)])
    assert rows(staged_df, "post_id", "total_engagement", "engagement_rate") == [
        ("a", 15, 0.5),
        ("b", 15, 0.0),
        ("c", 15, 0.0),
        ("d", 15, 0.0),
        ("e", 0, 0.0),
    ]


def test_sentiment_category_is_neutral_at_thresholds(spark):
    scores = [0.2, -0.2, None, 0.21, -0.21, math.nan]
    staged_df = make_staged_df(
        spark, [post(str(i), score=score) for i, score in enumerate(scores)]
    )
    categories = [
        category for _, category in rows(staged_df, "post_id", "sentiment_category")
    ]
    assert categories == [
        "neutral",
        "neutral",
        "neutral",
        "positive",
        "negative",
        "positive",
    ]


def test_quality_score_reflects_most_severe_missing_field(spark):
    posts = [
        post("a", text=" ", brand=""),
        post("b", brand=" "),
        post("c", timestamp=None),
        post("d"),
    ]
    normalized_df = staging.normalize_posts(make_raw_df(spark, posts))
    assert dict(rows(normalized_df, "post_id", "data_quality_score")) == {
        "a": 0.5,
        "b": 0.6,
        "c": 0.7,
        "d": 1,
    }


def test_each_raw_row_is_staged_or_rejected_with_first_failed_check(spark):
    invalid_posts = {
        "null_text": post("null_text", text=None, brand=None),
        "null_brand": post("null_brand", brand=None, timestamp=None),
        "null_timestamp": post("null_timestamp", timestamp=None, platform=None),
        "null_platform": post("null_platform", platform=None, ingestion_date=None),
        "null_date": post("null_date", ingestion_date=None, language="x" * 11),
        "too_long": post("too_long", brand="ß" * 51),
    }
    valid_post = post(
        "fits", text="  " + "😀" * 5000, location=" " + "x" * 200, score=7.0
    )
    raw_df = make_raw_df(spark, [*invalid_posts.values(), valid_post, valid_post])
    assert rows(staging.staging_rejects(raw_df), "id", "reject_reason") == sorted(
        zip(invalid_posts, invalid_posts)
    )
    assert values(staging.stage_posts(raw_df), "post_id") == ["fits", "fits"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_one_complete_version_regardless_of_row_order(
    spark, partitions
):
    versions = [
        post("a", ingestion_date=june(1), likes=99, text="older"),
        post("a", ingestion_date=june(2), likes=1, text="newer"),
        post("a", ingestion_date=june(3), text=None),
        post("b", likes=1, text="z"),
        post("b", likes=2, text="liked"),
        post("c", text="tied", user_id=None, score=0.9),
        post("c", text="tied", user_id="", score=0.1),
        post("C", text="another post"),
    ] * 3
    random.Random(partitions).shuffle(versions)
    latest_df = staging.deduplicate_posts(
        make_staged_df(spark, versions).repartition(partitions)
    )
    assert rows(latest_df, "post_id", "post_text", "sentiment_score") == [
        ("C", "another post", 0.0),
        ("a", "newer", 0.0),
        ("b", "liked", 0.0),
        ("c", "tied", 0.1),
    ]
    assert rows(staging.deduplicate_posts(latest_df)) == rows(latest_df)


def test_parse_location_extracts_country_region_and_city(spark):
    expected = {
        None: (None, None, None),
        "": (None, None, None),
        "Land": ("Land", None, None),
        "Town,": (None, None, "Town"),
        "Town , Land": ("Land", None, "Town"),
        "Town,,Land": ("Land", None, "Town"),
        ",Shire,": (None, "Shire", None),
        "Öld, Town, Shire, Land": ("Land", "Shire", "Öld"),
    }
    parsed_df = parse_location(
        make_staged_df(spark, [post(location=text) for text in expected])
    )
    result = rows(parsed_df, "location_clean", "country", "region", "city")
    assert {row[0]: row[1:] for row in result} == expected


def test_latest_versions_matches_deduplicate_posts_on_ties(spark, any_size):
    rng = random.Random(11)
    versions = [
        post(
            f"p{rng.randrange(60)}",
            text=rng.choice("abc"),
            brand=rng.choice("XY"),
            score=rng.choice([None, math.nan, 0.5, -0.5]),
            likes=rng.randrange(2),
            ingestion_date=june(rng.randint(1, 2)),
        )
        for _ in range(300)
    ]
    staged_df = make_staged_df(spark, versions)
    latest_df = staging.latest_versions(staged_df, "brand_mentioned", "sentiment_score")
    assert_same_rows(
        rows(latest_df), rows(staging.deduplicate_posts(staged_df), *latest_df.columns)
    )

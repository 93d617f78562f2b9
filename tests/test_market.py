"""Tests for brand master matching and competitor analysis, checked against brute-force results."""

import random

import pytest

from earshot import schemas
from earshot.enrichment.insights import get_model_only_mentions
from earshot.enrichment.profiles import brand_comparison_rank
from earshot.operators import market
from tests.support import (
    make_analysis_post,
    make_df,
    make_brand_master_df,
    post,
    make_raw_df,
    make_reply,
    rows,
    make_staged_df,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_brand_suggestions_match_brute_force_edit_distance(spark, any_size):
    rng = random.Random(8)

    def random_name():
        return "".join(rng.choices("ABÉÈЖ😀", k=rng.randrange(1, 10)))

    master_names = ["", *(random_name() for _ in range(60))]
    observed_names = {random_name() for _ in range(600)}
    expected = set()
    for brand in observed_names - set(master_names):
        distance, brand_id = min(
            (edit_distance(brand, candidate), i + 1)
            for i, candidate in enumerate(master_names)
        )
        expected.add(
            (brand, brand_id, distance) if distance <= 2 else (brand, None, None)
        )
    staged_df = make_staged_df(
        spark, [post(brand=brand.lower()) for brand in [*observed_names, " "]]
    )
    actual = rows(
        market.unlisted_brands(staged_df, make_brand_master_df(spark, *master_names)),
        "brand_name",
        "suggested_brand_id",
        "distance",
    )
    assert set(actual) == expected and len(actual) == len(expected)
    assert {row[2] for row in actual} == {1, 2, None}


def test_co_mentions_span_post_versions_and_group_brands_transitively(spark):
    master_df = make_brand_master_df(
        spark, "Ant", "ANT", "Bee", "Cow", "Doe", "Elk", "Unmentioned"
    )
    texts = [
        ("1", "ant"),
        ("1", "bee"),
        ("2", "bee ant"),
        ("2", "bee ant"),
        ("3", "cow bee"),
        ("4", "bee cow doe"),
        ("5", "elk"),
    ]
    raw_df = make_raw_df(spark, [post(post_id, text=text) for post_id, text in texts])
    assert rows(market.brand_co_mentions(raw_df, master_df)) == [
        ("ANT", "BEE", 2, 2, 4, 0.5),
        ("BEE", "COW", 2, 4, 2, 0.5),
        ("BEE", "DOE", 1, 4, 1, 0.25),
        ("COW", "DOE", 1, 2, 1, 0.5),
    ]
    assert rows(market.competitor_groups(raw_df, master_df)) == [
        ("ANT", "ANT", 3, 1),
        ("BEE", "ANT", 3, 2),
        ("COW", "ANT", 3, 1),
        ("DOE", "DOE", 1, 0),
        ("ELK", "ELK", 1, 0),
    ]


def test_brand_strength_converges_to_pagerank_fixed_point(spark):
    comparisons = [
        ("ant ", "positive", ["Bee", "bee", "ANT", " "]),
        ("Bee", "negative", ["Ant", "Cow"]),
        ("Cow", "negative", ["Bee"]),
        ("Doe", "neutral", ["Ant"]),
    ]
    mentions = [
        dict(zip(("brand_name", "sentiment_towards_brand", "comparison_with"), row))
        for row in comparisons
    ]
    posts_df = make_df(spark, schemas.ANALYSIS_POSTS, [make_analysis_post(1)])
    replies_df = make_df(
        spark, schemas.MODEL_REPLIES, [make_reply(1, 1, mentions, "brands")]
    )
    rankings = rows(
        brand_comparison_rank(get_model_only_mentions(posts_df, replies_df))
    )
    assert [row[:3] for row in rankings] == [
        ("ANT", 2, 0),
        ("BEE", 1, 3),
        ("COW", 1, 1),
    ]
    ant, bee, cow = (row[3] for row in rankings)
    incoming_ranks = [ant / 3 + bee * 2 / 3, ant / 3 + cow, ant / 3 + bee / 3]
    assert [ant, bee, cow] == pytest.approx(
        [0.05 + 0.85 * rank for rank in incoming_ranks], abs=1e-12
    )

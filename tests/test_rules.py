"""Tests for lexicon-based sentiment scoring and brand matching. All posts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment import rules
from earshot.enrichment.brands import with_known_brands
from earshot.functions.sentiment import WordLists
from earshot.operators.landing import score_raw_posts
from tests.support import (
    make_analysis_post,
    make_df,
    make_brand_master_df,
    post,
    make_raw_df,
    rows,
    values,
)

# Maps post text to (balanced score, balanced label, keyword label).
EXPECTED_SENTIMENTS = {
    "GOOD great love bad awful": (0.2, "neutral", "positive"),
    "good good bad": (0.0, "neutral", "negative"),
    "great but terrible": (0.0, "neutral", "positive"),
    "whatever": (-1.0, "negative", "negative"),
    "not good": (1.0, "positive", "neutral"),
    "loving it, best ever": (0.0, "neutral", "neutral"),
    "a poor, awful glove": (-1 / 3, "negative", "positive"),
    "": (0.0, "neutral", "neutral"),
    "x" * 30_000 + " amazing": (1.0, "positive", "positive"),
}


def make_analysis_posts_df(spark, texts):
    return make_df(
        spark,
        schemas.ANALYSIS_POSTS,
        [make_analysis_post(*pair) for pair in enumerate(texts)],
    )


def test_scorers_match_substrings_and_resolve_conflicts_differently(spark):
    posts_df = make_analysis_posts_df(spark, [*EXPECTED_SENTIMENTS, None])
    joined_df = rules.keyword_sentiment(posts_df).join(
        rules.rule_insights(posts_df), "post_seq", "left"
    )
    result = rows(joined_df, "text", "sentiment_score", "sentiment_label", "sentiment")
    assert {row[0]: row[1:] for row in result} == {
        **EXPECTED_SENTIMENTS,
        None: (None, None, "neutral"),
    }
    assert dict(rows(joined_df, "sentiment", "score")) == {
        "positive": 0.8,
        "negative": -0.8,
        "neutral": 0,
    }


def test_scoring_accepts_custom_word_lists(spark):
    scored_df = score_raw_posts(
        make_raw_df(spark, [post(text="Toll, but bad")]), WordLists(("toll",), ())
    )
    assert values(scored_df, "calculated_sentiment") == [1.0]


@pytest.mark.parametrize("brands", [None, []])
def test_rule_insights_falls_back_to_default_brands_in_list_order(spark, brands):
    text = "Swapped my TESLA for a pineapple"
    (row,) = rules.rule_insights(
        make_analysis_posts_df(spark, [text]), brands
    ).collect()
    assert [tuple(mention) for mention in row.brands] == [
        ("Apple", text, "unknown", [], "unknown"),
        ("Tesla", text, "unknown", [], "unknown"),
    ]
    assert not row.requires_response


@pytest.mark.parametrize("way", ["in tasks", "by shards", "from a list"])
def test_brand_matching_strategies_agree_with_substring_search(spark, way):
    names = [
        "ab",
        "AB",
        "aba",
        "b",
        "a.b",
        "%_",
        " ab",
        "É😀",
        "İ",
        "",
        "abababab",
        "(a+",
    ]
    rng = random.Random(3)
    fragments = [*names, "a", "e", "é", "axb", "\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(200)]
    texts += [None, "b", "b"]
    brands = names if way == "from a list" else make_brand_master_df(spark, *names)
    limit = 3 if way == "by shards" else 100
    result = with_known_brands(
        make_analysis_posts_df(spark, texts), F.col("text"), brands, limit
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        candidates = [] if row.text is None else enumerate(names, start=1)
        expected = [
            (brand_id, name)
            for brand_id, name in candidates
            if name.lower() in row.text.lower()
        ]
        assert [tuple(brand) for brand in row.known_brands] == expected


def test_only_brands_marked_inactive_are_skipped(spark):
    master_df = make_brand_master_df(
        spark, "One", "Two", "Three", is_active=[False, None, True]
    )
    raw_df = make_raw_df(spark, [post(text="three two one two")])
    mentions_df = rules.rule_brand_mentions(raw_df, master_df)
    assert rows(mentions_df, "mention_number", "brand_name") == [
        (1, "Two"),
        (2, "Three"),
    ]
    assert rules.rule_brand_mentions(raw_df, make_brand_master_df(spark)).isEmpty()

"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from earshot.jobs.marts import load_author_sketches
from earshot.operators import sketches
from earshot.operators.staging import stage_posts
from tests.support import TODAY, post, make_raw_df, rows


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(7)
    random_posts = [
        post(
            f"p{rng.randrange(10**5)}",
            ingestion_date=TODAY
            - timedelta(days=rng.choice([0, 0, 0, 0, 6, 7, 29, 30])),
            user_id=f"u{rng.randrange(30_000)}",
            location=rng.choice([None, f"town{rng.randrange(300)}"]),
            likes=int(rng.paretovariate(0.7)),
            hashtags=[
                f"tag{int(rng.paretovariate(0.5))}",
                " #TAG1",
                f"rare{rng.random()}",
                None,
                "#",
            ],
        )
        for _ in range(40_000)
    ]
    return [
        *random_posts,
        post(brand="Anonymous"),
        post(brand="Blank", user_id="", location=""),
    ]


@pytest.fixture(scope="module")
def raw(spark, posts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("estimates") / "posts")
    make_raw_df(spark, posts).repartition(6).write.parquet(path)
    return spark.read.parquet(path)


def assert_close(estimate, values):
    distinct_count = len(set(values) - {None})
    assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def filter_brand_posts(posts, brand, end_date, days=1):
    window_dates = {end_date - timedelta(days=offset) for offset in range(days)}
    return [
        p
        for p in posts
        if p["brand_mentioned"].upper() == brand and p["ingestion_date"] in window_dates
    ]


def test_daily_uniques(posts, raw):
    estimates = rows(sketches.approx_daily_uniques(stage_posts(raw)))
    assert len(estimates) == 7
    for day, brand, mentions, *distinct_counts in estimates:
        group = filter_brand_posts(posts, brand, day)
        assert mentions == len(group)
        for estimate, column in zip(distinct_counts, ("id", "user_id", "location")):
            assert_close(estimate, (record.get(column) for record in group))


def test_rolling_reach_merges_incrementally_loaded_sketches(posts, raw, warehouse):
    for predicate in ("ingestion_date < '2024-06-30'", "ingestion_date = '2024-06-30'"):
        load_author_sketches(warehouse, stage_posts(raw.filter(predicate)))
    estimates = rows(sketches.rolling_reach(warehouse.author_sketches.read()))
    assert len(estimates) == 7
    for brand, day, *reach in estimates:
        for estimate, days in zip(reach, (7, 30)):
            assert_close(
                estimate,
                (
                    record.get("user_id")
                    for record in filter_brand_posts(posts, brand, day, days)
                ),
            )


def test_quantiles(posts, raw):
    likes_by_brand = defaultdict(list)
    for record in posts:
        likes_by_brand[record["brand_mentioned"].upper()].append(record.get("likes", 0))
    estimates = rows(sketches.approx_engagement_quantiles(stage_posts(raw)))
    assert len(estimates) == len(likes_by_brand)
    for brand, _, count, *quantiles, max_engagement in estimates:
        sorted_likes = sorted(likes_by_brand[brand])
        assert (count, max_engagement) == (len(sorted_likes), sorted_likes[-1])
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert quantile in sorted_likes
            assert (
                bisect.bisect_left(sorted_likes, quantile)
                <= (probability + 0.002) * count + 1
            )
            assert (
                bisect.bisect_right(sorted_likes, quantile)
                >= (probability - 0.002) * count - 1
            )


def test_frequent_hashtags(posts, raw):
    tag_counts = Counter()
    for record in posts:
        tag_counts.update(
            {
                tag.strip().lstrip("#").lower()
                for tag in record.get("hashtags", [])
                if tag
            }
            - {""}
        )
    total = tag_counts.total()
    estimates = rows(sketches.approx_frequent_hashtags(raw))
    assert {tag for tag, count in tag_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for tag, estimate, reported_total in estimates:
        assert reported_total == total
        assert (
            tag_counts[tag] >= 0.001 * total
            and abs(estimate - tag_counts[tag]) <= 0.001 * total
        )

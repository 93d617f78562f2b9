"""Tests for thresholds, ties and null handling in the marts and views."""

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest

from earshot import schemas
from earshot.operators import anomalies, audience, geography, marts, views
from earshot.operators.baselines import clipped_sentiment_baselines
from earshot.operators.correlation import engagement_sentiment_correlation
from tests.support import (
    TODAY,
    assert_same_rows,
    make_df,
    june,
    make_brand_master_df,
    post,
    make_raw_df,
    rows,
    make_staged_df,
    values,
)


def make_daily_df(spark, avg_scores, **columns):
    """Build a daily sentiment DataFrame with one row dated TODAY per brand in ``avg_scores``."""
    records = [
        {
            "date_key": TODAY,
            "brand_name": brand,
            "avg_sentiment_score": avg_score,
            **columns,
        }
        for brand, avg_score in avg_scores.items()
    ]
    return make_df(spark, schemas.DAILY_BRAND_SENTIMENT, records)


def test_sentiment_trend_spans_date_gaps_and_ignores_float_error(spark):
    scores_by_day = {1: 0.25, 2: 0.3, 4: 0.1 + 0.2, 5: 0.0, 6: None, 7: 0.9}
    posts = [
        post(score=score, ingestion_date=june(day))
        for day, score in scores_by_day.items()
    ]
    daily_df = marts.daily_brand_sentiment(make_staged_df(spark, posts))
    trends = [trend for _, trend in rows(daily_df, "date_key", "sentiment_trend")]
    assert trends == ["stable", "improving", "stable", "declining", "stable", "stable"]


def test_duplicates_count_as_mentions_but_not_as_unique_posts(spark):
    posts = [post("a", location="x"), post("a", location="X"), post("b", score=None)]
    (row,) = marts.daily_brand_sentiment(make_staged_df(spark, posts)).collect()
    assert (row.total_mentions, row.unique_posts, row.unique_locations) == (3, 2, 2)
    assert (row.neutral_count, row.sentiment_volatility) == (3, 0.0)


def test_average_score_at_threshold_gets_lower_label(spark):
    avg_scores = {
        "A": 0.31,
        "B": 0.3,
        "C": 0.1,
        "D": -0.1,
        "E": -0.3,
        "F": None,
        "UNLISTED": 0.0,
    }
    master_df = make_brand_master_df(spark, " a", "b", "c", "d", "e", "f", "A")
    summary_df = views.brand_sentiment_summary(
        make_daily_df(spark, avg_scores), master_df, TODAY
    )
    assert [label for _, label in rows(summary_df, "brand_id", "sentiment_label")] == [
        "Very Positive",
        "Positive",
        "Neutral",
        "Negative",
        "Very Negative",
        "Very Negative",
        "Very Positive",
    ]


@pytest.mark.parametrize(
    ("mean", "engagement", "quadrant"),
    [
        (0.3, 100.0, "Low Sentiment, Low Engagement"),
        (0.31, 100.5, "High Sentiment, High Engagement"),
        (0.3, 100.5, "Low Sentiment, High Engagement"),
        (None, 500.0, "Low Sentiment, Low Engagement"),
    ],
)
def test_engagement_quadrants(spark, mean, engagement, quadrant):
    daily_df = make_daily_df(spark, {"A": mean}, avg_engagement_per_post=engagement)
    quadrants_df = views.engagement_quadrants(daily_df, TODAY)
    assert values(quadrants_df, "engagement_sentiment_quadrant") == [quadrant]


def test_dashboard_includes_cutoff_and_future_dates_and_weights_days_equally(spark):
    days = [
        (june(22), -1.0, 1),
        (june(23), 1.0, 1),
        (TODAY + timedelta(days=3), 0.0, 9),
    ]
    posts = [
        post(ingestion_date=day, score=score)
        for day, score, n in days
        for _ in range(n)
    ]
    daily_df = marts.daily_brand_sentiment(make_staged_df(spark, posts))
    (row,) = views.sentiment_dashboard(
        daily_df, marts.brand_rankings(daily_df), TODAY
    ).collect()
    assert (row.avg_sentiment, row.total_mentions) == (0.5, 10)
    assert (row.overall_rank, row.trend_indicator) == (None, chr(0x27A1) + chr(0xFE0F))


def test_dashboard_sorts_null_scores_first(spark):
    daily_df = make_daily_df(spark, {"A": -0.5, "B": None, "C": 0.5})
    dashboard_df = views.sentiment_dashboard(
        daily_df, marts.brand_rankings(daily_df), TODAY
    )
    assert [row.brand_name for row in dashboard_df.collect()] == ["B", "C", "A"]


def test_ties_share_rank_and_nulls_rank_first_only_in_platform_analysis(
    spark, any_size
):
    scores = {"A": None, "B": 0.5, "C": 0.5, "D": 0.25}
    staged_df = make_staged_df(
        spark, [post(brand=name, score=score) for name, score in scores.items()]
    )
    platform_df = views.platform_analysis(staged_df, TODAY)
    ranks = rows(platform_df, "brand_mentioned", "sentiment_rank_on_platform")
    assert dict(ranks) == {"A": 1, "B": 2, "C": 2, "D": 4}
    rankings_df = marts.brand_rankings(marts.daily_brand_metrics(staged_df))
    assert dict(rows(rankings_df, "brand_name", "sentiment_rank")) == {
        "A": 4,
        "B": 1,
        "C": 1,
        "D": 3,
    }


def test_viral_content_uses_latest_version_of_each_post(spark):
    old_timestamp = datetime(2024, 1, 1)
    posts = [
        post("arrived early", likes=30, ingestion_date=june(1)),
        post("redated", likes=99, ingestion_date=june(2)),
        post("redated", likes=99, ingestion_date=june(3), timestamp=old_timestamp),
        post("quiet", likes=10),
        post("ignored", brand="Other"),
    ]
    viral_df = audience.viral_content(make_staged_df(spark, posts), TODAY, k=1)
    assert rows(viral_df, "content_id", "virality_score") == [
        ("arrived early", 1.5),
        ("ignored", None),
    ]


def test_anomalies_require_finite_scores_with_nonzero_variance(spark):
    baseline = [post(f"p{i}", score=0.1) for i in range(30)]
    outliers = [
        post("spike", score=-0.9),
        post("nan", score=math.nan),
        post("inf", score=math.inf),
    ]
    constant = [post(f"c{i}", brand="Constant", score=0.1) for i in range(30)]
    staged_df = make_staged_df(
        spark, [*baseline, *outliers, *constant, post("only", brand="Lone")]
    )
    anomalies_df = anomalies.sentiment_anomalies(staged_df, TODAY)
    assert rows(anomalies_df, "post_id", "anomaly_type") == [
        ("spike", "negative_spike")
    ]


def test_negative_surge_continues_across_dst_gap(spark):
    start = datetime(2024, 3, 10, 1)
    posts = [
        post(
            f"{hour}-{i}",
            score=-0.9,
            likes=i,
            timestamp=start + timedelta(hours=hour, minutes=i),
        )
        for hour, count in {0: 5, 1: 7, 2: 7, 3: 4, 4: 5}.items()
        for i in range(count)
    ]
    assert rows(anomalies.negative_surges(make_staged_df(spark, posts))) == [
        ("ACME", start, start + timedelta(hours=3), 19, 7, "1-6"),
        ("ACME", start + timedelta(hours=4), start + timedelta(hours=5), 5, 5, "4-4"),
    ]


def test_rolling_sentiment_fills_missing_dates(spark):
    posts = [
        post(score=-0.5, ingestion_date=june(1)),
        post(score=None, ingestion_date=june(9)),
    ]
    series = rows(marts.rolling_brand_sentiment(make_staged_df(spark, posts)))
    assert [row[1] for row in series] == [june(day) for day in range(1, 10)]
    assert [row[2:] for row in series[6:]] == [
        (0, 1, -0.5, 1.0),
        (0, 0, None, None),
        (1, 1, None, 0),
    ]


def test_location_keys_do_not_collide_when_values_contain_delimiter(spark):
    posts = [post(brand="A|B", location="C"), post(brand="A", location="B|C")]
    locations_df = geography.location_sentiment(make_staged_df(spark, posts))
    assert len(set(values(locations_df, "location_key"))) == 2


def test_hashtag_is_counted_once_per_post_per_week(spark):
    posts = [
        post("a", hashtags=[" ##New", "new", None, "#", "# new"]),
        post("a", hashtags=["NEW"]),
        post("a", hashtags=["new"], ingestion_date=june(23)),
        post("b", hashtags=["new"], ingestion_date=june(24)),
        post("c", hashtags=["new"], ingestion_date=june(16)),
    ]
    assert rows(audience.trending_hashtags(make_raw_df(spark, posts), TODAY)) == [
        ("ACME", 1, " new", 1, 0, 1),
        ("ACME", 2, "new", 2, 1, 1),
    ]


def test_correlations_match_statistics_module(spark, any_size):
    rng = random.Random(4)
    scores = [round(rng.uniform(-1, 1), 1) for _ in range(120)]
    likes = [int(abs(score) * 9) + rng.randrange(4) for score in scores]
    posts = [
        post(f"p{i}", score=score, likes=likes[i]) for i, score in enumerate(scores)
    ]
    posts += [
        post(f"e{score}", brand="Even", score=score, likes=int(score > 0))
        for score in (0.5, -0.5)
    ]
    spearman = statistics.correlation(
        [abs(score) for score in scores], likes, method="ranked"
    )
    assert_same_rows(
        rows(
            engagement_sentiment_correlation(
                make_staged_df(spark, [*posts, post("x", score=3.0)])
            )
        ),
        [
            ("ACME", 120, statistics.correlation(scores, likes), spearman),
            ("EVEN", 2, 1.0, None),
        ],
    )


def reference_sigma_clip(scores):
    retained, iterations = scores, 0
    while len(set(retained)) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [
            score for score in retained if abs(round((score - mean) / stddev, 9)) < 3
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return len(scores), len(retained), iterations, statistics.fmean(retained), stddev


def test_clipped_baselines_match_reference_sigma_clip(spark):
    rng = random.Random(5)
    scores_by_brand = {
        "HEAVY TAIL": [rng.paretovariate(1.2) / 50 for _ in range(300)] + [1e12],
        "WITHIN ONE CELL": [0.5 + rng.gauss(0, 1e-7) for _ in range(60)]
        + [0.500004, 0.499999],
        "CONSTANT AFTER CLIPPING": [0.1] * 40 + [0.9],
        "SINGLE": [0.3],
    }
    posts = [
        post(f"{brand}{i}", brand=brand, score=score)
        for brand, scores in scores_by_brand.items()
        for i, score in enumerate([*scores, None, math.nan, -math.inf])
    ]
    assert_same_rows(
        rows(clipped_sentiment_baselines(make_staged_df(spark, posts))),
        [
            (brand, *reference_sigma_clip(scores))
            for brand, scores in scores_by_brand.items()
        ],
    )

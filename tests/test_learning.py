"""Tests for holdout accuracy, absence of data leakage and reloading of saved models."""

import json
import math
import random
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.learning import models, topics
from earshot.learning.store import load_latest_version
from earshot.queries.snapshot import read_posts_and_replies, raw_posts, staged_posts
from tests.support import (
    make_analysis_post,
    make_df,
    make_insight,
    june,
    post,
    make_raw_df,
    make_reply,
    rows,
)


@pytest.fixture
def snapshot(spark, data_root):
    return spark, str(data_root / "sf0.01")


def read_model_metrics(spark, model_dir):
    (metrics_file,) = Path(
        load_latest_version(spark, str(model_dir)).folder, "quality"
    ).glob("*.json")
    return json.loads(metrics_file.read_text())


def root_mean_squared_error(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_imputed_scores_outperform_mean_baseline(spark, snapshot, tmp_path):
    raw_df = raw_posts(*snapshot)
    predictions = models.impute_scores(raw_df, str(tmp_path), june(17)).collect()
    training_filter = (
        "original_sentiment_score BETWEEN -1 AND 1 AND ingestion_date < '2024-06-17'"
    )
    assert (
        len(predictions)
        == raw_df.filter(
            f"text IS NOT NULL AND ({training_filter}) IS NOT TRUE"
        ).count()
    )
    assert all(-1 <= row.predicted_score <= 1 for row in predictions)
    holdout_pairs = [
        (r.original_sentiment_score, r.predicted_score)
        for r in predictions
        if r.row_role == "holdout"
    ]
    metrics = read_model_metrics(spark, tmp_path)
    assert metrics["rmse"] == pytest.approx(root_mean_squared_error(holdout_pairs))
    assert metrics["rmse"] <= 0.7 * metrics["baseline_rmse"]


def test_predicted_labels_mostly_match_llm_labels(spark, snapshot, tmp_path):
    predictions = models.classify_sentiment(
        *read_posts_and_replies(*snapshot), str(tmp_path), june(27)
    ).collect()
    assert all(
        row.predicted_label and 1 / 3 <= row.confidence <= 1 for row in predictions
    )
    matches = [
        row.predicted_label == row.model_label for row in predictions if row.model_label
    ]
    assert read_model_metrics(spark, tmp_path)["accuracy"] == pytest.approx(
        sum(matches) / len(matches)
    )
    assert sum(matches) >= 0.6 * len(matches)


def test_triage_ranks_posts_that_need_action_higher(spark, snapshot, tmp_path):
    predictions = models.triage_responses(
        *read_posts_and_replies(*snapshot), str(tmp_path), june(27)
    ).collect()
    positives, negatives = (
        [r.probability for r in predictions if r.needs_action is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert read_model_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert auc >= 0.75


def test_engagement_forecast_outperforms_mean_baseline(spark, snapshot, tmp_path):
    predictions_df = models.forecast_engagement(
        staged_posts(*snapshot), str(tmp_path), june(17)
    )
    metrics = read_model_metrics(spark, tmp_path)
    rmse = root_mean_squared_error(
        rows(predictions_df, "log_engagement", "predicted_log_engagement")
    )
    assert metrics["rmse"] == pytest.approx(rmse)
    assert rmse <= 0.85 * metrics["baseline_rmse"]


def test_predictions_use_full_text_without_holdout_leakage(spark, tmp_path):
    training_posts = [
        post(text=f"{word} {n}", score=score, ingestion_date=june(1))
        for n in range(20)
        for word, score in (("lovely", 0.8), ("dreadful", -0.8))
    ]
    texts = {
        "long": "filler " * 3000 + "lovely",
        "blank": " ",
        "unseen": "ゾル 😀",
        "bad": "dreadful",
    }

    def predict_scores(holdout_score):
        holdout_posts = [
            post(post_id, text=text, score=holdout_score)
            for post_id, text in texts.items()
        ]
        predictions_df = models.impute_scores(
            make_raw_df(spark, training_posts + holdout_posts), str(tmp_path), june(17)
        )
        return dict(rows(predictions_df, "id", "predicted_score"))

    scores = predict_scores(1.0)
    assert predict_scores(math.nan) == pytest.approx(scores)
    assert scores["bad"] < -0.3 < scores["blank"] < 0.3 < scores["long"]
    reloaded_predictions_df = load_latest_version(spark, str(tmp_path)).model.transform(
        make_raw_df(spark, [post(text="dreadful")])
    )
    assert reloaded_predictions_df.first().prediction == pytest.approx(scores["bad"])


def test_duplicate_texts_are_weighted_by_label_frequency(spark, tmp_path):
    examples = [("urgent", n > 0) for n in range(20)] + [
        ("calm", n == 0) for n in range(20)
    ]
    training_posts = [
        make_analysis_post(i, text, run_date=june(1))
        for i, (text, _) in enumerate(examples)
    ]
    replies = [
        make_reply(n, n, make_insight(requires_response=label))
        for n, (_, label) in enumerate(examples)
    ]
    holdout_posts = [make_analysis_post(98, "urgent"), make_analysis_post(99, "calm")]
    predictions_df = models.triage_responses(
        make_df(spark, schemas.ANALYSIS_POSTS, training_posts + holdout_posts),
        make_df(spark, schemas.MODEL_REPLIES, replies),
        str(tmp_path),
        june(27),
    )
    (_, urgent_probability), (_, calm_probability) = rows(
        predictions_df, "post_seq", "probability"
    )
    assert calm_probability < 0.3 and urgent_probability > 0.7


def test_classifier_predicts_uniform_probability_without_training_data(spark, tmp_path):
    posts_df = make_df(
        spark,
        schemas.ANALYSIS_POSTS,
        [make_analysis_post(1), make_analysis_post(2, None)],
    )
    replies_df = make_df(spark, schemas.MODEL_REPLIES, [])
    (prediction,) = models.classify_sentiment(
        posts_df, replies_df, str(tmp_path), june(27)
    ).collect()
    assert prediction.model_label is None and prediction.confidence == pytest.approx(
        1 / 3
    )


def test_known_topics_are_recovered_despite_many_duplicates(spark):
    expected_topics = [
        {"battery", "charger", "power pack"},
        {"courier", "parcel", "pickup point"},
        {"invoice", "refund", "monthly fee"},
    ]
    rng = random.Random(9)
    terms_by_post = {f"p{n}": rng.choice(expected_topics) for n in range(300)}
    template = "I tried the Acme today and the {} is fine. As for my {}, who knows. {}"
    posts = [
        post(post_id, text=template.format(*rng.sample(sorted(terms), 2), post_id))
        for post_id, terms in terms_by_post.items()
    ]
    spam = [post(f"spam{n}", text="The battery and the invoice!") for n in range(300)]
    sentiment_only_posts = [
        post(f"v{n}", text=f"What a disaster {n}", score=-0.9) for n in range(20)
    ]
    raw_df = make_raw_df(
        spark,
        [
            *posts,
            *posts,
            *spam,
            *sentiment_only_posts,
            post("blank", text=""),
            post("none", text=None),
        ],
    )

    topic_rows = topics.discover_topics(raw_df).collect()
    terms_by_topic = {row.topic: set(row.terms) for row in topic_rows if row.topic}
    assert sorted(map(sorted, terms_by_topic.values())) == sorted(
        map(sorted, expected_topics)
    )
    assert [row.posts for row in topic_rows if not row.topic] == [
        len(sentiment_only_posts) + 1
    ]
    assignments = rows(
        topics.assign_post_topics(raw_df).filter(F.col("id").startswith("p"))
    )
    assert {
        post_id: [terms_by_topic[topic] for topic in post_topics]
        for post_id, post_topics in assignments
    } == {post_id: [terms] for post_id, terms in terms_by_post.items()}


def test_digest_lookup_contains_only_texts_shared_by_multiple_posts(spark, monkeypatch):
    lookup_counts = []
    original_lookup_join = topics.lookup_join

    def spy_lookup_join(posts_df, lookup_df, join_keys, *args):
        if join_keys == ["digest"]:
            lookup_counts.append(lookup_df.count())
        return original_lookup_join(posts_df, lookup_df, join_keys, *args)

    monkeypatch.setattr(topics, "lookup_join", spy_lookup_join)
    texts = {"a": "same", "b": "same", "c": "Same", "d": "", "e": "other"}
    raw_df = make_raw_df(
        spark, [post(post_id, text=text) for post_id, text in texts.items()] * 2
    )
    assert sorted(map(tuple, topics.assign_post_topics(raw_df).collect())) == [
        (post_id, []) for post_id in texts
    ]
    assert lookup_counts == [1]


def test_term_is_clustered_with_neighbor_that_has_three_closer_terms(spark):
    clusters = [[f"{cluster}{term}" for term in "wxyz"] for cluster in "abcd"]
    pairs = [pair for cluster in clusters for pair in permutations(cluster, 2)] * 20
    pairs += [("aw", "cable"), ("cable", "aw")] * 5
    documents = [("en", list(pair)) for pair in pairs]
    terms_df = spark.createDataFrame(documents, "language string, terms array<string>")
    topic_by_term = dict(
        rows(topics._cluster_terms(terms_df, topics.DEFAULT_SETTINGS), "term", "topic")
    )
    assert topic_by_term == {
        "cable": "aw",
        **{term: cluster[0] for cluster in clusters for term in cluster},
    }


def test_topics_are_discovered_across_languages_and_scripts(spark):
    templates = {
        "es": "Hoy probé todo y la {} va bien. Sobre mi {}, quién sabe. {}",
        "de": "Heute getestet: die {} ist in Ordnung. Zur {} später mehr. {}",
        "ja": "今日試したら{}は普通だった。それから{}はまだ分からない。{}",
    }
    topics_by_language = {
        "es": ["batería carga pila", "factura cuota tarifa", "entrega caja ruta"],
        "de": [
            "Batterie Ladung Buchse",
            "Rechnung Gebühr Mahnung",
            "Lieferung Kiste Sendung",
        ],
        "ja": ["バッテリー 充電器 ケーブル", "請求書 料金 明細", "配達 荷物 倉庫"],
    }
    rng = random.Random(10)
    posts = [
        post(
            f"{language}{n}",
            text=template.format(*rng.sample(topic.split(), 2), n),
            language=language,
        )
        for language, template in templates.items()
        for n, topic in enumerate(topics_by_language[language] * 100)
    ]
    actual = [
        sorted(row.terms)
        for row in topics.discover_topics(make_raw_df(spark, posts)).collect()
    ]
    expected = [
        sorted(topic.lower().split())
        for language_topics in topics_by_language.values()
        for topic in language_topics
    ]
    assert sorted(actual) == sorted(expected)

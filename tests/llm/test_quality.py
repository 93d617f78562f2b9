"""Tests for the text quality rules and classifier. Low-quality samples are synthetic."""

import random

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.discriminant import VARIANCE_FLOOR, fit_discriminant, score_quality
from earshot.llm.quality_rules import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_matches_named_sql,
    assert_other_columns_preserved,
    generate_words,
    documents,
    make_edge_case_documents_df,
    generate_text,
    table,
)
from tests.support import rows, values

LABELS_SCHEMA = "doc_id long, label int"
CASES = [
    (generate_text(200, 100), "en", None),
    (generate_text(200, 101, "de"), "en", None),
    (generate_text(200, 102, "de"), None, None),
    (generate_text(12, 103).upper(), "en", None),
    (generate_text(200, 104).upper(), "en", "divergent"),
    (generate_text(200, 105).replace(" ", "### "), "en", "divergent"),
    (" ".join(generate_words(200, 106)), "en", "divergent"),
    (generate_text(9, 107), "en", "too_short"),
    (f"{generate_text(12, 108)} " * 5, "en", "repetitive"),
]


def test_counts_match_reference_sql_on_corpus_and_edge_case_texts(
    spark, snapshot, tmp_path
):
    rng = random.Random(6)
    fragments = [*"ab# \n\n\t\r\0\x1cé😀\N{NO-BREAK SPACE}", "a b ", "longerword "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    documents(spark, [*texts, None, "x " * 6]).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    for data_dir in (snapshot, str(tmp_path)):
        assert_matches_named_sql(
            queries.quality_verdicts(spark, data_dir), "text_counts", data_dir
        )


def test_rejects_low_quality_text_but_keeps_short_or_mislabelled_prose(spark):
    reference_docs = [
        (n, generate_text(200, n, lang), lang)
        for n in range(25)
        for lang in ("en", "de")
    ]
    references = fit_references(table(spark, DOCUMENTS_SCHEMA, reference_docs))
    cases_df = table(
        spark, DOCUMENTS_SCHEMA, [(i, *case[:2]) for i, case in enumerate(CASES)]
    )
    results = evaluate_quality(cases_df, references).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in results] == [
        (reason, not reason) for *_, reason in CASES
    ]
    assert [row.reference_lang for row in results[:3]] == ["en", "de", "de"]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 5], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_rules_handle_edge_case_documents(spark):
    evaluated_df = evaluate_quality(make_edge_case_documents_df(spark))
    assert rows(evaluated_df.where("NOT kept"), "doc_id", "n_words") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert_other_columns_preserved(evaluated_df, "kept")
    filtered_df = drop_low_quality(make_edge_case_documents_df(spark))
    assert values(filtered_df, "doc_id") == [None, 4, 5, 5, 6]
    assert filtered_df.columns == make_edge_case_documents_df(spark).columns


def test_falls_back_to_base_rules_without_reference(spark):
    evaluated_df = evaluate_quality(
        documents(spark, [generate_text(10, 1), generate_text(9, 1)])
    )
    assert rows(evaluated_df, "doc_id", "kept", "word_distance") == [
        (0, True, None),
        (1, False, None),
    ]
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_documents(spark, snapshot):
    scored_df = queries.quality_scores(spark, snapshot).where("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, snapshot, "labels"), "doc_id"
    )
    pairs = rows(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean([pred == label for quality, pred in pairs if quality == label])
            > 0.85
        )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(7)
    samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) for count in (40, 60)
    ]
    points = np.concatenate(samples)
    covariances = [np.cov(sample.T, bias=True) for sample in samples]
    pooled_cov = 0.4 * covariances[0] + 0.6 * covariances[1]

    def weighted_density(label):
        blended_cov = 0.8 * covariances[label] + 0.2 * pooled_cov
        shrunk_cov = 0.7 * blended_cov + np.diag(
            0.3 * np.diag(blended_cov) + VARIANCE_FLOOR
        )
        centered = points - samples[label].mean(axis=0)
        exponent = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        return (
            (len(samples[label]) + 1)
            * np.exp(-exponent / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    records = [(i, point.tolist(), int(i >= 40)) for i, point in enumerate(points)]
    train_df = table(spark, "id long, features array<double>, label int", records)
    model = fit_discriminant(train_df, pooling=0.2, shrinkage=0.3)
    scores = [
        score
        for _, score in rows(train_df.select("id", model.score(train_df["features"])))
    ]
    assert scores == pytest.approx(
        weighted_density(1) / (weighted_density(0) + weighted_density(1))
    )


def test_classifier_handles_edge_case_documents_and_labels(spark):
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, None),
        (None, 1),
        (3, 7),
        (99, 0),
    ]
    scores = rows(
        score_quality(
            make_edge_case_documents_df(spark), table(spark, LABELS_SCHEMA, labels)
        )
    )
    assert len(scores) == 8 and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[5] == dict(scores)[6]


@pytest.mark.parametrize("labels, prior", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    labels_df = table(spark, LABELS_SCHEMA, labels)
    assert values(score_quality(documents(spark, ["a", "b"]), labels_df), "score") == [
        prior,
        prior,
    ]
    assert score_quality(documents(spark, []), labels_df).collect() == []

"""Tests for rule-based URL filtering with a model fallback. All URLs are synthetic."""

from dataclasses import asdict

import pyarrow as pa
import pytest

from earshot.llm.queries import read_table
from earshot.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.support import (
    assert_matches_named_sql,
    assert_other_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
BLOCK_ALL = UrlModel([0.0], 5.0)
RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]
CASES = [
    (
        "https://A.Example.COM/en/x?q=/de/#y",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?to=http://b.com/", "example.com", "", None, "block"),
    (
        "http://É.telecom/" + "é" * 100_000,
        "É.telecom",
        "/" + "é" * 100_000,
        None,
        "block",
    ),
    ("example.com/en/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
]


def test_longest_matching_rule_wins_and_unmatched_urls_fall_back_to_model(spark):
    pages_df = with_conflicting_columns(table(spark, "url string", CASES))
    classified_df = classify_urls(pages_df, BLOCK_ALL, RULES)
    assert (
        list(
            map(
                tuple, classified_df["url", "host", "path", "rule", "verdict"].collect()
            )
        )
        == CASES
    )
    assert_other_columns_preserved(classified_df, "host")
    assert "Exchange" not in get_executed_plan(classified_df)
    assert (
        classify_urls(table(spark, LABELLED_URLS_SCHEMA, []), BLOCK_ALL).collect() == []
    )


def test_block_rule_takes_precedence_on_tie(spark):
    tied_rules = [UrlRule("allow", "org"), UrlRule("block", "org")]
    pages_df = table(spark, LABELLED_URLS_SCHEMA, [("http://example.org/",)])
    assert values(
        classify_urls(pages_df, UrlModel([0.0], -5.0), tied_rules), "verdict"
    ) == ["block"]


def test_rule_matching_agrees_with_reference_sql(spark, snapshot):
    classified_df = classify_urls(
        read_table(spark, snapshot, "pages"), BLOCK_ALL, RULES
    )
    rules = pa.Table.from_pylist(list(map(asdict, RULES)))
    assert_matches_named_sql(
        classified_df, "url_rule_matches", snapshot, url_rules=rules
    )


def test_model_generalizes_to_unseen_sites_and_distinguishes_host_from_path(spark):
    label_by_template = {
        "https://{0}-casino.test/{0}": True,
        "https://{0}.test/pills/{0}": True,
        "https://{0}.test/casino/{0}": False,
        "https://{0}-news.test/{0}": False,
    }

    def make_labelled_urls_df(seed):
        names = generate_words(50, seed)
        urls = [
            (template.format(name), label)
            for name in names
            for template, label in label_by_template.items()
        ]
        return table(spark, LABELLED_URLS_SCHEMA, [*urls, (None, None)])

    classified_df = classify_urls(
        make_labelled_urls_df(2), fit_url_model(make_labelled_urls_df(1))
    )
    assert classified_df.filter("blocked != (verdict = 'block')").count() <= 2


@pytest.mark.parametrize(
    "labelled, share", [([], 1 / 2), ([(None, True), ("", True)], 3 / 4)]
)
def test_model_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labelled, share
):
    model = fit_url_model(table(spark, LABELLED_URLS_SCHEMA, labelled))
    classified_df = classify_urls(
        table(spark, LABELLED_URLS_SCHEMA, [("http://a.test/",)]), model
    )
    assert values(classified_df, "block_probability") == [pytest.approx(share)]

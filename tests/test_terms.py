"""Test that term extraction gives the same results regardless of vocabulary size."""

import re

from pyspark.sql import functions as F

from earshot.learning import terms, topics
from earshot.schemas import LONG, STRING, build_schema
from earshot.session import temporary_settings
from tests.support import make_df, get_executed_plan, post, make_raw_df, rows


def make_tokenized_df(spark, texts):
    records = [{"number": index, "text": text} for index, text in enumerate(texts)]
    input_df = make_df(spark, build_schema(number=LONG, text=STRING), records)
    return input_df.withColumn("tokens", terms.tokenize_to_string("text"))


def test_tokenize_to_string_matches_per_token_extraction(spark):
    texts = [
        "It's a  so-so café 4u, ok ?!",
        "a b- c'd e\tf g 充電 x ケーブル y",
        " z ",
        "a é",
    ]
    expected_col = F.regexp_extract_all(F.lower("text"), F.lit(terms.TOKEN_PATTERN), 0)
    for token_string, expected in (
        make_tokenized_df(spark, texts).select("tokens", expected_col).collect()
    ):
        assert re.findall("[^ ]+", token_string) == expected


def test_with_terms_merges_phrases_and_deduplicates_terms(spark, any_size):
    expected = {
        "The power pack, the POWER  pack!": ["power pack"],
        "cable or power pack 42": ["cable", "power pack"],
        "pack power pack": ["pack", "power pack"],
        "power the pack; power, pack; power": ["power", "pack"],
        "充電 plug": ["充電", "plug"],
        "充電!": ["充電"],
        "x9 充電": ["充電"],
        "rare pair rare pair rare pair": ["rare", "pair"],
        "the 7 ...": [],
        "": [],
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        terms_df = terms.with_terms(
            make_tokenized_df(spark, expected), "number", 3, 0.4
        )
        assert {row.text: row.terms for row in terms_df.collect()} == expected


def test_topic_assignment_avoids_shuffle_when_no_topics_are_found(spark):
    raw_df = make_raw_df(spark, [post("a", text="battery"), post("b", text="")])
    texts_df, _ = topics._assign_text_topics(
        topics._get_latest_texts(raw_df), topics.DEFAULT_SETTINGS
    )
    assert not re.search("Exchange|Generate", get_executed_plan(texts_df))
    assert rows(texts_df.select("posts", F.size("topics"))) == [(1, 0), (1, 0)]

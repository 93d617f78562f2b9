"""Tests for license template matching. Copyright holders named here are fictional."""

import random
import re

import pytest

from earshot.llm import queries
from earshot.llm.license_templates import LicenseTemplate
from earshot.llm.licenses import TokenAutomaton, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    assert_matches_named_sql,
    assert_other_columns_preserved,
    documents,
    make_edge_case_documents_df,
)
from tests.support import rows

ISC_LICENSE_TEXT = """
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS" AND QUARNIA TOOLS, INC. DISCLAIMS ALL WARRANTIES WITH REGARD TO
 * THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
"""
CASES = [
    (ISC_LICENSE_TEXT, ["isc"], 1.0),
    (
        ISC_LICENSE_TEXT.replace("and/or", "and").replace(
            "QUARNIA TOOLS, INC.", "THE AUTHOR"
        ),
        ["isc"],
        1.0,
    ),
    (ISC_LICENSE_TEXT.replace("any purpose", "any noncommercial purpose"), [], 0.0),
    (ISC_LICENSE_TEXT.replace("QUARNIA TOOLS, INC.", ""), [], 0.0),
    (ISC_LICENSE_TEXT.replace("TOOLS", "TOOLS " * 20), [], 0.0),
    ("Is the MIT license better than the Apache-License?", ["apache", "mit"], 0.5),
    ("Released under the GPLv3.", ["gpl-3.0"], 0.9),
    (
        "Licensed under the GNU General Public License, version 2",
        ["gpl", "gpl-2.0"],
        0.9,
    ),
    ("Photo: CC BY-NC-SA 4.0", ["cc-by-nc-sa"], 0.9),
    ("A permit license ends with MIT", [], 0.0),
    ("license to spare", [], 0.0),
]


def test_allows_variation_only_in_optional_and_replaceable_regions(spark):
    scanned_df = scan_licenses(documents(spark, (text for text, *_ in CASES))).orderBy(
        "doc_id"
    )
    assert (
        list(map(tuple, scanned_df.select("text", "labels", "score").collect()))
        == CASES
    )


def test_automaton_finds_same_longest_matches_as_equivalent_regex(spark):
    template = LicenseTemplate("toy", "text", "a [b [c]] (d|b a) <gap:2> [<more:1>] c")
    pattern = re.compile("a(bc?)?(d|ba).{1,2}.?c")
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcde", k=30)) for _ in range(200)]

    def find_longest_matches(text):
        spans = ((first, last) for first in range(30) for last in range(first, 30))
        return list(
            {a: b for a, b in spans if pattern.fullmatch(text, a, b + 1)}.items()
        )

    scanned_df = scan_licenses(
        documents(spark, map(" ".join, texts)), [template]
    ).orderBy("doc_id")
    actual = [
        [(m.first_word, m.last_word) for m in row.matches]
        for row in scanned_df.collect()
    ]
    assert any(actual) and actual == list(map(find_longest_matches, texts))


@pytest.mark.parametrize("markup", ["[all optional]", "<gap:2> first", "a (b", "a b]"])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([LicenseTemplate("toy", "text", markup)])


def test_corpus_license_mentions_match_reference_sql(spark, snapshot):
    assert_matches_named_sql(
        queries.license_scan(spark, snapshot), "license_mentions", snapshot
    )


def test_handles_edge_case_documents_and_match_at_end_of_long_text(spark):
    scanned_df = scan_licenses(make_edge_case_documents_df(spark))
    empty_docs = rows(scanned_df.filter("n_words = 0"), "doc_id", "labels", "score")
    assert empty_docs == [(n, [], 0.0) for n in (1, 2, 3)] and scanned_df.count() == 8
    assert_other_columns_preserved(scanned_df, "matches", "score")
    (match,) = (
        scan_licenses(documents(spark, [f"{LONG_TEXT} MIT License"])).first().matches
    )
    assert tuple(match) == ("mit", "mention", 60_000, 60_001)
    assert scan_licenses(documents(spark, [])).collect() == []

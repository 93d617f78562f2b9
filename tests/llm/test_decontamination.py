"""Tests for detecting exact and parameterized copies of benchmark items. Items are synthetic."""

import re

import pytest

from earshot.llm import queries
from earshot.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    make_edge_case_documents_df,
    generate_text,
    table,
)
from tests.support import rows, values

QUESTION_TEMPLATE = (
    "{0} walks along the river for {1} {2} and then meets {3} at the old bridge. How far has {4} "
    "walked in {2} when {5} and {6} are both back at home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tovi", 12, "miles", "Ragna", "Tovi", "he", "Ragna"
)
SHORT_BENCHMARK_ITEM = "What is the capital of Zorland?"
CASES = {
    "copied": (BENCHMARK_ITEM, 0),
    "upper case": (BENCHMARK_ITEM.upper(), 0),
    "title case": (BENCHMARK_ITEM.title(), 0),
    "flattened": (re.sub(r"\W+", "\n", BENCHMARK_ITEM.lower()), 0),
    "half": (" ".join(BENCHMARK_ITEM.split()[:15]), 0),
    "new parameters": (
        QUESTION_TEMPLATE.format("Ulla", "3.5", "km", "Bo", "Ulla", "she", "Bo"),
        4,
    ),
    "short": (SHORT_BENCHMARK_ITEM, 0),
    "roles mixed up": (
        QUESTION_TEMPLATE.format("Ulla", 7, "km", "Bo", "Kim", "she", "Lev"),
        None,
    ),
    "slot of another type": (
        QUESTION_TEMPLATE.format(1, "Ulla", "Bo", 2, 3, "she", 4),
        None,
    ),
    "a phrase": (" ".join(BENCHMARK_ITEM.split()[:9]), None),
    "short with other names": ("Velm is the capital of Quarnia.", None),
}


def benchmark(spark, *items):
    return table(spark, "item_id long, text string", items)


def test_flags_only_copies_and_consistent_variants(spark, any_size):
    texts = (
        f"{generate_text(40, 1)} {text} {generate_text(40, 2)}"
        for text, _ in CASES.values()
    )
    items_df = benchmark(spark, (7, BENCHMARK_ITEM), (8, SHORT_BENCHMARK_ITEM))
    flagged_df = flag_contamination(documents(spark, texts), items_df)
    slots_df = flagged_df.selectExpr("doc_id", "get(matches, 0).changed_slots").orderBy(
        "doc_id"
    )
    actual = {name: row[1] for name, row in zip(CASES, slots_df.collect())}
    assert actual == {name: slots for name, (_, slots) in CASES.items()}


def collect_matches(spark, texts, items):
    """Map each text to its matches as (item index, matched words, changed slots) tuples."""
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark(spark, *enumerate(items))
    )
    return {
        row.text: [(m.item_id, m.matched_words, m.changed_slots) for m in row.matches]
        for row in flagged_df.collect()
    }


def test_matches_short_and_slot_heavy_items_with_changed_parameters(spark):
    template = (
        "{} drives {} miles in {} hours. How many miles does he drive in {} hours?"
    )
    items = [
        template.format("John", 60, 2, 5),
        "What is 15 percent of 200 dollars?",
        "Define zorbic drift.",
        "Add up 1 2 3 4 10 20 30 40 50 60 70 80 90 and halve the sum.",
    ]
    expected = {
        template.format("Mark", 90, 3, 7): [(0, 16, 4)],
        "Try this. What is 20 percent of 350 dollars? Easy.": [(1, 7, 2)],
        "Now define zorbic drift, please.": [(2, 3, 0)],
        "Observe zorbic drift.": [],
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14": [],
    }
    assert collect_matches(spark, expected, items) == expected


def test_matches_copied_passages_despite_case_changes_or_inconsistent_slots(spark):
    template = (
        "a trader at the market by the old harbour fills every basket with {} apples and {} pears "
        "and then asks how much fruit there is in all the baskets together"
    )
    items = [
        "who played the role of tovi quorley in the first film made by velm in zorland",
        template.format(2, 2),
        "how far is tovi from zorland after 3 hours if ragna rows at 5 mph to velm",
    ]
    expected = {
        "Who played the role of Tovi Quorley in the first film made by Velm in Zorland?": [
            (0, 16, 0)
        ],
        template.format(3, 5): [(1, 27, 0)],
        "How far is Tovi from Zorland after 4 hours if Ragna rows at 6 mph to Velm?": [
            (2, 17, 2)
        ],
    }
    assert collect_matches(spark, expected, items) == expected


def test_corpus_contamination_matches_13_gram_overlap(spark, snapshot):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = values(queries.read_table(spark, snapshot, "benchmark"), "text")
    docs = rows(queries.read_table(spark, snapshot, "documents"), "doc_id", "text")
    item_ngrams = set().union(*map(extract_ngrams, items))
    expected = [
        (doc_id, not item_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        rows(queries.benchmark_leaks(spark, snapshot), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = LONG_TEXT[-200:]
    duplicate = generate_text(80, 901)
    items_df = benchmark(
        spark, (None, suffix), (1, duplicate), (1, duplicate), (2, None), (3, "")
    )
    flagged_df = flag_contamination(make_edge_case_documents_df(spark), items_df)
    actual = rows(flagged_df.filter("contaminated"), "doc_id", "matches.item_id")
    assert actual == [(4, [None]), (5, [1]), (5, [1]), (6, [1])]
    assert_other_columns_preserved(flagged_df, "matches")
    clean_df = drop_contaminated(make_edge_case_documents_df(spark), items_df)
    assert values(clean_df, "doc_id") == [None, 1, 2, 3]
    assert clean_df.columns == make_edge_case_documents_df(spark).columns


@pytest.mark.parametrize(
    "texts, items", [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, texts, items):
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, *items))
    assert values(flagged_df, "contaminated") == [False] * len(texts)

"""Tests that data mixing follows weighted fair queueing, meets targets and is deterministic."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from earshot.llm.mixing import cyclic_weights, fixed_weights, plan_mix
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_other_columns_preserved,
    documents,
    make_edge_case_documents_df,
    table,
)
from tests.support import rows, values

LARGEST = 20


def test_interleaves_sources_up_to_capped_targets(spark, any_size):
    rng = random.Random(9)
    doc_counts = {"B": 10, "a": 400, "é": 60, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    records = [
        (i, "w " * rng.randint(1, LARGEST), "en", name)
        for i, name in enumerate(sources)
    ]
    mix = plan_mix(table(spark, DOCUMENTS_SCHEMA, records), cyclic_weights([5, 2, 1]))
    report = mix.report().collect()
    stream = mix.stream.orderBy("start").collect()

    sizes = {row.source: row.source_size for row in report}
    targets = {row.source: row.target for row in report}
    budget = sum(len(text) // 2 for _, text, *_ in records)
    unit_share = (budget - 3 * sizes["B"]) / 8
    expected = {
        "B": 3 * sizes["B"],
        "a": 2 * unit_share,
        "é": unit_share,
        None: 5 * unit_share,
    }
    assert targets == pytest.approx(expected)

    word_counts = Counter()
    for row in stream:
        word_counts[row.source] += row.size
        assert row.finish_time == pytest.approx(
            word_counts[row.source] / targets[row.source]
        )
    assert [row.finish_time for row in stream] == sorted(
        row.finish_time for row in stream
    )
    assert [row.start for row in stream] == [
        0,
        *accumulate(row.size for row in stream[:-1]),
    ]
    assert abs(word_counts.total() - budget) <= LARGEST / 2
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            sum(row.taken for row in source_rows)
            == word_counts[source]
            == pytest.approx(target, abs=LARGEST)
        )
        assert max(row.repeats for row in source_rows) <= min(
            min(row.repeats for row in source_rows) + 1, 3
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    corpus_df = documents(spark, ["equal size"] * 40)

    def sample_documents(df, seed):
        mix = plan_mix(df, fixed_weights({"web": 1}), budget=40, seed=seed)
        return rows(mix.take(df, start="offset"), "offset", "doc_id")

    baseline = sample_documents(corpus_df, 0)
    assert [offset for offset, _ in baseline] == list(range(0, 40, 2))
    assert (
        baseline
        == sample_documents(corpus_df.repartition(3), 0)
        != sample_documents(corpus_df, 1)
    )


def test_reports_and_samples_edge_case_documents_as_planned(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    mix = plan_mix(edge_case_df, fixed_weights({"web": 1, None: 1}))
    report = rows(mix.report(), "doc_id", "taken")
    assert set(report) == {
        (None, 240),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 240),
        (6, 240),
    }
    assert len(report) == 8
    sampled_df = mix.take(edge_case_df)
    assert Counter(values(sampled_df, "doc_id")) == {None: 3, 5: 6, 6: 3}
    assert_other_columns_preserved(sampled_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = plan_mix(documents(spark, texts), cyclic_weights([1]))
    assert rows(mix.report(), "target", "taken") == [(0.0, 0)] * len(texts)

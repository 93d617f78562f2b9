"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from earshot.llm import jaccard, queries
from earshot.llm.minhash import UNIVERSE_SIZE, CirculantMinHash
from earshot.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_matches_named_sql,
    assert_other_columns_preserved,
    generate_words,
    documents,
    make_edge_case_documents_df,
)
from tests.support import rows, values


def brute_force_components(texts, threshold):
    word_lists = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in word_lists
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if len(left & right) >= Fraction(threshold) * len(left | right):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def replace_random_words(words, num_edits, rng):
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus():
    """Generate edited copies, sliding windows, pages with shared boilerplate, and short texts."""
    rng = random.Random(3)
    base = generate_words(100, 0)
    boilerplate = generate_words(80, 1)
    texts = [
        replace_random_words(base, rng.randrange(6), rng)[: rng.randrange(90, 101)]
        for _ in range(120)
    ]
    texts += [(base + generate_words(200, 2))[i : i + 100] for i in range(0, 200, 8)]
    texts += [
        boilerplate + generate_words(30, 10 + n % 50)[: 30 - n // 50] for n in range(70)
    ]
    texts += [["Two", "words"], ["two\t", "WORDS"], ["É"], ["é"]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_corpus_groups_match_exact_similarity_join(spark, snapshot):
    assert_matches_named_sql(
        queries.near_duplicates(spark, snapshot), "near_copy_groups", snapshot
    )


@pytest.mark.parametrize("block_shingles", [2_000_000, 1_500])
def test_components_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = make_near_duplicate_corpus()
    config = SimilarityConfig(block_shingles=block_shingles)
    groups_df = near_duplicate_groups(documents(spark, texts), config)
    assert rows(groups_df, "doc_id", "component_id") == brute_force_components(
        texts, "0.8"
    )


def test_groups_large_cluster_without_tiled_verification(spark, monkeypatch):
    tiled_row_counts = []
    original_verify_tiles = jaccard.verify_tiles

    def count_and_verify(shingle_sets_df, *args):
        tiled_row_counts.append(shingle_sets_df.count())
        return original_verify_tiles(shingle_sets_df, *args)

    monkeypatch.setattr(jaccard, "verify_tiles", count_and_verify)
    rng = random.Random(4)
    base = generate_words(200, 0)
    cluster_df = documents(
        spark, (" ".join(replace_random_words(base, 1, rng)) for _ in range(1500))
    )
    groups_df = near_duplicate_groups(
        cluster_df, SimilarityConfig(block_shingles=5_000)
    )
    assert set(values(groups_df, "component_id")) == {0} and not any(tiled_row_counts)


def test_similarity_threshold_is_inclusive(spark):
    first = generate_words(104, 0)
    second = generate_words(104, 1)
    texts = map(" ".join, [first, first[:89], second, second[:88]])
    groups_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85))
    assert rows(groups_df.drop("kept")) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_minhash_uses_successive_circular_shifts_and_estimates_jaccard():
    hasher = CirculantMinHash(width=5, bands=200, rows_per_band=5, seed=0)
    shingles = np.random.default_rng(0).integers(0, 2**62, 1000)
    sig_a, sig_b = hasher.signatures([shingles[:800], shingles[200:]])
    indices = hasher.scatter[shingles[:800] % UNIVERSE_SIZE]
    permutation = hasher.unrolled[:UNIVERSE_SIZE]
    assert all(
        sig_a[shift] == np.roll(permutation, -shift)[indices].min()
        for shift in (0, 1, 999)
    )
    assert (sig_a == sig_b).mean() == pytest.approx(0.6, abs=0.05)


def test_returns_one_result_per_edge_case_row(spark):
    groups = (
        near_duplicate_groups(make_edge_case_documents_df(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [None, 1, 2, 3, 4, 5, 5, 5]
    assert [row.doc_id for row in groups if not row.kept] == [6]
    assert [row.doc_id for row in groups if not row.n_shingles] == [1, 2, 3]


def test_keeps_one_row_per_group_despite_exact_duplicates(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents_df(spark))
    assert values(deduped_df, "doc_id") == [None, 1, 2, 3, 4, 5]
    assert_other_columns_preserved(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

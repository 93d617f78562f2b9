"""Quality filtering based on distribution divergence.

Prose in a given language has a typical distribution of character classes and common words.
Symbol-heavy text, all-caps text, menus and keyword lists deviate from it. One pass over the corpus
fits both histograms for each language, and a second computes each document's Jensen-Shannon
distance from them. Neither pass shuffles documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import sanitize_text, with_fields
from earshot.llm.text_statistics import (
    CHARACTER_CLASSES,
    COMMON_WORDS,
    TextStatistics,
    compute_text_statistics,
)
from earshot.llm.texts import Vocabulary, iter_slices

# Shares are quantized to integers so that sums are exact regardless of partitioning.
CHARACTER_SHARE_SCALE = 1_000
WORD_SHARE_SCALE = 1_000_000
# Beyond this many distinct values the labels cannot be languages, and their references would not
# fit in a task's memory.
MAX_LANGUAGES = 10_000

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, character_distance double, word_distance double, "
    "reference_lang string, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances are in [0, 1].

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are in repeated windows. A histogram is only checked if it
    has at least ``guard_characters`` or ``guard_words`` samples. Small samples are noisier, so for
    n samples a limit is widened to ``sqrt(limit ** 2 + allowance / n)``. The two distances, each
    divided by its limit, must lie in the unit circle, so two moderate deviations can add up to a
    failure. A language with at least ``established_documents`` documents also serves as a
    reference for documents with other labels.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.18
    max_word_distance: float = 0.23
    guard_characters: int = 150
    guard_words: int = 30
    character_allowance: float = 30.0
    word_allowance: float = 10.0
    established_documents: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words for one language."""

    lang: str
    documents: int
    characters: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class References:
    """Reference distributions for all languages, and the vocabulary of their word histograms."""

    common_words: Sequence[str]
    languages: Sequence[LanguageReference]


def fit_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: Sequence[str] = COMMON_WORDS,
) -> References:
    """Fit a reference per ``lang`` on all texts that meet the base rules and minimum sample size.

    Character shares are medians and word shares are means over documents, which makes them robust
    to a minority of low-quality texts or a few long ones. A null ``lang`` is treated as "".
    """
    vocabulary = Vocabulary(common_words)
    num_classes = len(CHARACTER_CLASSES)
    median = F.percentile("step", 0.5, F.col("amount")).alias("median")
    language_rows = (
        documents.select(
            sanitize_text("lang").alias("lang"), sanitize_text("text").alias("text")
        )
        .mapInArrow(
            lambda batches: _aggregate_language_stats(batches, vocabulary, rules),
            "lang string, bin long, step long, amount long",
        )
        .groupBy("lang", "bin")
        .agg(median, F.sum("amount").alias("total"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bin", "median", "total")).alias("bins"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )

    def build_reference(lang: str, bins: list[list[int]]) -> LanguageReference:
        medians, totals = np.zeros((2, num_classes + vocabulary.unknown + 1))
        for bin_index, median, total in bins:
            medians[bin_index], totals[bin_index] = median, total
        return LanguageReference(
            lang,
            int(totals[0]),
            _normalize_counts(medians[:num_classes]),
            _normalize_counts(totals[num_classes:]),
        )

    return References(
        tuple(common_words), [build_reference(*row) for row in language_rows]
    )


def evaluate_quality(
    documents: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``VERDICT_SCHEMA`` columns to rows with ``text`` and ``lang``.

    Each document is compared with its own language and all established languages. The closest
    reference is used, so good prose is not rejected over a wrong or missing label. ``reason`` is
    the first failed rule: ``too_short``, ``repetitive`` or ``divergent``. If ``references`` is
    omitted, it is fitted on ``documents``. If no reference applies, the distances are null and
    only the base rules are checked.

    Null or empty texts have no words and are rejected. Long texts are not truncated. Rows are
    evaluated independently, so duplicates get the same verdict and empty input produces empty
    output. Existing columns are preserved unless an added column has the same name.
    """
    return with_fields(
        documents,
        _verdict_column(references or fit_references(documents, rules), rules),
    )


def drop_low_quality(
    documents: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return documents.where(
        _verdict_column(references or fit_references(documents, rules), rules)["kept"]
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 distance between each row of ``counts`` and the ``reference`` distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = _normalize_counts(counts)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _iter_text_statistics(
    texts: pa.Array, langs: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[TextStatistics, np.ndarray]]:
    labels = langs.to_numpy(zero_copy_only=False)
    offset = 0
    for chunk in iter_slices(texts):
        yield compute_text_statistics(chunk, vocabulary), labels[
            offset : offset + len(chunk)
        ]
        offset += len(chunk)


def _base_failures(
    stats: TextStatistics, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    is_repetitive = (
        100 * stats.n_repeat_words > rules.max_repeat_percent * stats.n_words
    )
    return stats.n_words < rules.min_words, is_repetitive


def _aggregate_language_stats(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield per-language document counts by character class share, then sums of word shares."""
    num_classes = len(CHARACTER_CLASSES)
    char_histograms = defaultdict(
        lambda: np.zeros((num_classes, CHARACTER_SHARE_SCALE + 1), np.int64)
    )
    word_sums = defaultdict(lambda: np.zeros((vocabulary.unknown + 1, 1), np.int64))
    for batch in batches:
        for stats, labels in _iter_text_statistics(
            batch["text"], batch["lang"], vocabulary
        ):
            failed = np.logical_or(*_base_failures(stats, rules))
            eligible = ~failed & (stats.common_words.sum(axis=1) >= rules.guard_words)
            for lang in set(labels[eligible]):
                lang_mask = eligible & (labels == lang)
                share_buckets = np.rint(
                    _normalize_counts(stats.characters[lang_mask])
                    * CHARACTER_SHARE_SCALE
                ).astype(int)
                np.add.at(
                    char_histograms[lang], (np.arange(num_classes), share_buckets), 1
                )
                word_shares = np.rint(
                    _normalize_counts(stats.common_words[lang_mask]) * WORD_SHARE_SCALE
                ).astype(np.int64)
                word_sums[lang][:, 0] += word_shares.sum(axis=0)
    for bin_offset, tables in ((0, char_histograms), (num_classes, word_sums)):
        for lang, table in tables.items():
            bins, share_buckets = np.nonzero(table)
            columns = {
                "bin": bin_offset + bins,
                "step": share_buckets,
                "amount": table[bins, share_buckets],
            }
            yield pa.record_batch({"lang": pa.repeat(lang, len(bins)), **columns})


def _verdict_column(references: References, rules: QualityRules) -> Column:
    vocabulary = Vocabulary(references.common_words)

    @F.arrow_udf(VERDICT_SCHEMA)
    def quality_verdict(texts: pa.Array, langs: pa.Array) -> pa.Array:
        chunks = _iter_text_statistics(texts, langs, vocabulary)
        return pa.concat_arrays(
            [_evaluate_batch(*chunk, references, rules) for chunk in chunks]
        )

    return quality_verdict.asNondeterministic()(
        sanitize_text("text"), sanitize_text("lang")
    )


def _evaluate_batch(
    stats: TextStatistics,
    labels: np.ndarray,
    references: References,
    rules: QualityRules,
) -> pa.Array:
    char_counts = stats.characters.sum(axis=1)
    term_counts = stats.common_words.sum(axis=1)
    squared_limits = [
        rules.max_character_distance**2
        + rules.character_allowance / np.maximum(char_counts, 1),
        rules.max_word_distance**2 + rules.word_allowance / np.maximum(term_counts, 1),
    ]
    has_enough_samples = [
        char_counts >= rules.guard_characters,
        term_counts >= rules.guard_words,
    ]
    limits = np.where(has_enough_samples, np.sqrt(squared_limits), np.inf)

    distances = np.full(limits.shape, np.nan)
    min_scaled_distance = np.full(len(labels), np.inf)
    closest_lang = np.full(len(labels), None, object)
    for reference in references.languages:
        lang_distances = np.array(
            [
                jensen_shannon_distance(stats.characters, reference.characters),
                jensen_shannon_distance(stats.common_words, reference.words),
            ]
        )
        scaled_distance = np.hypot(*(lang_distances / limits))
        is_applicable = (labels == reference.lang) | (
            reference.documents >= rules.established_documents
        )
        is_closer = (
            is_applicable
            & (stats.n_words > 0)
            & (scaled_distance < min_scaled_distance)
        )
        distances[:, is_closer], min_scaled_distance[is_closer] = (
            lang_distances[:, is_closer],
            scaled_distance[is_closer],
        )
        closest_lang[is_closer] = reference.lang

    failures = np.array(
        [*_base_failures(stats, rules), np.hypot(*(distances / limits)) > 1]
    )
    passed = ~failures.any(axis=0)
    reasons = np.array(["too_short", "repetitive", "divergent"])[
        failures.argmax(axis=0)
    ]
    columns = {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars(),
        "n_symbols": stats.of_class("markup"),
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": failures[0] | failures[1],
        "kept": passed,
        "character_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
        "reference_lang": pa.array(closest_lang, pa.string()),
        "reason": pa.array(reasons, pa.string(), mask=passed),
    }
    return pa.record_batch(columns).to_struct_array()

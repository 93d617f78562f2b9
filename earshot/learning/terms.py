"""Tokenization and term extraction. A term is a single word or a collocation."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.learning.features import UNSPACED_SCRIPTS
from earshot.plans.execution import built_once
from earshot.plans.joins import lookup_join
from earshot.plans.lookups import LookupFn, group_into_lists, map_with_lookup
from earshot.plans.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A token is a katakana run, one other unspaced character, a word or number, or a run of symbols.
SPACED_SCRIPT_CHAR = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]]"
TOKEN_PATTERN = rf"[\p{{IsKatakana}}ー]+|{SPACED_SCRIPT_CHAR}+(?:['-]{SPACED_SCRIPT_CHAR}+)*+|\p{{L}}|[^\s\p{{L}}\p{{N}}]+"
# Fast path: consume a run of already space-delimited ASCII tokens in a single match.
ASCII_TOKENS_PATTERN = "[a-z0-9][a-z0-9 ]*(?= )"
WORD_PATTERN = r"^\p{L}\P{N}*$"
# Detects non-words by ASCII characters only, where Arrow and Java regexes always agree.
NON_WORD_PATTERN = "^$|^[[:punct:]]|[0-9]"
# Spark's built-in stop word lists to load. Other languages have no stop word list.
STOP_WORD_LANGUAGES = (
    "english",
    "spanish",
    "german",
    "french",
    "italian",
    "portuguese",
    "russian",
)


def tokenize_to_string(text_col: str) -> Column:
    """Tokenize ``text_col`` into a lowercase, space-delimited string."""
    tokens = F.regexp_extract_all(
        F.lower(text_col), F.lit(f"{ASCII_TOKENS_PATTERN}|{TOKEN_PATTERN}"), 0
    )
    return F.array_join(tokens, " ")


@built_once
def is_content(name: str) -> Column:
    """Check whether the named column holds a word that is not a stop word."""
    stop_words_sql = "', '".join(
        word.replace("'", r"\'") for word in _load_stop_words().to_pylist()
    )
    return F.col(name).rlike(WORD_PATTERN) & F.expr(
        f"{name} NOT IN ('{stop_words_sql}')"
    )


def with_terms(
    texts: DataFrame, id_col: str, min_texts: int, min_share: float
) -> DataFrame:
    """Replace ``tokens`` (from ``tokenize_to_string``) with each text's distinct ``terms``.

    Adjacent words merge into one term if the bigram occurs in at least ``min_texts`` texts and at
    least ``min_share`` of each word's texts. Stop words, numbers and punctuation are dropped.
    """
    tokens = F.split("tokens", " +")
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(tokens, next_tokens, lambda a, b: F.concat(a, F.lit(" "), b))
    collocations = _find_collocations(texts, min_texts, min_share)
    extract_terms = partial(_extract_terms, _load_stop_words())
    terms_df = map_with_lookup(
        texts,
        id_col,
        "tokens",
        bigrams,
        collocations,
        extract_terms,
        schemas.STRING_ARRAY,
    )
    return terms_df.withColumnRenamed("tokens", "terms")


@built_once
def _load_stop_words() -> pa.Array:
    word_lists = map(StopWordsRemover.loadDefaultStopWords, STOP_WORD_LANGUAGES)
    return pa.array(sorted(set().union(*word_lists)))


def _find_collocations(texts: DataFrame, min_texts: int, min_share: float) -> DataFrame:
    """Return each bigram collocation (``words``) and the separator that joins it (``glue``)."""
    doc_freqs = materialize(
        texts.select("tokens")
        .mapInArrow(
            partial(_count_document_frequencies, _load_stop_words()),
            "words string, texts long",
        )
        .groupBy("words")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= min_texts)
    )
    is_bigram = F.col("words").contains(" ")
    unigrams = doc_freqs.where(~is_bigram & is_content("words"))
    bigrams = doc_freqs.where(is_bigram)
    for side, index in (("a", 1), ("b", -1)):
        bigrams = bigrams.withColumn(side, F.substring_index("words", " ", index))
        bigrams = lookup_join(bigrams, unigrams.toDF(side, f"with_{side}"), [side])
    separator = F.when(F.col("b").rlike(f"^[{UNSPACED_SCRIPTS}]"), "").otherwise(" ")
    is_collocation = F.col("texts") >= F.greatest("with_a", "with_b") * min_share
    return bigrams.where(is_collocation).select("words", separator.alias("glue"))


def _count_document_frequencies(
    stop_words: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield unigram and bigram document frequencies for each batch."""
    for batch in batches:
        row_ids, words, bigram_starts, bigrams = _words(batch["tokens"], stop_words)
        for _, ngrams in (
            _deduplicate_per_text(row_ids, words),
            _deduplicate_per_text(row_ids[bigram_starts], bigrams),
        ):
            counts = np.bincount(ngrams.indices.to_numpy())
            yield pa.record_batch({"words": ngrams.dictionary, "texts": counts})


def _extract_terms(
    stop_words: pa.Array, tokens: pa.Array, find_glue: LookupFn
) -> pa.Array:
    """Return the distinct terms of each text in a batch, in order of first occurrence."""
    row_ids, words, bigram_starts, bigrams = _words(tokens, stop_words)
    separators = find_glue(bigrams).cast(words.type)
    empty_string = pa.scalar("", words.type)
    joins_next = np.zeros(len(words), bool)
    joins_next[bigram_starts] = separators.is_valid()
    prefixes = pc.binary_join_element_wise(
        words.filter(joins_next), separators.drop_null(), empty_string
    )
    segments = pc.replace_with_mask(words, joins_next, prefixes)
    term_ends = np.flatnonzero(~joins_next)
    term_segments = pa.ListArray.from_arrays(np.r_[0, term_ends + 1], segments)
    row_ids, terms = _deduplicate_per_text(
        row_ids[term_ends], pc.binary_join(term_segments, empty_string)
    )
    return group_into_lists(row_ids, terms.dictionary_decode(), len(tokens))


def _words(
    tokens: pa.Array, stop_words: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array]:
    """Extract content words, returning row indices, words, bigram start indices and bigrams."""
    token_lists = pc.ascii_split_whitespace(tokens)
    encoded = token_lists.flatten().dictionary_encode()
    is_non_word = pc.match_substring_regex(encoded.dictionary, NON_WORD_PATTERN)
    content_mask = pc.invert(
        pc.or_(is_non_word, pc.is_in(encoded.dictionary, stop_words))
    )
    positions = np.flatnonzero(content_mask.take(encoded.indices))
    row_ids = pc.list_parent_indices(token_lists).to_numpy()[positions]
    words = token_lists.flatten().take(positions)
    bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(row_ids) == 0))
    space = pa.scalar(" ", words.type)
    bigrams = pc.binary_join_element_wise(
        words.take(bigram_starts), words.take(bigram_starts + 1), space
    )
    return row_ids, words, bigram_starts, bigrams


def _deduplicate_per_text(
    row_ids: np.ndarray, items: pa.Array
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Deduplicate ``items`` within each text, returning the remaining row indices and items."""
    encoded = items.dictionary_encode()
    vocab_size = len(encoded.dictionary)
    row_ids, codes = np.divmod(
        pd.unique(row_ids * vocab_size + encoded.indices.to_numpy()), vocab_size
    )
    return row_ids, pa.DictionaryArray.from_arrays(codes, encoded.dictionary)

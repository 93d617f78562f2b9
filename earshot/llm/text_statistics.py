"""Per-text counts and histograms used by the quality rules and the classifier."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from earshot.llm.texts import (
    ALPHANUMERIC,
    GOLDEN_GAMMA,
    NON_NEWLINE,
    NON_SPACE,
    TextBatch,
    Vocabulary,
    WordBatch,
    window_hashes,
)

REPEAT_WINDOW = 5

# The most frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as by at this be are from or an not have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se",
    "es": "de la que el en y a los del se las por un para con no una su al lo como",
    "it": "di e il la che in a per un del non è una della con le si da",
    "pt": "de a o que e do da em um para com não uma os no se na por",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan",
    "ru": "и в не на что с по как это из к у за от",
}
COMMON_WORDS = tuple(dict.fromkeys(" ".join(FUNCTION_WORDS.values()).split()))

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "markup",
    "symbol",
    "control",
)
LISTED_CHARACTERS = {"space": " \t\n\v\f\r", "emphasis": "!?", "markup": "#*$%&|<>"}
# All other characters are classified by Unicode general category, or by its first letter.
CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "Z": "punctuation",
    "S": "symbol",
    "C": "control",
}


def character_class(character: str) -> int:
    """Return the index of a character's class in ``CHARACTER_CLASSES``."""
    category = unicodedata.category(character)
    default_class = CATEGORY_CLASSES.get(category) or CATEGORY_CLASSES[category[0]]
    overrides = (
        name for name, members in LISTED_CHARACTERS.items() if character in members
    )
    return CHARACTER_CLASSES.index(next(overrides, default_class))


# Bytes of multi-byte characters map to a sentinel class that is excluded from the counts.
BYTE_CLASSES = bytes(
    character_class(chr(code)) if code < 128 else len(CHARACTER_CLASSES)
    for code in range(256)
)


@dataclass(frozen=True)
class TextStatistics:
    """Statistics for a batch, with one array element or histogram row per text.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts
    duplicates of earlier lines. ``n_repeat_words`` counts words in 5-grams repeated within the text.
    ``common_words`` counts alphanumeric terms, with out-of-vocabulary terms in the last column.
    """

    n_words: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    characters: np.ndarray
    common_words: np.ndarray

    def of_class(self, name: str) -> np.ndarray:
        """Return the number of code points in the given character class for each text."""
        return self.characters[:, CHARACTER_CLASSES.index(name)]

    def word_chars(self) -> np.ndarray:
        """Return the number of code points in each text, excluding ASCII whitespace."""
        return self.characters.sum(axis=1) - self.of_class("space")


def compute_text_statistics(values: pa.Array, vocabulary: Vocabulary) -> TextStatistics:
    """Compute statistics for a slice of texts. Lines and n-grams are compared by 64-bit hash."""
    texts = TextBatch(values)
    words = texts.words(NON_SPACE)
    terms = texts.words(ALPHANUMERIC, lower=True)
    n_lines, n_dup_lines = _count_lines(texts, words)
    return TextStatistics(
        n_words=words.counts(),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        characters=_character_histograms(texts),
        common_words=_histograms(
            vocabulary.numbers(terms), terms.bounds, vocabulary.unknown + 1
        ),
    )


def _histograms(bins: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    n_rows = len(offsets) - 1
    flat_indices = np.repeat(np.arange(n_rows) * width, np.diff(offsets)) + bins
    return np.bincount(flat_indices, minlength=n_rows * width).reshape(n_rows, width)


def _character_histograms(texts: TextBatch) -> np.ndarray:
    data = np.frombuffer(texts.data, np.uint8)
    classes = np.frombuffer(texts.data.translate(BYTE_CLASSES), np.uint8).copy()
    non_ascii = data[data >= 0x80].tobytes().decode().encode("utf-32-le")
    codes, inverse = np.unique(np.frombuffer(non_ascii, "<u4"), return_inverse=True)
    classes[data >= 0xC0] = np.array(
        [character_class(chr(code)) for code in codes], int
    )[inverse]
    counts = _histograms(classes, texts.offsets, len(CHARACTER_CLASSES) + 1)[:, :-1]
    # Exclude the newline terminator that TextBatch appends to each text.
    counts[:, CHARACTER_CLASSES.index("space")] -= 1
    return counts


def _count_lines(texts: TextBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.words(NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners()[has_words]
    _, first_indices = np.unique(
        _text_scoped_keys(lines.hashes[has_words], text_indices), return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=texts.count)
    return n_lines, n_lines - np.bincount(
        text_indices[first_indices], minlength=texts.count
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    text_indices = words.owners()
    ngram_hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = _text_scoped_keys(ngram_hashes[starts], text_indices[starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.bounds) - 1)


def _text_scoped_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that equal hashes match only within the same text."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA

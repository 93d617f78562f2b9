"""Lexicon-based sentiment scoring and labeling.

Words are matched as substrings of the lowercased text, and negation is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.logic import any_of, round_for_comparison, first_label


@dataclass(frozen=True)
class WordLists:
    """Lowercase words that indicate positive or negative sentiment."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]


# Default word lists for lexicon_score.
LEXICON = WordLists(
    positive=("good", "great", "love", "excellent", "amazing", "fantastic"),
    negative=("bad", "hate", "terrible", "awful", "poor", "worst"),
)
# Default word lists and score magnitude for keyword-based sentiment.
KEYWORDS = WordLists(
    positive=("great", "love", "amazing", "excellent"),
    negative=("terrible", "bad", "hate", "worst"),
)
KEYWORD_SCORE = 0.8

LABELS = ("positive", "negative", "neutral")
# Scores within this margin of zero are neutral.
NEUTRAL_MARGIN = 0.2
# Exclusive lower bound on the mean score for each band.
BANDS = {"Very Positive": 0.3, "Positive": 0.1, "Neutral": -0.1, "Negative": -0.3}
LOWEST_BAND = "Very Negative"


def is_usable_score(score: Column) -> Column:
    """Return whether a score is in [-1, 1]."""
    return score.between(-1.0, 1.0)


def sentiment_category(score: Column) -> Column:
    """Classify a score as ``positive``, ``negative`` or ``neutral``. A null score is neutral."""
    return first_label(
        {"positive": score > NEUTRAL_MARGIN, "negative": score < -NEUTRAL_MARGIN},
        "neutral",
    )


def sentiment_band(mean_score: Column) -> Column:
    """Bucket a mean score into one of five bands. A null mean falls into the lowest band."""
    mean = round_for_comparison(mean_score)
    return first_label(
        {band: mean > threshold for band, threshold in BANDS.items()}, LOWEST_BAND
    )


def label_counts(label: Column, suffix: str = "") -> list[Column]:
    """Return aggregate expressions that count the rows for each sentiment label."""
    return [F.count_if(label == name).alias(name + suffix) for name in LABELS]


def lexicon_score(text: Column, words: WordLists = LEXICON) -> Column:
    """Score text from -1 to 1 as (positive - negative) / total matches, counting each word once.

    Text with no matches scores zero; null text returns null.
    """
    lower_text = F.lower(text)
    positive_count, negative_count = (
        sum((lower_text.contains(word).cast("int") for word in word_list), F.lit(0))
        for word_list in (words.positive, words.negative)
    )
    return (positive_count - negative_count) / F.greatest(
        positive_count + negative_count, F.lit(1)
    )


def keyword_label(text: Column, words: WordLists = KEYWORDS) -> Column:
    """Label text by keyword match. Any positive match takes precedence over negative matches."""
    lower_text = F.lower(text)
    return first_label(
        {
            "positive": any_of(lower_text.contains(word) for word in words.positive),
            "negative": any_of(lower_text.contains(word) for word in words.negative),
        },
        "neutral",
    )


def keyword_score(label: Column) -> Column:
    """Map a keyword label to its fixed score."""
    return (
        F.when(label == "positive", KEYWORD_SCORE)
        .when(label == "negative", -KEYWORD_SCORE)
        .otherwise(0.0)
    )

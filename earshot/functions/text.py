"""Normalization of names, hashtags and locations. Trimming removes spaces only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def brand_key(name: Column) -> Column:
    """Normalize a brand name for matching: trim and uppercase."""
    return F.upper(F.trim(name))


def term_key(term: Column) -> Column:
    """Normalize a platform, topic or emotion for matching: trim and lowercase."""
    return F.lower(F.trim(term))


def hashtag_key(tag: Column) -> Column:
    """Normalize a hashtag for matching: trim, strip any leading ``#`` and lowercase."""
    return F.lower(F.ltrim(F.trim(tag), F.lit("#")))


def distinct_keys(values: Column, key_func: Callable[[Column], Column]) -> Column:
    """Normalize a string array with ``key_func`` and return the distinct non-empty keys."""
    return F.array_distinct(
        F.filter(F.transform(values, key_func), lambda value: value != "")
    )


def empty_string_array() -> Column:
    """Return an empty array of strings."""
    return F.array().cast("array<string>")


def longer_than(text: Column, limit: int) -> Column:
    """Return whether ``text`` has more than ``limit`` code points. Null text returns false."""
    # Check byte length first: it needs no scan and short-circuits for nearly every value.
    return F.coalesce(
        (F.octet_length(text) > limit) & (F.length(text) > limit), F.lit(False)
    )


def place_columns(location: Column) -> dict[str, Column]:
    """Split a "city, region, country" location into country, region and city columns.

    The country is the last part. The city is the first of two or more parts, and the region is
    the second-to-last of three or more. Missing or empty parts are null.
    """
    comma_count = F.octet_length(location) - F.octet_length(
        F.replace(location, F.lit(","), F.lit(""))
    )

    def clean_part(value: Column, min_commas: int) -> Column:
        return F.when(
            (comma_count >= min_commas) & (F.trim(value) != ""), F.trim(value)
        )

    return {
        "country": clean_part(F.substring_index(location, ",", -1), 0),
        "region": clean_part(
            F.substring_index(F.substring_index(location, ",", -2), ",", 1), 2
        ),
        "city": clean_part(F.substring_index(location, ",", 1), 1),
    }

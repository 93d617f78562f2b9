"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 with the replacement character."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash for joining per-text results to all rows with that text."""
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key, so null values match each other."""
    return F.to_json(F.array(value))


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_cols``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_rows(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse ``pack_rows`` and append ``extra_cols``, replacing columns of the same name."""
    extra_cols = extra_cols or {}
    names: Sequence[str] = df.schema["row"].dataType.names
    original_cols = [
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *original_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing columns of the same name."""
    packed_df = pack_rows(df, fields=struct)
    names = packed_df.schema["fields"].dataType.names
    return unpack_rows(packed_df, {name: F.col("fields")[name] for name in names})

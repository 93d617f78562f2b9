"""Test corpus builders and assertions. All texts, people and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.llm import sql
from tests.support import assert_same_rows, make_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
FUNCTION_WORDS = {"en": "the of and to a in is that", "de": "der die und den von zu"}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row kept SCORE size start matches host text_key entry words id node a.b".split()
)


def table(spark: SparkSession, ddl: str, records: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, coalesced to two partitions. Trailing nulls may be omitted."""
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark, schema, (dict(zip(schema.names, row)) for row in records)
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from one source, with sequential IDs from 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        ((i, text, "en", "web") for i, text in enumerate(texts)),
    )


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(num_words)]


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are function words."""
    rng = random.Random(-seed - 1)
    words = [
        rng.choice(FUNCTION_WORDS[lang].split()) if rng.random() < 0.35 else word
        for word in generate_words(num_words, seed)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


LONG_TEXT = generate_text(60_000, 900)
# Covers nulls in every column; empty, blank and long texts; a duplicate row; and a duplicate text.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", "web"),
    (4, LONG_TEXT, "en", "books"),
    (5, generate_text(80, 901), None, "web"),
    (5, generate_text(80, 901), None, "web"),
    (6, generate_text(80, 901), "en", None),
    (None, generate_text(80, 902), "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


def assert_other_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    column_names = [name.lower() for name in result_df.columns]
    assert len(set(column_names)) == len(column_names)
    other_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert set(rows(result_df, *other_columns)) == {("mine",) * len(other_columns)}


def assert_matches_named_sql(
    result_df: DataFrame, query_name: str, data_dir: str, **tables: pa.Table
) -> None:
    """Assert that ``result_df`` matches the named SQL query in DuckDB, on that query's columns."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        for view_name, arrow_table in tables.items():
            conn.from_arrow(arrow_table).create_view(view_name)
        expected = conn.sql(sql.statement(query_name))
        assert_same_rows(rows(result_df, *expected.columns), expected.fetchall())

"""Test data builders and assertion helpers. All posts and brands are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from earshot import schemas
from earshot.operators.staging import stage_posts
from earshot.sources.readers import INPUT_SCHEMAS

TODAY = date(2024, 6, 30)
NOON = datetime(2024, 6, 30, 12)
# Results are rounded to at most nine decimal places, so correct results differ by less than this.
TOLERANCE = 1.5e-9


def june(day: int) -> date:
    return date(2024, 6, day)


def post(
    id: str = "p1", *, brand: str | None = "Acme", score: float | None = 0.0, **fields
) -> dict:
    """Build a raw post whose defaults pass staging validation. ``fields`` overrides them."""
    return {
        "id": id,
        "text": "a post",
        "brand_mentioned": brand,
        "timestamp": NOON,
        "platform": "twitter",
        "original_sentiment_score": score,
        "processing_timestamp": NOON,
        "ingestion_date": TODAY,
        **fields,
    }


def payload(id: str = "p1", **fields) -> dict:
    """Build the queue payload for a post, omitting the columns populated at ingestion."""
    return {
        name: value
        for name, value in post(id, **fields).items()
        if name in schemas.POST.names
    }


def make_message(
    message_id: int, payload: Mapping | str | None, enqueued_at: datetime = NOON
) -> dict:
    """Build a queue message. Mapping payloads are serialized to JSON; strings are unchanged."""
    if isinstance(payload, Mapping):
        payload = json.dumps(payload, default=lambda value: value.isoformat())
    return {"message_id": message_id, "payload": payload, "enqueued_at": enqueued_at}


def make_analysis_post(post_seq: int, text: str | None = "a post", **fields) -> dict:
    return {
        "post_seq": post_seq,
        "run_date": TODAY,
        "id": f"p{post_seq}",
        "text": text,
        **fields,
    }


def make_insight(label: str = "neutral", score: float = 0.0, **fields) -> dict:
    """Build a minimal valid insight reply, extended with ``fields``."""
    return {"sentiment": {"sentiment_score": score, "sentiment_label": label}, **fields}


def make_reply(
    reply_id: int, post_seq: int, body: object, kind: str = "insights", **fields
) -> dict:
    """Build a model reply record, serializing ``body`` to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    ids = {"reply_id": reply_id, "post_seq": post_seq}
    return {**ids, "kind": kind, "reply": text, "received_at": NOON, **fields}


def make_log_entry(execution_id: str, status: str | None, **fields) -> dict:
    """Build an execution log entry for an attempt that started at noon."""
    run = {"execution_id": execution_id, "job_name": "job", "execution_date": TODAY}
    return {**run, "start_time": NOON, "status": status, **fields}


def make_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    records = list(records)
    assert not {key for record in records for key in record} - set(schema.names)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``records``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_raw_df(spark: SparkSession, posts: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.RAW_POSTS, posts)


def make_staged_df(spark: SparkSession, posts: Iterable[Mapping]) -> DataFrame:
    return stage_posts(make_raw_df(spark, posts))


def make_brand_master_df(
    spark: SparkSession, *names: str, **columns: list
) -> DataFrame:
    """Build a brand master DataFrame with sequential IDs starting at 1."""
    records = [
        {
            "brand_id": i + 1,
            "brand_name": name,
            **{key: values[i] for key, values in columns.items()},
        }
        for i, name in enumerate(names)
    ]
    return make_df(spark, schemas.BRAND_MASTER, records)


def append_parquet_file(
    directory: Path, schema: StructType, records: Iterable[Mapping]
) -> Path:
    """Write ``records`` to a new Parquet file in ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    file_path = directory / f"{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, records), file_path)
    return file_path


def list_data_files(path: str) -> set[Path]:
    """Return a partitioned table's data files, used to detect which partitions a job rewrote."""
    return set(Path(path).glob("*=*/part-*"))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_row_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path) -> int:
    """Assert that ``df`` matches a DuckDB query's columns, types and rows. Return the row count."""
    expected = run_sql(query, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    with duckdb.connect() as conn:
        assert conn.from_arrow(actual).types == conn.from_arrow(expected).types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def run_sql(query: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(query).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors rarely affect row order."""
    exact_keys = [
        _value_sort_key(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_keys, [_value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("number", round(value, 6))
    if isinstance(value, int):
        return "number", value
    return type(value).__name__, (
        value if isinstance(value, (str, date)) else repr(value)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted

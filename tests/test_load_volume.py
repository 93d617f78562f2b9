"""Tests that post loads avoid unnecessary shuffles and I/O."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs import posts
from earshot.operators.versions import freshest_versions
from earshot.queries import snapshot
from earshot.session import temporary_settings
from earshot.sources.table import (
    CODEC_SETTING,
    MAX_ALIGNED_SPLIT,
    SPLIT_SETTING,
    Table,
    get_write_settings,
)
from earshot.streaming.ingestion import ingest_raw_posts
from tests.support import (
    list_data_files,
    append_parquet_file,
    june,
    get_executed_plan,
    post,
    make_raw_df,
    rows,
    values,
)

POST_VERSIONS = [
    post("sole"),
    post("undated", ingestion_date=None),
    *[post("copied")] * 2,
    *(
        post(post_id, likes=n, ingestion_date=june(n))
        for post_id in ("moved", None)
        for n in (1, 2)
    ),
]


@pytest.fixture
def write_plans(monkeypatch):
    plans, original_save = {}, Table._save

    def spy_save(table, df, *args):
        plans[table.path] = get_executed_plan(df)
        original_save(table, df, *args)

    monkeypatch.setattr(Table, "_save", spy_save)
    return plans


def test_date_aligned_files_are_ingested_without_shuffle(
    warehouse, tmp_path, write_plans
):
    for day in range(1, 4):
        append_parquet_file(
            tmp_path / "in",
            schemas.RAW_POSTS,
            [post(f"p{day}", ingestion_date=june(day))],
        )
    ingest_raw_posts(warehouse, str(tmp_path / "in")).awaitTermination()
    assert "Exchange" not in write_plans[warehouse.raw_posts.path]
    assert values(warehouse.raw_posts.read(), "id") == ["p1", "p2", "p3"]


def test_unaligned_input_is_repartitioned_by_date(spark, tmp_path):
    day_col = F.date_add(F.lit(june(1)), (F.col("id") % 3).cast("int"))
    unaligned_df = spark.range(0, 60, 1, 10).withColumn("day", day_col)
    table = Table(spark, str(tmp_path / "table"), unaligned_df.schema, "day")
    table.append_scan(unaligned_df)
    assert len(list_data_files(table.path)) == 3 and rows(table.read()) == rows(
        unaligned_df
    )


@pytest.mark.parametrize("given, used", [("1g", MAX_ALIGNED_SPLIT), ("1m", 1024**2)])
def test_split_size_is_capped_but_never_increased(spark, given, used):
    with temporary_settings(spark, {SPLIT_SETTING: given}):
        assert get_write_settings(spark, aligned=True)[SPLIT_SETTING] == str(used)


def test_initial_merge_keeps_latest_versions(spark, warehouse, any_size):
    versions_df = make_raw_df(spark, POST_VERSIONS)
    assert posts.merge_posts(warehouse.current_posts, versions_df) == 5
    assert rows(warehouse.current_posts.read()) == rows(freshest_versions(versions_df))


def test_initial_merge_compares_only_duplicate_ids(spark, warehouse, monkeypatch):
    compared_ids = set()

    def spy_freshest_versions(versions_df):
        compared_ids.update(values(versions_df, "id"))
        return freshest_versions(versions_df)

    monkeypatch.setattr(posts, "freshest_versions", spy_freshest_versions)
    posts.merge_posts(warehouse.current_posts, make_raw_df(spark, POST_VERSIONS))
    assert compared_ids == {"copied", "moved", None}


@pytest.mark.parametrize("ids, kept", [("", 0), ("ab", 2), ("aa", 1)])
def test_initial_merge_handles_empty_unique_and_all_duplicate_input(
    spark, warehouse, ids, kept
):
    assert (
        posts.merge_posts(warehouse.current_posts, make_raw_df(spark, map(post, ids)))
        == kept
    )


def test_warehouse_loads_raw_posts_without_shuffle(
    spark, tmp_path, monkeypatch, write_plans
):
    append_parquet_file(
        tmp_path / "raw_social_posts.parquet", schemas.RAW_POSTS, [post()]
    )
    append_parquet_file(
        tmp_path / "brand_master.parquet", schemas.BRAND_MASTER, [{"brand_id": 1}]
    )
    monkeypatch.setattr(snapshot, "refresh_warehouse", lambda *_, **__: None)
    raw_table = snapshot.create_loaded_warehouse(
        spark, str(tmp_path), june(30)
    ).raw_posts
    assert "Exchange" not in write_plans[raw_table.path] and values(
        raw_table.read(), "id"
    ) == ["p1"]


@pytest.mark.parametrize(
    "settings, codec", [({}, "ZSTD"), ({CODEC_SETTING: "snappy"}, "SNAPPY")]
)
def test_tables_default_to_zstd_unless_session_sets_codec(
    spark, warehouse, settings, codec
):
    raw_table = warehouse.raw_posts
    with temporary_settings(spark, settings):
        raw_table.append(make_raw_df(spark, [post("kept"), post("gone")]))
        raw_table.delete_where(F.col("id") == "gone")
    (file,) = list_data_files(raw_table.path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec

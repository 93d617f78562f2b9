"""Test that table writes modify only affected partitions and recover from mid-write crashes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.schemas import DATE, LONG, STRING, build_schema
from earshot.sources.table import Table
from tests.support import (
    list_data_files,
    append_parquet_file,
    make_df,
    june,
    rows,
    values,
)

SCHEMA = build_schema(day=DATE, name=STRING, value=LONG)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, "day", ["name"])


@pytest.fixture
def given(spark):
    def build_df(*tuples):
        records = [
            {"day": day and june(day), "name": name, "value": n}
            for day, name, n in tuples
        ]
        return make_df(spark, SCHEMA, records)

    return build_df


def simulate_partial_write(monkeypatch, partition):
    """Patch the next write to complete, delete the given partition and raise SimulatedCrash."""
    original_write = Table._write

    def failing_write(self, *args):
        monkeypatch.setattr(Table, "_write", original_write)
        original_write(self, *args)
        shutil.rmtree(Path(self.path, partition))
        raise SimulatedCrash

    monkeypatch.setattr(Table, "_write", failing_write)


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [
        ("day", "date"),
        ("name", "string"),
        ("value", "bigint"),
    ]
    assert table.read().isEmpty() and table.partitions() == set()


def test_replace_overwrites_only_target_partitions(table, given):
    table.append(
        given((1, "kept", 1), (2, "old", 2), (3, "emptied", 3), (None, "undated", 4))
    )
    assert table.replace(given((2, "new", 5)), [june(3), None, june(9)]) == {june(2)}
    assert values(table.read(), "name") == ["kept", "new"]
    assert table.partitions() == {june(1), june(2)}


def test_overwrite_and_delete_preserve_unrelated_files(table, given):
    table.append(given((1, "a", 1)))
    unrelated_file = Path(table.path, "_notes.txt")
    unrelated_file.write_text("not ours")
    table.replace_all(given((2, "b", 2)))
    table.delete_where(F.lit(True))
    assert table.read().isEmpty() and unrelated_file.read_text() == "not ours"


def test_externally_written_directory_is_never_overwritten(table, given):
    given((1, "theirs", 1)).write.partitionBy("day").parquet(table.path)
    table.append(given((2, "ours", 2)))
    for operation in (
        lambda: table.replace(given((1, "ours", 3))),
        lambda: table.clear([june(1)]),
        lambda: table.delete_where(F.lit(True)),
    ):
        with pytest.raises(PermissionError):
            operation()
    assert values(table.read(), "name") == ["ours", "theirs"]


def test_rows_are_clustered_within_each_file(table, given):
    table.append(given(*((1 + n % 2, f"name{n * 7 % 50:02}", n) for n in range(50))))
    for file in list_data_files(table.path):
        names = pq.ParquetFile(file).read()["name"].to_pylist()
        assert len(names) == 25 and names == sorted(names)


def test_append_raises_on_missing_column(table, given):
    with pytest.raises(Exception, match="value"):
        table.append(given((1, "a", 1)).drop("value"))


def test_upsert_moves_deletes_and_inserts_keys(table, given):
    table.append(
        given(
            (1, "moved", 1),
            (1, "moved", 1),
            (2, "gone", 2),
            (2, "beside", 3),
            (3, "far", 4),
        )
    )
    unaffected_files = {
        file for file in list_data_files(table.path) if "06-03" in file.parent.name
    }
    changes_df = given(
        (None, "moved", 5), (9, "gone", None), (9, "unknown", None), (4, "new", 6)
    )
    for _ in range(2):
        table.upsert(changes_df, ["name"], delete=F.col("value").isNull())
        assert rows(table.read(), "name", "value") == [
            ("beside", 3),
            ("far", 4),
            ("moved", 5),
            ("new", 6),
        ]
    assert unaffected_files <= list_data_files(table.path)
    assert not list(Path(table.path, "_journal").iterdir())


def test_interrupted_partition_rewrite_recovers_without_data_loss(
    table, given, monkeypatch
):
    table.append(
        given((1, "kept", 1), (1, "kept", 1), (1, "expired", 0), (2, "expired", 0))
    )
    simulate_partial_write(monkeypatch, "day=2024-06-01")
    with pytest.raises(SimulatedCrash):
        table.delete_where(F.col("value") == 0)
    table.append(given((1, "later", 2)))
    table.delete_where(F.col("value") == 0)
    assert values(table.read(), "name") == ["kept", "kept", "later"]


def test_retry_of_partial_load_appends_only_missing_rows(table, given, monkeypatch):
    batch_df = given((1, "twice", 1), (1, "twice", 1), (2, "lost", 2))
    table.append_once(given((1, "twice", 1)), "earlier")
    simulate_partial_write(monkeypatch, "day=2024-06-02")
    with pytest.raises(SimulatedCrash):
        table.append_once(batch_df, "load")
    files_before = list_data_files(table.path)
    for _ in range(2):
        table.append_once(batch_df, "load")
    assert values(table.read(), "name") == ["lost", "twice", "twice", "twice"]
    assert len(
        list_data_files(table.path) - files_before
    ) == 1 and files_before <= list_data_files(table.path)


def test_temporary_files_from_failed_write_are_never_committed(table, given):
    stale_dir = Path(table.path, "_temporary", "0", "task_0_m_000000", "day=2024-06-05")
    append_parquet_file(
        stale_dir, build_schema(name=STRING, value=LONG), [{"name": "stale"}]
    )
    table.append(given((1, "fresh", 1)))
    assert values(table.read(), "name") == ["fresh"]


def test_write_preserves_session_config(spark, table, given):
    original_conf = dict(spark.conf.getAll)
    table.append(given((1, "a", 1)))
    table.read()
    assert dict(spark.conf.getAll) == original_conf

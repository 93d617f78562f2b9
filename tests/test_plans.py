"""Tests that skew-safe plans match reference results and distribute hot keys across partitions."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot.plans import graphs, joins, lookups, ranking, scratch
from earshot.schemas import LONG, DOUBLE, STRING, STRING_ARRAY, build_schema
from earshot.session import temporary_settings
from tests.support import make_df, get_executed_plan, rows

NUMBERS_SCHEMA = build_schema(key=STRING, id=LONG, value=DOUBLE)
STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
RANGE_PARTITION_SETTINGS = {**STATIC_PLAN_SETTINGS, ranking.TASK_ROWS_SETTING: "10"}


def table(spark, schema, records):
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in records])


@pytest.fixture(scope="module")
def numbers():
    rng = random.Random(6)
    keys = ["hot"] * 200 + ["a"] * 40 + ["b", "b", "c", None, None]
    rng.shuffle(keys)
    values = (
        rng.choice([0.0, 5.0, 5 + rng.random() / 1e3, rng.uniform(-1e6, 1e6)])
        for _ in keys
    )
    return list(zip(keys, range(len(keys)), values))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, numbers, any_size, how):
    large_df = table(spark, NUMBERS_SCHEMA, numbers * 2)
    lookup_rows = [("hot", 1), ("hot", 2), ("b", 3), ("unused", 4), (None, 5)]
    lookup_df = table(spark, build_schema(key=STRING, found=LONG), lookup_rows)
    assert rows(joins.lookup_join(large_df, lookup_df, ["key"], how)) == rows(
        large_df.join(lookup_df, "key", how)
    )


def test_lookup_join_over_limit_skips_broadcast_and_distributes_hot_key(spark):
    skewed_df = spark.range(0, 8000, 1, 8).select((F.col("id") * 0).alias("key"))
    lookup_df = spark.range(100).toDF("key")
    with temporary_settings(
        spark, {**STATIC_PLAN_SETTINGS, joins.BROADCAST_LIMIT_SETTING: "1000"}
    ):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])
        assert "Broadcast" not in get_executed_plan(joined_df)
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert (
        sum(partition_sizes.values()) == 8000 and max(partition_sizes.values()) <= 3000
    )


def test_map_array_items_preserves_order_and_duplicates(spark, any_size):
    arrays = [["b", "x", "a", None, "b"], [], None, ["x"], ["a"]]
    input_df = table(
        spark, build_schema(number=LONG, items=STRING_ARRAY), list(enumerate(arrays))
    )
    lookup_df = table(
        spark, build_schema(item=STRING, code=LONG), [("a", 1), ("b", 2), ("c", 3)]
    )
    mapped_df = lookups.map_array_items(input_df, "number", "items", lookup_df)
    assert dict(mapped_df.collect()) == {0: [2, 1, 2], 1: [], 2: [], 3: [], 4: [1]}


def test_materialize_and_measure_reports_row_count_and_byte_size(spark):
    wide_df = spark.range(10).select(
        F.repeat(F.lit("é"), 500).alias("a"), F.array(F.lit("x" * 1000)).alias("b")
    )
    measured = scratch.materialize_and_measure(wide_df)
    assert measured.count == 10 and 20_000 < measured.size_in_bytes < 21_000
    assert scratch.materialize_and_measure(wide_df.filter("false")).size_in_bytes == 0


@pytest.mark.parametrize("ranges", ["1", "5", "40"])
def test_range_partitioned_rank_matches_window_rank(spark, numbers, ranges):
    edge_cases = [
        ("hot", -i, value) for i, value in enumerate([None, float("nan"), -0.0] * 9, 1)
    ]
    input_df = table(spark, NUMBERS_SCHEMA, numbers + edge_cases)
    order_by = F.desc_nulls_first("value")
    expected_df = input_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(order_by))
    )
    with temporary_settings(
        spark, {**RANGE_PARTITION_SETTINGS, "spark.sql.shuffle.partitions": ranges}
    ):
        result = rows(
            ranking.rank_rows(input_df, ["key"], [order_by], "rank", "id"), "id", "rank"
        )
    assert result == rows(expected_df, "id", "rank")


def test_rank_rows_distributes_tied_rows_across_partitions(spark):
    tied_df = spark.range(8000).select(
        "id", *((F.col("id") * 0).alias(c) for c in ("key", "value"))
    )
    with temporary_settings(spark, RANGE_PARTITION_SETTINGS):
        ranked_df = ranking.rank_rows(tied_df, ["key"], [F.col("value")], "rank", "id")
        partition_sizes = Counter(
            rows(ranked_df.select("rank", F.spark_partition_id()))
        )
    assert {rank for rank, _ in partition_sizes} == {1} and max(
        partition_sizes.values()
    ) < 4000


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_per_group(spark, numbers, threshold):
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        order_by = [F.desc("value"), F.asc("id")]
        result = rows(
            ranking.top_per_group(
                table(spark, NUMBERS_SCHEMA, numbers), ["key"], order_by, 3, "rank"
            )
        )
    sorted_rows = sorted(numbers, key=lambda row: (-row[2], row[1]))
    groups = (
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in numbers}
    )
    assert set(result) == {
        (*row, i + 1) for group in groups for i, row in enumerate(group[:3])
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(spark, numbers, any_size, keys):
    totals, expected = Counter(), {}
    for key, row_id, _ in reversed(numbers):
        totals[key if keys else "all"] += row_id
        expected[row_id] = totals[key if keys else "all"]
    input_df = table(spark, NUMBERS_SCHEMA, numbers)
    totals_df = ranking.running_total(
        input_df, keys, [F.desc("id")], F.col("id"), "total"
    )
    assert totals_df.columns == [*NUMBERS_SCHEMA.names, "total"]
    assert rows(totals_df, "id", "total") == sorted(expected.items())


def test_exact_percentiles(spark, numbers, any_size):
    percentiles = {"p1": 1, "p50": 50, "p51": 51, "p95": 95, "p100": 100}
    keyed_rows = [row for row in numbers if row[0]]
    expected = []
    for key in sorted({row[0] for row in keyed_rows}):
        sorted_values = sorted(row[2] for row in keyed_rows if row[0] == key)
        expected.append(
            (
                key,
                *(
                    sorted_values[(len(sorted_values) * p - 1) // 100]
                    for p in percentiles.values()
                ),
            )
        )
    input_df = table(
        spark, NUMBERS_SCHEMA, [*keyed_rows, ("a", 0, None), ("only nulls", 0, None)]
    )
    assert (
        rows(ranking.exact_percentiles(input_df, ["key"], "value", percentiles))
        == expected
    )


@pytest.mark.parametrize("edges_per_task", ["1000", "25"])
def test_connected_components(spark, edges_per_task):
    components = [
        [f"chain{i:02}" for i in range(50)],
        ["hub", *(f"spoke{i}" for i in range(20))],
        ["x", "y"],
    ]
    edges = [
        *itertools.pairwise(components[0]),
        *(("hub", node) for node in components[1]),
        ("y", "x"),
        ("x", "y"),
    ]
    with temporary_settings(spark, {ranking.TASK_ROWS_SETTING: edges_per_task}):
        labels = rows(
            graphs.connected_components(
                table(spark, build_schema(a=STRING, b=STRING), edges)
            )
        )
    result = {
        label: [node for node, node_label in labels if node_label == label]
        for _, label in labels
    }
    assert sorted(result.values()) == sorted(map(sorted, components))


@pytest.mark.parametrize(("edges_per_task", "damping"), [("1000", 0.85), ("4", 0.1)])
def test_page_rank_matches_linear_system_solution(spark, edges_per_task, damping):
    nodes = "abcdefg"
    edges = [
        ("a", "b", 3),
        ("b", "a", 1),
        ("a", "c", 1),
        ("c", "d", 2),
        ("e", "d", 1),
        ("f", "g", 1),
        ("g", "f", 5),
    ]
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    expected = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0), teleport
    )
    edges_df = table(
        spark, build_schema(source=STRING, target=STRING, weight=LONG), edges
    )
    with temporary_settings(spark, {ranking.TASK_ROWS_SETTING: edges_per_task}):
        result = dict(rows(graphs.page_rank(edges_df, damping)))
    assert result == pytest.approx(dict(zip(nodes, expected)), abs=1e-11)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_temporary_settings_persist_until_last_overlapping_context_exits(spark):
    key = "spark.earshot.overlapping"
    first_context, second_context = (
        temporary_settings(spark, {key: "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None

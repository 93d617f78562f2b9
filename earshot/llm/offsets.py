"""Compute global row offsets as a distributed prefix sum, with one range partition per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.plans.scratch import materialize

SHARD_COLUMNS = "shard int, shard_offset long"


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and sort within each partition (shard)."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_shard_offsets(
    batches: Iterable[pa.RecordBatch], size_col: str
) -> Iterator[pa.RecordBatch]:
    """Add ``SHARD_COLUMNS`` in a task: the partition id and exclusive prefix sum of ``size_col``."""
    shard_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        sizes = batch[size_col].to_numpy()
        with_shard = batch.append_column(
            "shard", pa.array(np.full(len(batch), shard_id, np.int32))
        )
        yield with_shard.append_column(
            "shard_offset", pa.array(running_total + np.cumsum(sizes) - sizes)
        )
        running_total += sizes.sum()


def compute_shard_starts(df: DataFrame, size_col: str) -> DataFrame:
    """Return ``shard``, ``shard_size`` and ``shard_start``, with one row per shuffle partition."""
    cumulative_size = F.sum("shard_size").over(Window.orderBy("shard"))
    shard_sizes = df.groupBy("shard").agg(F.sum(size_col).alias("shard_size"))
    return shard_sizes.withColumn("shard_start", cumulative_size - F.col("shard_size"))


def resolve_global_offsets(df: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Replace ``SHARD_COLUMNS`` with ``start``, the row's global offset across all shards."""
    return (
        df.join(F.broadcast(shard_starts.select("shard", "shard_start")), "shard")
        .withColumn("start", F.col("shard_start") + F.col("shard_offset"))
        .drop("shard", "shard_start", "shard_offset")
    )


def with_global_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` (a long) over all preceding rows by ``order_by``."""
    sharded = materialize(
        range_partition_and_sort(df, order_by).mapInArrow(
            lambda batches: with_shard_offsets(batches, size_col),
            f"{df.schema.toDDL()}, {SHARD_COLUMNS}",
        )
    )
    return resolve_global_offsets(
        sharded, materialize(compute_shard_starts(sharded, size_col))
    )

"""Helpers that control evaluation, caching and parallelism in Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed JSON, in order, evaluating each only once.

    Catalyst inlines a projected expression into every downstream filter that references it, unless
    it is non-deterministic. An always-true predicate on the partition ID marks it as such.
    """
    for name, expression in columns.items():
        rows = rows.withColumn(name, F.when(F.spark_partition_id() >= 0, expression))
    return rows


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the Columns returned by ``build``, per SparkContext.

    Every Column operation is a JVM call, so a streaming query would otherwise repeat thousands of
    calls for each micro-batch. Callers must not mutate the cached result.
    """

    @lru_cache(maxsize=16)
    def cached_build(_sc: SparkContext, *args: Hashable) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A few Parquet row groups would keep only a few cores busy. A scan with more partitions than
    cores is returned unchanged, so large tables are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    actions = list(actions)
    if len(actions) == 1:
        # Run in the calling thread so that an action that blocks indefinitely can be interrupted.
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

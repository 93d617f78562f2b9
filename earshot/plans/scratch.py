"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from earshot.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SCOPE_PROPERTY = "earshot.scratchScope"
BYTES_PER_FIELD = 16

_run_folders: dict[tuple[str, str], folders.ManagedFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, deleted when the ``scratch_scope`` or application exits."""
    parent = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY) or _run_folder(spark)
    return folders.join(parent, f"{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created by the ``with`` block or threads it starts."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    folder = folders.ManagedFolder(spark, _run_folder(spark), "scope")
    sc.setLocalProperty(SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scope)
        folder.discard()


def _run_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, parent)
    if run_key not in _run_folders:
        folder = folders.ManagedFolder(spark, parent, "earshot")
        folder.discard_at_exit()
        _run_folders[run_key] = folder
    return _run_folders[run_key].path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the ``aggregates`` observed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_in_bytes: int


def materialize_and_measure(df: DataFrame) -> MeasuredFrame:
    """Materialize ``df`` and collect size statistics for choosing an execution strategy."""
    row_size = sum(_field_size(field) for field in df.schema)
    materialized_df, metrics = materialize_with(
        df, count=F.count("*"), size=F.sum(row_size)
    )
    return MeasuredFrame(materialized_df, metrics["count"], metrics["size"] or 0)


def _field_size(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = F.lit(0)
    else:
        payload_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + BYTES_PER_FIELD

"""Helpers for starting streaming queries and backfilling them from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.logic import is_true
from earshot.plans.scratch import scratch_path, scratch_scope
from earshot.session import temporary_settings
from earshot.sources.readers import stream_files

# Trigger cadences: run at a fixed interval, or process all available data and then stop.
EVERY_FIVE_MINUTES = "5 minutes"
AVAILABLE_NOW = "drain"
# State is never evicted, so store it on disk in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_writer: Callable[[DataFrame, str], None],
    cadence: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_writer`` with each micro-batch and its load ID.

    On restart, Spark retries the last uncommitted batch with the same load ID, so ``batch_writer``
    must be idempotent. Its scratch tables are scoped to a single batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint never reuses a load ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            batch_writer(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if cadence == AVAILABLE_NOW
        else {"processingTime": cadence}
    )
    spark = stream_df.sparkSession
    state_conf = {
        key: spark.conf.get(key, None) or value for key, value in STATE_DEFAULTS.items()
    }
    with temporary_settings(spark, state_conf):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger so batches run even when the source is idle."""
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return stream_df.unionByName(heartbeat_df.select(), allowMissingColumns=True)


def replay(
    df: DataFrame,
    order_col: Column,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Backfill a streaming ``job`` from ``df``, in batches ordered by the numeric ``order_col``.

    Rows are appended to a staging directory in ``num_batches`` batches of roughly equal size. After
    each append, the job is started on that directory; it must process all available data and stop.
    """
    spark = df.sparkSession
    staging_dir = scratch_path(spark, "deliveries")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.select(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    predicates = [
        F.lit(True),
        *(is_true(order_col > bound) for bound in bounds or ()),
        F.lit(False),
    ]
    for above_lower, above_upper in pairwise(predicates):
        df.filter(above_lower & ~above_upper).write.parquet(staging_dir, mode="append")
        # Files from a single write are unordered, so they must be read in the same micro-batch.
        stream_df = stream_files(
            spark, staging_dir, df.schema, maxBytesPerTrigger=str(2**62)
        )
        job(stream_df).awaitTermination()

"""Broadcast and salted joins against a lookup table whose size is only known at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.plans.scratch import MeasuredFrame, materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.earshot.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Keys with at least this fraction of the rows are hot, so there are at most 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 0.002


def broadcast_limit(rows: DataFrame) -> int:
    """Return the broadcast size limit, in bytes, configured on the DataFrame's session."""
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    The lookup is measured first. A small lookup is broadcast to avoid shuffling ``rows``;
    otherwise the join is salted. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    measured = (
        lookup if isinstance(lookup, MeasuredFrame) else materialize_and_measure(lookup)
    )
    if measured.size_in_bytes <= broadcast_limit(rows):
        return rows.join(F.broadcast(measured.rows), list(keys), how)
    return salted_join(rows, measured.rows, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread each hot key in ``rows`` across all shuffle partitions.

    Hot keys are detected with a frequent-items sketch, and only their lookup rows are replicated.
    The salt comes from the input partition ID, which separates exact duplicates and is stable
    across task retries.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn(
            "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
        .join(lookup.withColumn("_salt", F.explode(salt_values)), [*keys, "_salt"], how)
        .drop("_salt")
    )

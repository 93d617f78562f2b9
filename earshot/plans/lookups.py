"""Lookups for rows with many keys each, avoiding an explode where possible."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from earshot.plans.joins import broadcast_limit, salted_join
from earshot.plans.scratch import materialize_and_measure

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each key to its value, or to null if the key is missing from the lookup table.
LookupFn = Callable[[pa.Array], pa.Array]


def map_with_lookup(
    df: DataFrame,
    id_col: str,
    column: str,
    keys: Column,
    lookup: DataFrame,
    transform: Callable[[pa.Array, LookupFn], pa.Array],
    result_type: DataType,
) -> DataFrame:
    """Replace ``column`` by calling ``transform`` on each Arrow batch with a lookup function.

    ``lookup`` has two columns: a unique key and its value. A small lookup is broadcast to avoid
    shuffling ``df``. Otherwise a salted join attaches the entries for each row's ``keys`` array.
    ``id_col`` must be unique, and ``keys`` must include every key that ``transform`` may look up.
    """
    measured, (key, value), columns = (
        materialize_and_measure(lookup),
        lookup.columns,
        df.columns,
    )
    schema = df.withColumn(column, F.lit(None).cast(result_type)).schema
    broadcast_lookup = None
    if measured.size_in_bytes <= broadcast_limit(df):
        broadcast_lookup = df.sparkSession.sparkContext.broadcast(
            measured.rows.toArrow()
        )
    else:
        keys_df = df.select(
            id_col, F.explode(F.array_distinct(keys)).alias(key)
        ).dropna()
        entries = F.collect_list(F.struct(key, value)).alias("_entries")
        matched_df = (
            salted_join(keys_df, measured.rows, [key]).groupBy(id_col).agg(entries)
        )
        df = df.join(matched_df, id_col, "left")

    def lookup_values(table: pa.Table, batch_keys: pa.Array) -> pa.Array:
        # Build the hash set from the batch's keys, since the lookup table may be much larger.
        encoded_keys = batch_keys.dictionary_encode()
        matches = table.filter(pc.is_in(table[key], encoded_keys.dictionary))
        values = matches[value].take(pc.index_in(encoded_keys.dictionary, matches[key]))
        return values.combine_chunks().take(encoded_keys.indices)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if broadcast_lookup is None:
                table = pa.Table.from_struct_array(batch["_entries"].flatten())
            else:
                table = broadcast_lookup.value
            transformed = transform(batch[column], partial(lookup_values, table))
            yield pa.record_batch(
                {name: batch[name] for name in columns} | {column: transformed}
            )

    return df.mapInArrow(transform_batches, schema)


def map_array_items(
    df: DataFrame, id_col: str, column: str, lookup: DataFrame
) -> DataFrame:
    """Map each array element to its value in ``lookup``, dropping elements with no value."""

    def map_items(lists: pa.Array, lookup_fn: LookupFn) -> pa.Array:
        values = lookup_fn(lists.flatten())
        parent_indices = pc.list_parent_indices(lists).filter(values.is_valid())
        return group_into_lists(
            parent_indices.to_numpy(), values.drop_null(), len(lists)
        )

    result_type = ArrayType(lookup.schema[1].dataType)
    return map_with_lookup(
        df, id_col, column, F.col(column), lookup, map_items, result_type
    )


def group_into_lists(
    parent_indices: np.ndarray, items: pa.Array, num_rows: int
) -> pa.Array:
    """Group ``items`` into ``num_rows`` lists by ``parent_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), items
    )

"""ORC storage for token ids.

A store is a directory containing ``tokens`` (ORC files range-partitioned and sorted by document id)
and ``shards`` (the offset of each file's first token). ORC stores the ids with integer run-length
encoding. Each stripe can be read by a separate task, and document lookups skip files, stripes and
row groups using column statistics and Bloom filters on the document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.columns import sanitize_text
from earshot.llm.encoding import Encoder
from earshot.llm.offsets import (
    SHARD_COLUMNS,
    range_partition_and_sort,
    compute_shard_starts,
    with_shard_offsets,
    resolve_global_offsets,
)
from earshot.llm.texts import broadcast_helper, iter_slices
from earshot.session import temporary_settings
from earshot.sources import folders

TOKENS_SCHEMA = f"doc_id long, n_tokens long, ids array<int>, {SHARD_COLUMNS}"
SHARDS_SCHEMA = "shard int, shard_size long, shard_start long"
# Larger encoding batches have a higher proportion of repeated words.
ENCODE_BATCH_BYTES = 2 << 20
# Limit batch size because both the executor and its Python worker hold each batch off-heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODE_BATCH_BYTES)
}


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings. Stripes determine read parallelism, and index entries skipping granularity.

    Document rows are large, so the row index stride is one tenth of ORC's default.
    """

    stripe_bytes: int = 32 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode the ``text`` of each row, append ``eos_id`` and store the token ids by ``doc_id``.

    ``path`` must not already contain a store. ``shards`` is written last, so an incomplete store
    cannot be read. The tokenizer's JSON file is read on the driver and broadcast to the executors.

    Null or empty text is stored as just ``eos_id``, and long text is not truncated. Null document
    ids sort first. Rows with duplicate ids are all stored, ordered by a hash of the text. Empty
    input produces an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = broadcast_helper(spark, Encoder(Path(tokenizer_file).read_text("utf-8")))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], ENCODE_BATCH_BYTES):
                ids = encoder.value.encode(texts, eos_id)
                lengths = pc.list_value_length(ids).cast(pa.int64())
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "n_tokens": lengths, "ids": ids}
                )
                row_offset += len(texts)

    # The last two keys let rows with the same id span range partitions without comparing full texts.
    keyed = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        F.xxhash64(sanitize_text("text")).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    ordered = range_partition_and_sort(keyed, ["doc_id", "content", "origin"])
    tokens = ordered.select("doc_id", "text").mapInArrow(
        lambda batches: with_shard_offsets(encode_batches(batches), "n_tokens"),
        TOKENS_SCHEMA,
    )
    try:
        with temporary_settings(spark, SMALL_BATCH_CONF):
            tokens.write.options(**layout.options()).orc(folders.join(path, "tokens"))
    finally:
        encoder.destroy()
    compute_shard_starts(_read_tokens(spark, path), "n_tokens").write.orc(
        folders.join(path, "shards")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which skips data that cannot match.
    """
    shard_starts = spark.read.schema(SHARDS_SCHEMA).orc(folders.join(path, "shards"))
    tokens = resolve_global_offsets(_read_tokens(spark, path), shard_starts)
    return tokens.select("doc_id", "start", "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """Compute the unsigned CRC-32 of a list of ids encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return crc32(ids)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(folders.join(path, "tokens"))

"""A partitioned, file-based table with a declared schema and the write operations jobs need.

Data is plain Parquet, JSON or text in Hive-style partitions, readable by any engine. Rows are
replaced only by overwriting individual partitions, never the table's root folder, and only in
tables created by this library. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
import secrets
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from earshot import schemas
from earshot.functions.logic import is_among, is_true
from earshot.plans.execution import run_in_parallel
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_and_measure
from earshot.session import temporary_settings
from earshot.sources import folders
from earshot.sources.readers import stream_files

logger = logging.getLogger(__name__)

Partition = date | str | None

# A table that is not partitioned by date stores all its rows in this single partition.
WHOLE_COLUMN, WHOLE_VALUE = "part", "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OWNERSHIP_MARKER = "_earshot"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
READ_OPTIONS = {"mode": "FAILFAST", "wholetext": "true"}
# Posts are mostly text and are stored in several layers, so the codec largely drives storage size.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"
WRITE_SETTINGS = {
    # Adaptive query execution is needed to split a skewed date partition across write tasks.
    "spark.sql.adaptive.enabled": "true",
    # Per-file overhead dominates small writes, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
# A write can skip the shuffle if it produces at most FILES_PER_PARTITION files per partition,
# plus one file for every ROWS_PER_FILE rows.
FILES_PER_PARTITION, ROWS_PER_FILE = 4, 20_000
# Aligned writes sort each input split in memory, where rows take several times their size on disk.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_ALIGNED_SPLIT = 32 * 1024 * 1024


def get_write_settings(spark: SparkSession, aligned: bool) -> dict[str, str]:
    """Return the Spark SQL settings for reading source rows and writing them to a table."""
    if not aligned:
        return WRITE_SETTINGS
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return {**WRITE_SETTINGS, SPLIT_SETTING: str(min(split_bytes, MAX_ALIGNED_SPLIT))}


@dataclass(frozen=True)
class Table:
    """A table stored as partitioned files.

    ``partition_by`` is a date column. If it is not in the schema, it only sets the folder layout.
    ``defaults`` are SQL expressions for columns that incoming rows may omit, and
    ``cluster_by`` sorts the rows within each file so that readers can skip row groups.

    Writes first rebalance rows by partition, splitting large partitions across tasks. Input that
    is ``aligned`` (read from files partitioned by the same dates) skips that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str = WHOLE_COLUMN
    cluster_by: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    tally: Counter[str] = field(default_factory=Counter, compare=False)

    @property
    def rows_written(self) -> int:
        """Number of rows written to this path by this instance or others sharing its ``tally``."""
        return self.tally[self.path]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table never written to reads as empty."""
        return self._scan(partitions).select(*self.schema.names)

    def stream(self) -> DataFrame:
        """Stream the table's existing files, followed by any appended later."""
        folders.create(self.spark, self.path)
        stream_df = stream_files(
            self.spark, self.path, self._stored_schema, self.file_format
        )
        return stream_df.select(*self.schema.names)

    def is_new(self) -> bool:
        """Return whether the table has never had rows written to it."""
        return not self._folders()

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set() if self.is_new() else self._partitions_of(self._scan())

    def known_partitions(self) -> set[Partition]:
        """Return all partitions, including emptied ones, from the folder names alone."""
        return {self._partition_in(name) for name in self._folders()}

    def is_aligned(self, df: DataFrame) -> bool:
        """Scan ``df`` to check whether a write without a shuffle would yield few or large files."""
        with temporary_settings(
            df.sparkSession, get_write_settings(df.sparkSession, True)
        ):
            with_task_df = self._conform(df).withColumn("_task", F.spark_partition_id())
            counts_df = with_task_df.groupBy(self.partition_by, "_task").count()
            totals = (
                F.count("*"),
                F.count_distinct(F.struct(self.partition_by)),
                F.sum("count"),
            )
            file_count, partition_count, row_count = counts_df.agg(*totals).first()
        return (
            file_count
            <= FILES_PER_PARTITION * partition_count + (row_count or 0) / ROWS_PER_FILE
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.recover()
        self._write(self._conform(df), "append")

    def append_scan(self, scan_df: DataFrame) -> None:
        """Append rows read directly from files, skipping the shuffle if they are aligned."""
        self.recover()
        self._write(self._conform(scan_df), "append", self.is_aligned(scan_df))

    def append_beside_others(self, df: DataFrame) -> None:
        """Append a small DataFrame, allowing concurrent appends by other threads or applications.

        Spark writers share a temporary folder under the target path, so files are staged elsewhere.
        """
        self._claim_if_new()
        staging = folders.ManagedFolder(
            self.spark, folders.join(self.path, "_drafts"), "append"
        )
        try:
            self._save(self._conform(df).coalesce(1), staging.path, "append")
            for partition in self._folders(staging.path):
                for file in folders.list_children(
                    self.spark, folders.join(staging.path, partition)
                ):
                    staging.hand_over(
                        f"{partition}/{file}", folders.join(self.path, partition)
                    )
        finally:
            staging.discard()

    def append_once(self, df: DataFrame, load_id: str, aligned: bool = False) -> None:
        """Append a load idempotently, writing its rows exactly once across retries.

        Rows are tagged with their ``load_id``. Retrying an interrupted load appends only the
        missing rows, so no file is ever rewritten while a stream is reading this table.
        """
        start_marker = folders.join(self.path, "_loads", load_id)
        end_marker = folders.join(start_marker, "ended")
        if folders.exists(self.spark, end_marker):
            return
        self.recover()
        if folders.exists(self.spark, start_marker):
            logger.warning("Completing the stopped load %s of %s.", load_id, self.path)
            input_columns = [name for name in self.schema.names if name in df.columns]
            load_schema = schemas.build_schema(
                self._stored_schema, load_id=schemas.STRING
            )
            written_df = self._load(self.path, load_schema).filter(
                F.col("load_id") == load_id
            )
            df, aligned = (
                df.select(*input_columns).exceptAll(written_df.select(*input_columns)),
                False,
            )
        folders.create(self.spark, start_marker)
        self._write(
            self._conform(df).withColumn("load_id", F.lit(load_id)), "append", aligned
        )
        folders.create(self.spark, end_marker)

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows whose key is not yet in the table. ``df`` must have one row per key."""
        self.recover()
        self.append(df.join(self.read(), list(key_columns), "anti"))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        aligned: bool = False,
    ) -> set[Partition]:
        """Overwrite the partitions present in ``df`` and return them.

        Any of ``partitions`` that receives no rows is truncated. Use ``rewrite`` if ``df`` is
        derived from this table.
        """
        self.recover()
        return self._replace(self._conform(df), partitions, aligned)

    def replace_all(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self.recover()
        is_partitioned = self.partition_by != WHOLE_COLUMN
        self.replace(df, self.partitions() if is_partitioned else [WHOLE_VALUE])

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions."""
        folder_names = {self._folder_name(partition) for partition in partitions}
        existing_folders = folder_names and folder_names & self._folders()
        if not existing_folders:
            return
        self._require_own()
        empty_df = self._no_rows().drop(self.partition_by)

        def truncate_partition(name: str) -> None:
            empty_df.write.save(
                folders.join(self.path, name), self.file_format, "overwrite"
            )

        run_in_parallel(
            self.spark, [partial(truncate_partition, name) for name in existing_folders]
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (WHOLE_VALUE,),
        aligned: bool = False,
    ) -> None:
        """Like ``replace``, but for rows derived from this table, which a rerun could not rebuild.

        Spark swaps partitions one at a time, so an interruption can leave one missing. The new rows
        are therefore journaled first, in their final sort order, and ``recover`` completes the swap
        from that journal. Call ``recover`` before reading the source rows.
        """
        self._require_own()
        journal = folders.ManagedFolder(
            self.spark, folders.join(self.path, "_journal"), "rewrite"
        )
        with temporary_settings(
            df.sparkSession, get_write_settings(df.sparkSession, aligned)
        ):
            sorted_df = self._sorted(self._gathered(self._conform(df), aligned))
            sorted_df.write.save(
                folders.join(journal.path, "rows"), self.file_format, **self._codec
            )
        partition_array = F.array(*map(F.lit, partitions)).cast(
            ArrayType(self._partition_type)
        )
        partitions_df = self.spark.range(0, 1, 1, 1).select(
            F.explode(partition_array).alias(self.partition_by)
        )
        partitions_df.write.save(folders.join(journal.path, "scope"), self.file_format)
        commit_marker = folders.ManagedFolder(self.spark, journal.path, "saved")
        self._replace(self._saved_rows(journal.path), partitions, aligned=True)
        # Delete the marker first so a partially deleted journal is never treated as complete.
        commit_marker.discard()
        journal.discard()

    def recover(self) -> None:
        """Complete any ``rewrite`` that was interrupted after committing its journal."""
        journal_root = folders.join(self.path, "_journal")
        for name in folders.list_children(self.spark, journal_root):
            journal_path = folders.join(journal_root, name)
            entries = folders.list_children(self.spark, journal_path)
            if (
                any(entry.startswith("saved") for entry in entries)
                and "published" not in entries
            ):
                logger.warning(
                    "Completing a stopped rewrite; %s can be removed after it.",
                    journal_path,
                )
                partitions_df = self._load(
                    folders.join(journal_path, "scope"), self._stored_schema
                )
                self._replace(
                    self._saved_rows(journal_path),
                    self._partitions_of(partitions_df),
                    aligned=True,
                )
                folders.create(self.spark, folders.join(journal_path, "published"))

    def delete_where(self, condition: Column) -> int:
        """Delete matching rows and return their count. Only affected partitions are rewritten."""
        self.recover()
        delete_counts = dict(
            self._scan().filter(condition).groupBy(self.partition_by).count().collect()
        )
        if delete_counts:
            self.rewrite(
                self._scan(delete_counts).filter(~is_true(condition)),
                delete_counts,
                aligned=True,
            )
        return sum(delete_counts.values())

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        delete: Column | None = None,
        compact: bool = True,
    ) -> None:
        """Upsert ``df``, replacing any existing rows that have the same key.

        ``df`` must have one row per key. Where ``delete`` is true, the key is deleted instead. Only
        partitions that gain or lose a row are rewritten, and if the key includes the partition
        column, no others are read. With ``compact``, the rewritten partitions' files are compacted;
        otherwise unchanged rows are copied without a shuffle.
        """
        self.recover()
        is_upsert = F.lit(True) if delete is None else ~is_true(delete)
        if self.is_new():
            self.replace(df.filter(is_upsert))
            return
        changes_df = materialize(df)
        changed_keys = materialize_and_measure(changes_df.select(*key_columns))
        upserts_df = self._conform(changes_df.filter(is_upsert))
        if self.partition_by in key_columns:
            affected_partitions = self._partitions_of(changed_keys.rows)
        else:
            matched_df = lookup_join(self._scan(), changed_keys, key_columns, "semi")
            affected_partitions = self._partitions_of(
                upserts_df.unionByName(matched_df)
            )
        if affected_partitions:
            unchanged_df = lookup_join(
                self._scan(affected_partitions), changed_keys, key_columns, "anti"
            )
            merged_df = unchanged_df.unionByName(
                self._gathered(upserts_df, aligned=compact)
            )
            self.rewrite(merged_df, affected_partitions, aligned=not compact)

    @property
    def _partition_type(self) -> DataType:
        return schemas.STRING if self.partition_by == WHOLE_COLUMN else schemas.DATE

    @property
    def _codec(self) -> dict[str, str]:
        if self.file_format != "parquet":
            return {}
        return {
            "compression": self.spark.conf.get(CODEC_SETTING, None) or DEFAULT_CODEC
        }

    @property
    def _stored_schema(self) -> StructType:
        data_schema = StructType(
            [column for column in self.schema if column.name != self.partition_by]
        )
        return schemas.build_schema(
            data_schema, **{self.partition_by: self._partition_type}
        )

    def _folder_name(self, partition: Partition) -> str:
        return (
            f"{self.partition_by}={NULL_PARTITION if partition is None else partition}"
        )

    def _partition_in(self, folder_name: str) -> Partition:
        value = folder_name.removeprefix(f"{self.partition_by}=")
        if value == NULL_PARTITION:
            return None
        return value if self.partition_by == WHOLE_COLUMN else date.fromisoformat(value)

    def _folders(self, parent: str | None = None) -> set[str]:
        names = folders.list_children(self.spark, parent or self.path)
        return {name for name in names if name.startswith(f"{self.partition_by}=")}

    def _claim_if_new(self) -> None:
        if self.is_new():
            folders.create(self.spark, folders.join(self.path, OWNERSHIP_MARKER))

    def _require_own(self) -> None:
        if (
            not folders.exists(self.spark, folders.join(self.path, OWNERSHIP_MARKER))
            and self._folders()
        ):
            raise PermissionError(
                f"{self.path} holds data from elsewhere; it is never replaced."
            )

    def _load(self, path: str, schema: StructType) -> DataFrame:
        # Cap listing parallelism, since by default Spark starts one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with temporary_settings(self.spark, {LISTING_PARALLELISM_SETTING: parallelism}):
            return self.spark.read.load(path, self.file_format, schema, **READ_OPTIONS)

    def _saved_rows(self, journal_path: str) -> DataFrame:
        return self._load(folders.join(journal_path, "rows"), self._stored_schema)

    def _no_rows(self) -> DataFrame:
        null_struct = F.lit(None).cast(self._stored_schema).alias("nulls")
        return self.spark.range(0, 0, 1, 1).select(null_struct).select("nulls.*")

    def _scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            return self._no_rows()
        df = self._load(self.path, self._stored_schema)
        return df.filter(is_among(F.col(self.partition_by), partitions))

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        defaults = {WHOLE_COLUMN: f"'{WHOLE_VALUE}'", **self.defaults}

        def get_column_expr(name: str) -> str:
            return (
                defaults[name]
                if name in defaults and name not in input_columns
                else f"`{name}`"
            )

        return df.selectExpr(
            *(
                f"CAST({get_column_expr(column.name)} AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self._stored_schema
            )
        )

    def _replace(
        self, df: DataFrame, partitions: Collection[Partition], aligned: bool
    ) -> set[Partition]:
        if self.is_new():
            # The initial load is the largest; listing its folders avoids tracking partitions per row.
            self._write(df, "overwrite", aligned)
            return self.known_partitions()
        self._require_own()
        partitions_metric = F.collect_set(F.struct(self.partition_by)).alias(
            "partitions"
        )
        metrics = self._write(df, "overwrite", aligned, partitions_metric)
        written_partitions = {partition for (partition,) in metrics["partitions"]}
        self.clear(set(partitions) - written_partitions)
        return written_partitions

    def _gathered(self, df: DataFrame, aligned: bool) -> DataFrame:
        rebalance_columns = (
            [] if self.partition_by == WHOLE_COLUMN else [self.partition_by]
        )
        return df if aligned else df.hint("rebalance", *rebalance_columns)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.partition_by, *self.cluster_by)

    def _write(
        self, df: DataFrame, mode: str, aligned: bool = False, *aggregates: Column
    ) -> dict:
        """Write ``df``, record its row count and return the observed count and ``aggregates``."""
        logger.info("Writing %s (%s)", self.path, mode)
        self._claim_if_new()
        observation = Observation()
        with temporary_settings(
            df.sparkSession, get_write_settings(df.sparkSession, aligned)
        ):
            df = self._gathered(df, aligned).observe(
                observation, F.count("*").alias("rows"), *aggregates
            )
            self._save(self._sorted(df), self.path, mode)
        metrics = observation.get
        self.tally[self.path] += metrics["rows"]
        return metrics

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        options = {
            **self._codec,
            "partitionOverwriteMode": "dynamic",
            "ignoreNullFields": "false",
            # With the default attempt ID, this write would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        df.write.save(path, self.file_format, mode, self.partition_by, **options)

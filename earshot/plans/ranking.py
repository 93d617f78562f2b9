"""Top-k, ranks, running totals and exact percentiles that spread large groups across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.logic import all_of
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import BYTES_PER_FIELD, materialize, materialize_and_measure

TASK_ROWS_SETTING = "spark.earshot.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
# Percentiles are first located in a log-scale histogram whose buckets (cells) are about 3% wide.
CELLS_PER_LOG_UNIT = 32


def rows_per_task(df: DataFrame) -> int:
    """Return the session's limit on the number of rows to sort or process in a single task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest.

    Partial aggregation means each input partition shuffles only one row per key.
    """
    max_row = F.max(F.struct(*columns)).alias("_best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_best.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Each input partition is limited to ``k`` rows per group before the shuffle by group. Spark does
    this automatically up to its window group limit threshold; above that it is done explicitly.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partitioned_df = df.withColumn("_slice", F.spark_partition_id())
        df = take_top_k(partitioned_df, *keys, "_slice").drop("_slice", rank_col)
    return take_top_k(df, *keys).withColumn(rank_col, F.col(rank_col).cast("long"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row.

    ``order_by`` must have no ties within a group. Input too large for one task is range-partitioned
    on the sort order. Each partition is summed locally, then offset by the group's total in the
    preceding partitions.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    measured = materialize_and_measure(df)
    if measured.count <= rows_per_task(df):
        return measured.rows.withColumn(output_col, cumulative_sum(*keys))

    ranged_df = measured.rows.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    prior = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("total"))
        .withColumn("total", F.sum("total").over(prior))
        .filter(F.col("total").isNotNull())
        .select(F.struct("*").alias("_carried"))
    )
    join_cond = all_of(
        F.col(key).eqNullSafe(F.col("_carried")[key]) for key in [*keys, "_slice"]
    )
    return (
        partitioned_df.withColumn(output_col, cumulative_sum(*keys, "_slice"))
        .join(F.broadcast(offsets_df), join_cond, "left")
        .withColumn(
            output_col, F.col(output_col) + F.coalesce("_carried.total", F.lit(0))
        )
        .drop("_slice", "_carried")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Compute ``row_number`` for groups of any size, including a single global group."""
    return running_total(df, keys, order_by, F.lit(1), output_col)


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    id_col: str,
) -> DataFrame:
    """Compute ``rank`` for groups and ties of any size.

    Nothing is materialized, so the plan can back a view. Rows are range-partitioned on the sort
    order plus ``id_col``, which lets a tie span partitions, and each partition is ranked locally.
    To compute the offsets, each partition contributes at most two boundary rows per group: one
    from its first rank and one from its last. ``id_col`` must be unique within a group so that
    task retries select the same boundary rows. Input that Spark estimates from file sizes to fit
    in one task uses a plain window instead.
    """
    if _estimated_rows(df) <= rows_per_task(df):
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(rank_col, F.rank().over(group_window).cast("long"))

    rank = F.col(rank_col)
    max_rank = F.col("_last")
    weight = F.col("_weight")
    partition = Window.partitionBy(*keys, "_slice")
    boundary_window = Window.partitionBy(*keys, "_home")

    def count_before(column: str) -> Column:
        prior = boundary_window.orderBy(column).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return F.sum(weight).over(prior)

    row_count = F.when(rank == max_rank, F.col("_size") - max_rank + 1).when(
        rank == 1, max_rank - 1
    )
    # A partition's first rows may tie with rows in earlier partitions.
    tie_offset = F.max(F.when(rank == 1, F.col("_before_tie"))).over(partition)
    offset = F.when(rank == 1, tie_offset).otherwise(
        F.max("_before_slice").over(partition)
    )
    return (
        df.repartitionByRange(*keys, *order_by, id_col)
        .withColumn("_slice", F.spark_partition_id())
        .select(
            "*",
            F.rank().over(partition.orderBy(*order_by)).alias(rank_col),
            F.row_number().over(partition.orderBy(*order_by, id_col)).alias("_number"),
        )
        .withColumns(
            {
                "_last": F.max(rank).over(partition),
                "_size": F.count("*").over(partition),
            }
        )
        .withColumn("_weight", F.when(rank == F.col("_number"), row_count))
        .withColumn("_home", F.when(weight.isNull(), F.col("_slice")))
        .withColumn("_tie", F.rank().over(boundary_window.orderBy(*order_by)))
        .withColumns(
            {
                "_before_tie": count_before("_tie"),
                "_before_slice": count_before("_slice"),
            }
        )
        .select(*df.columns, (rank + F.coalesce(offset, F.lit(0))).alias(rank_col))
    )


def _estimated_rows(df: DataFrame) -> int:
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) // (BYTES_PER_FIELD * len(df.columns))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group.

    Percentile p is the smallest value with at least p% of the values at or below it. The first
    pass builds a coarse histogram to find the bucket containing each percentile. The second sorts
    only the values in those buckets, so most rows are never shuffled. Null values are ignored,
    and keys must not be null.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)
    values_df = df.filter(value.isNotNull()).select(
        *keys, value_col, bucket.alias("_cell")
    )

    group_window = Window.partitionBy(*keys)
    buckets_df = (
        values_df.groupBy(*keys, "_cell")
        .agg(F.count("*").alias("_count"))
        .withColumn("_through", F.sum("_count").over(group_window.orderBy("_cell")))
        .withColumn("_all", F.sum("_count").over(group_window))
        .withColumn("_before", F.col("_through") - F.col("_count"))
    )

    def reaches_percentile(count: Column, pct: int) -> Column:
        return count * 100 >= F.col("_all") * pct

    def count_reached(count: Column) -> Column:
        return sum(
            reaches_percentile(count, pct).cast("int") for pct in percentiles.values()
        )

    target_df = buckets_df.filter(
        count_reached(F.col("_through")) > count_reached(F.col("_before"))
    )
    counts_df = (
        lookup_join(
            values_df,
            target_df.select(*keys, "_cell", "_before", "_all"),
            [*keys, "_cell"],
        )
        .groupBy(*keys, "_cell", "_before", "_all", value_col)
        .agg(F.count("*").alias("_count"))
    )
    cumulative_df = running_total(
        counts_df, [*keys, "_cell"], [value], F.col("_count"), "_inside"
    )
    cumulative_count = F.col("_before") + F.col("_inside")
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(F.when(reaches_percentile(cumulative_count, pct), value)).alias(name)
            for name, pct in percentiles.items()
        )
    )

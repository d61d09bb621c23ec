"""Row numbering, top-N queries and running totals.

Spark processes each window partition in a single task. These functions either limit the rows
first, or split the data into range partitions (slices) and combine only per-slice totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ascending_sort_keys, null_to_zero
from tillbook.operators.grouping import preaggregate_hot_keys, estimate_partitions
from tillbook.operators.joins import join_null_safe
from tillbook.session import get_parallelism
from tillbook.sources.workspace import materialize

SLICE_COLUMN = "_slice"


def rank_summary(summary: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``position`` to a summary with one row per city, region or calendar day.

    This uses a single partition. For data that grows with sales volume, use ``add_row_numbers``.
    """
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    return summary.withColumn("position", position).orderBy("position")


def top_rows(df: DataFrame, sort_keys: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``position``. Each task emits only its own top N."""
    position = F.row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return df.orderBy(*sort_keys).limit(count).select(position, "*").orderBy("position")


def top_rows_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles only ``count``
    rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def assign_range_slices(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Range partition by ``sort_keys`` into evenly sized slices, numbered in ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to keep them consistent across
    readers and task retries.
    """
    sliced = df.repartitionByRange(get_parallelism(df.sparkSession), *sort_keys)
    return materialize(
        sliced.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Assign slices to partitions round-robin, as hash partitioning would spread them unevenly."""
    return sliced.repartitionById(estimate_partitions(sliced), F.col(SLICE_COLUMN))


def running_totals(
    sliced: DataFrame,
    sort_keys: Sequence[Column],
    measures: Mapping[str, Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``measures``.

    ``sliced`` must have a ``SLICE_COLUMN`` that increases with ``sort_keys``, and ``sort_keys``
    must be unique within each group.
    """
    keys = [*group_keys, SLICE_COLUMN]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = repartition_by_slice(sliced).withColumns(
        {name: F.sum(value).over(window) for name, value in measures.items()}
    )
    slice_stats = sliced.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets = F.struct(
        *(_sum_preceding_slices(name, group_keys).alias(name) for name in measures)
    )
    return (
        _join_slice_stats(
            local_totals, slice_stats.select(*keys, offsets.alias("_carried")), keys
        )
        .withColumns({name: F.col(name) + F.col("_carried")[name] for name in measures})
        .drop("_carried", SLICE_COLUMN)
    )


def add_row_numbers(
    df: DataFrame,
    sort_keys: Sequence[Column],
    output_col: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, using a single shuffle.

    ``sort_keys`` must be unique within each group.
    """
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_keys, *sort_keys
    )
    return _number_range_partitions(partitioned, sort_keys, output_col, group_keys)


def number_distinct_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Deduplicate rows and number them from 1 in ascending order, using one shuffle for both."""
    sort_keys = ascending_sort_keys(*df.columns)
    num_partitions = estimate_partitions(df, buffers=2)
    partitioned = preaggregate_hot_keys(
        df, df.columns, num_partitions
    ).repartitionByRange(num_partitions, *sort_keys)
    return _number_range_partitions(partitioned.distinct(), sort_keys, output_col, ())


def _number_range_partitions(
    partitioned: DataFrame,
    sort_keys: Sequence[Column],
    output_col: str,
    group_keys: Sequence[str],
) -> DataFrame:
    keys = [*group_keys, SLICE_COLUMN]
    id_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced = materialize(
        partitioned.sortWithinPartitions(*group_keys, *sort_keys).withColumns(id_cols),
        "slices",
    )
    slice_stats = sliced.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min(output_col).alias("_first")
    )
    offset = _sum_preceding_slices("_rows", group_keys) + 1 - F.col("_first")
    return (
        _join_slice_stats(
            sliced, slice_stats.select(*keys, offset.alias("_shift")), keys
        )
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_shift", SLICE_COLUMN)
    )


def _join_slice_stats(
    df: DataFrame, slice_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-slice statistics to ``df`` without reshuffling it.

    Without group keys there is one row per slice, which is safe to broadcast. Otherwise the
    statistics are materialized so that Spark can choose a join strategy from their actual size.
    """
    can_broadcast = len(keys) == 1
    stats = (
        F.broadcast(slice_stats)
        if can_broadcast
        else materialize(slice_stats, "slice-totals")
    )
    return join_null_safe(df, stats, keys)


def _sum_preceding_slices(total_col: str, group_keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum(total_col).over(window))

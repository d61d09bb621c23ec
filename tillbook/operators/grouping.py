"""Memory-bounded aggregation on high-cardinality keys.

Spark runs a partial aggregation before the shuffle, using one hash table per input task. A highly
compressed file can give one task many millions of rows, so with nearly unique keys the hash table
exceeds memory without reducing the data. This module shuffles first, scaling the number of
partitions with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column, null_to_zero
from tillbook.session import get_parallelism

# This many sales rows take about 0.5 GB in a hash table.
ROWS_PER_TASK = 2_500_000

# A key is hot if it would fill 10% of a partition. The sample is sized so that such a key
# appears about _HOT_KEY_SAMPLE_HITS times.
_HOT_KEY_SHARE = 0.1
_HOT_KEY_SAMPLE_HITS = 20


def estimate_partitions(table: DataFrame, buffers: int = 1) -> int:
    """Estimate the partition count when each task holds rows in ``buffers`` sorts or hash tables.

    This triggers a count, so ``table`` should be read directly from storage.
    """
    return max(
        get_parallelism(table.sparkSession),
        math.ceil(table.count() * buffers / ROWS_PER_TASK),
    )


def estimate_grouping_partitions(table: DataFrame, buffers: int = 1) -> int:
    """Return the partition count that ``sums_by`` uses for a large table.

    Spark runs both partial and final aggregation even after a repartition, so each task holds
    one extra hash table.
    """
    return estimate_partitions(table, buffers + 1)


def sums_by(
    table: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str] = (),
    buffers: int = 1,
) -> DataFrame:
    """Group by ``keys`` and sum the remaining columns, or deduplicate if there are none.

    ``partition_keys`` is the subset of ``keys`` that downstream windows partition by, letting
    them reuse the shuffle. A large table is scanned more than once, so it should be read directly
    from storage.
    """
    if _max_partition_rows(table) * buffers <= ROWS_PER_TASK:
        return _group_and_sum(table, keys)
    num_partitions = estimate_grouping_partitions(table, buffers)
    partition_keys = partition_keys or keys
    preaggregated = preaggregate_hot_keys(
        table, keys, estimate_partitions(table, buffers), partition_keys
    )
    return _group_and_sum(
        preaggregated.repartition(num_partitions, *map(column, partition_keys)), keys
    )


def preaggregate_hot_keys(
    table: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate only the hot keys to reduce skew, without changing the ``sums_by`` result.

    Hot keys are detected by sampling; there can be only about ten per partition.
    """
    fraction = min(
        1.0,
        num_partitions * _HOT_KEY_SAMPLE_HITS / _HOT_KEY_SHARE / max(table.count(), 1),
    )
    key_hash = F.xxhash64(*map(column, partition_keys or keys))
    counts = table.sample(fraction, seed=0).groupBy(key_hash).count()
    hot_hashes = [
        value
        for value, _ in counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS).collect()
    ]
    if not hot_hashes:
        return table
    return table.filter(~key_hash.isin(hot_hashes)).unionByName(
        _group_and_sum(table.filter(key_hash.isin(hot_hashes)), keys)
    )


def _max_partition_rows(table: DataFrame) -> float:
    """Estimate the maximum rows per partition in a plain groupBy, before or after its shuffle."""
    counts = table.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = counts.agg(
        null_to_zero(F.max("count")), null_to_zero(F.sum("count"))
    ).first()
    return max(max_rows, total_rows / get_parallelism(table.sparkSession))


def _group_and_sum(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [
        F.sum(column(name)).alias(name) for name in table.columns if name not in keys
    ]
    return table.groupBy(*map(column, keys)).agg(*sums) if sums else table.distinct()

"""Union and join helpers. All joins here are null-safe: null keys match each other.

The library never forces a broadcast of an unbounded table. Spark broadcasts a side whose size is
below the broadcast threshold; otherwise it shuffles, and adaptive query execution (AQE) splits
skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column, null_to_zero
from tillbook.session import get_parallelism

# A join's hash table cannot spill, so cap the stored size of the build side per partition.
_LOOKUP_BYTES_PER_PARTITION = 16 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Also use this to join a DataFrame to its own aggregates. AQE only handles skew when both sides
    come directly from a shuffle, and a plain join would reuse the aggregate's partitioning.
    """
    right_keys = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_hash_join_hint(dimension: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a dimension that is too large to broadcast.

    This streams the sales side, whereas a sort-merge join would hold all of a best seller's sales
    in one task's memory. No hint is added if the dimension is too large to hash or broadcast
    joins are disabled.
    """
    spark = dimension.sparkSession
    size_bytes = dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    use_hash_join = (
        0
        <= threshold
        < size_bytes
        <= get_parallelism(spark) * _LOOKUP_BYTES_PER_PARTITION
    )
    return dimension.hint("shuffle_hash") if use_hash_join else dimension


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in the much larger ``history``.

    An anti join cannot broadcast its left side and would shuffle the whole history. Filtering
    the history with a semi join first avoids that shuffle when the batch is small.
    """
    existing_keys = join_null_safe(
        history.select(*keys), batch.select(*keys), keys, "left_semi"
    )
    return join_null_safe(batch, existing_keys, keys, "left_anti")


def skew_aware_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Anti join with salting, for hot keys whose rows compress too well for AQE to detect skew.

    The most frequent keys are found by sampling and capped at one per task to bound the broadcast.
    Their rows are filtered before the shuffle, and those that remain are salted to spread them
    across partitions.
    """
    counts = left.sample(sample_fraction, seed=0).groupBy(*keys).count()
    top_keys = counts.orderBy(F.desc("count"), *keys).limit(
        get_parallelism(left.sparkSession)
    )
    excluded_keys = right.select(*keys, F.lit(-1).alias("_salt"))
    match_count = F.count("_salt").alias("_hits")
    hot_keys = (
        join_null_safe(top_keys, excluded_keys, keys).groupBy(*keys).agg(match_count)
    )
    filtered = join_null_safe(left, F.broadcast(hot_keys), keys).filter(
        null_to_zero("_hits") == 0
    )
    salt = F.when(F.col("_hits").isNull(), -1).otherwise(F.spark_partition_id())
    salted = filtered.withColumn("_salt", salt).drop("_hits")
    return join_null_safe(salted, excluded_keys, [*keys, "_salt"], "left_anti").drop(
        "_salt"
    )

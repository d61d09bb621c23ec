"""Deterministic shuffling and sampling, and defect injection for testing a load.

Randomness comes from hashing each row with the seed. Unlike ``rand``, this gives the same result
regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ascending_sort_keys, column, nan_to_null
from tillbook.operators.cleaning import deduplicate_with_counts, deduplicate_rows
from tillbook.operators.grouping import estimate_partitions
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.ordering import (
    SLICE_COLUMN,
    number_distinct_rows,
    running_totals,
    top_rows_per_group,
)
from tillbook.sources.workspace import materialize

DEFAULT_SEED = 42

_COPIES_PER_BLOCK = 100_000


def random_key(seed: int, column_names: Sequence[str]) -> Column:
    """Return a uniform 64-bit hash that depends only on the seed and the given columns."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [column(name) for name in column_names]
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def _random_key_slice(key: Column, num_slices: int) -> Column:
    """Bucket ``random_key`` into equal-width ranges. The key is uniform, so needs no sampling."""
    return F.shiftright((F.shiftright(key, 32) + 2**31) * num_slices, 32).cast("int")


def seeded_shuffle(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each row a 1-based ``position`` in a seeded random order. NaN becomes null.

    Duplicate rows are numbered so that each is positioned independently. Numbering is done in
    blocks, and all but a row's first block are repartitioned so no single task explodes them all.
    """
    block_start = F.col("_first")
    last_index = F.col("copies") - 1
    num_partitions = estimate_partitions(df)
    block_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK))
    blocks = deduplicate_with_counts(df).withColumn("_first", F.explode(block_starts))
    extra_blocks = blocks.filter(block_start > 0).repartition(
        num_partitions, block_start, *map(column, df.columns)
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, last_index)
    )
    copies = (
        union_all([blocks.filter(block_start == 0), extra_blocks])
        .withColumn("_copy", F.explode(copy_indices))
        .withColumn("_key", random_key(seed, [*df.columns, "_copy"]))
        .withColumn(SLICE_COLUMN, _random_key_slice(F.col("_key"), num_partitions))
    )
    sort_keys = ascending_sort_keys("_key", *df.columns, "_copy")
    numbered = running_totals(
        materialize(copies, "copies"), sort_keys, {"position": F.lit(1)}
    )
    return numbered.select("position", *map(column, df.columns))


def sample_per_store(
    sales: DataFrame, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` distinct rows per store; ``store_rows`` is the population size."""
    population = deduplicate_rows(sales)
    sort_keys = [random_key(seed, sales.columns), *ascending_sort_keys(*sales.columns)]
    sampled = top_rows_per_group(population, ["store_id"], sort_keys, size).drop(
        "position"
    )
    store_counts = population.groupBy("store_id").agg(F.count("*").alias("store_rows"))
    return join_null_safe(sampled, store_counts, ["store_id"])


@dataclass(frozen=True)
class InjectedValue:
    """An invalid value, or None, to inject into a column at given offsets in each cycle of rows."""

    column: str
    value: float | None
    places: tuple[int, ...]


@dataclass(frozen=True)
class DefectPattern:
    """Defects to inject into a test extract. Offsets are 0-based within each ``cycle`` of rows."""

    cycle: int = 40
    values: tuple[InjectedValue, ...] = (
        InjectedValue("quantity", None, (3, 8, 14, 22, 35)),
        InjectedValue("amount", None, (5, 17, 29)),
        InjectedValue("quantity", -2, (10,)),
        InjectedValue("amount", 750_000, (20,)),
    )
    repeated: tuple[int, ...] = (0, 7, 15)


def inject_value(
    df: DataFrame, name: str, value: float | None, condition: Column
) -> DataFrame:
    """Overwrite a column in rows matching ``condition``; a value of None sets it to null."""
    return df.withColumn(name, F.when(condition, F.lit(value)).otherwise(column(name)))


def duplicate_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return all rows, duplicating those matching ``condition``; ``copy_no`` numbers the copies."""
    copy_numbers = F.sequence(F.lit(1), F.when(condition, 2).otherwise(1))
    return df.withColumn("copy_no", F.explode(copy_numbers))


def build_dirty_extract(
    sales: DataFrame, pattern: DefectPattern = DefectPattern(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects at a known rate into the distinct, complete sales rows and shuffle them."""
    dirty = number_distinct_rows(nan_to_null(sales).dropna(), "row_no")
    offset = (F.col("row_no") - 1) % pattern.cycle
    for defect in pattern.values:
        dirty = inject_value(
            dirty, defect.column, defect.value, offset.isin(*defect.places)
        )
    dirty = duplicate_rows(dirty, offset.isin(*pattern.repeated))
    key = random_key(seed, ["row_no", "copy_no"])
    num_partitions = estimate_partitions(sales)
    shuffled = dirty.repartitionById(
        num_partitions, _random_key_slice(key, num_partitions)
    )
    return shuffled.sortWithinPartitions(key, "row_no").drop("row_no", "copy_no")

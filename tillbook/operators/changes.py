"""Change record batching and last-write-wins upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.operators.joins import join_null_safe, skew_aware_anti_join
from tillbook.operators.ordering import top_rows_per_group


def split_into_day_batches(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` of whole UTC days, oldest first. No rows are dropped."""
    day = F.unix_date(utc_day(timestamp_column))
    first_day, last_day = df.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return [df]
    days_per_batch = (last_day - first_day) // num_batches + 1
    batch_starts = (first_day + days_per_batch * index for index in range(num_batches))
    return [
        df.filter((day >= start) & (day < start + days_per_batch))
        for start in batch_starts
    ]


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], sequence_columns: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, as ordered by ``sequence_columns``."""
    return top_rows_per_group(
        changes, keys, [F.desc(name) for name in sequence_columns], 1
    ).drop("position")


def upsert_latest(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing each changed key's rows with its latest change.

    Previously upserted rows keep their ``sequence_columns`` and are compared with incoming
    changes; original rows have nulls there and are always overwritten. The upsert is therefore
    idempotent, and batches can be applied in any order.
    """
    unchanged = skew_aware_anti_join(target, changes, keys)
    applied_changes = target.filter(F.col(sequence_columns[0]).isNotNull())
    matched_changes = join_null_safe(applied_changes, changes, keys, "left_semi")
    return unchanged.unionByName(
        get_latest_changes(matched_changes.unionByName(changes), keys, sequence_columns)
    )

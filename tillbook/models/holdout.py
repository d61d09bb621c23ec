"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These suffixes select 20% of sequential ids, regardless of row order or table size.
HOLDOUT_ID_SUFFIXES = ("0", "5")


def is_held_out(id_column: str) -> Column:
    """Return whether a row belongs to the holdout set. The result is never null."""
    return F.coalesce(
        F.substring(id_column, -1, 1).isin(*HOLDOUT_ID_SUFFIXES), F.lit(False)
    )

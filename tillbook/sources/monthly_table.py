"""Versioned Parquet tables with atomic updates to monthly partitions.

Overwriting partitions in place loses rows if the job fails between deleting the old files and
moving in the new ones. Instead, each version is written to its own directory and becomes visible
only when a manifest listing the table's active partition directories is committed::

    data/version-7/month=202606/part-....parquet
    versions/7.json

A table supports only one writer at a time. Data is never deleted; see ``superseded_folders``.
"""

import json
from collections.abc import Collection
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import month_partition_key
from tillbook.sources import files

NO_VERSION = -1


class MonthlyTable:
    """A versioned table partitioned by the month of ``day``, an expression over its columns.

    Rows with a null date go to partition 0, as do all rows if ``day`` is omitted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._is_dated = day is not None
        self.month = month_partition_key(day) if self._is_dated else F.lit(0)
        self._known_versions: list[int] = []

    def version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION`` if there is none."""
        return max(self._versions(), default=NO_VERSION)

    def months(self) -> set[int]:
        """Return the month partitions that contain rows, as yyyyMM."""
        return {
            _parse_partition_month(partition_dir)
            for partition_dir in self._folders(None)
        }

    def folder_count(self) -> int:
        """Count the directories a full read scans: one per active (version, month) pair."""
        return len(self._folders(None))

    def months_of(self, df: DataFrame) -> set[int]:
        """Return the distinct month partitions of ``df``, which has this table's schema.

        The number of calendar months is bounded, so the result is safe to collect.
        """
        return {row[0] for row in df.select(self.month).distinct().collect()}

    def read(
        self, months: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read all or selected months, at the latest version or as of version ``as_of``."""
        partition_dirs = self._folders(as_of)
        return self._scan(
            [
                d
                for d in partition_dirs
                if months is None or _parse_partition_month(d) in months
            ]
        )

    def written_in(self, version: int) -> DataFrame:
        """Read the rows written by the given version."""
        return self._scan(self._written_folders(version))

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append rows and return the version containing them. See ``replace`` for ``version``."""
        return self.replace((), df, version)

    def replace(
        self, months: Collection[int], df: DataFrame, version: int | None = None
    ) -> int:
        """Atomically drop the given month partitions and add the rows of ``df``.

        Callers that number their writes, such as streaming jobs, pass that number as ``version``.
        Versions up to the current one are skipped, which makes replays idempotent.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return version
        output_df = self._with_month(df)
        if self._is_dated:
            # Rebalancing coalesces a small month into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "month")
        self.stage(output_df.write, version)
        return self.commit(months, version)

    def replace_sorted(
        self, months: Collection[int], df: DataFrame, *sort_cols: str
    ) -> int:
        """Replace the given month partitions like ``replace``, but without a shuffle.

        Each task writes one file per month, sorted by ``sort_cols``. This suits rewrites of most
        of a table, where each task holds many rows for every month.
        """
        version = self.version() + 1
        sorted_df = self._with_month(df).sortWithinPartitions("month", *sort_cols)
        self.stage(sorted_df.write.option("compression", "zstd"), version)
        return self.commit(months, version)

    def stage(self, writer: DataFrameWriter, version: int) -> None:
        """Write a version's rows, which must have a ``month`` column, without committing them.

        Until the commit, they are visible only through ``written_in``.
        """
        static_writer = writer.option("partitionOverwriteMode", "static")
        static_writer.parquet(
            f"{self.path}/data/version-{version}", "overwrite", "month"
        )

    def commit(self, months: Collection[int], version: int) -> int:
        """Commit a staged version, replacing the given month partitions."""
        retained_dirs = [
            d for d in self._folders(None) if _parse_partition_month(d) not in months
        ]
        manifest = json.dumps(retained_dirs + self._written_folders(version), indent=0)
        files.create_text(self.spark, f"{self.path}/versions/{version}.json", manifest)
        self._known_versions.append(version)
        return version

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories not referenced by the latest versions, for a retention job to delete."""
        versions = sorted(self._versions())
        expired_versions = versions[:-keep_versions]
        retained_versions = versions[-keep_versions:]
        referenced_dirs = {
            d for version in retained_versions for d in self._folders(version)
        }
        candidate_dirs = (
            d for version in expired_versions for d in self._written_folders(version)
        )
        return [
            f"{self.path}/data/{d}" for d in candidate_dirs if d not in referenced_dirs
        ]

    def _with_month(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.withColumn("month", self.month)

    def _versions(self) -> list[int]:
        # Streams create thousands of versions, so fetch manifest names only if the cache is stale.
        pattern = f"{self.path}/versions/*.json"
        if files.count_glob_matches(self.spark, pattern) != len(self._known_versions):
            manifest_paths = files.glob_paths(self.spark, pattern)
            self._known_versions = [
                int(PurePosixPath(path).stem) for path in manifest_paths
            ]
        return self._known_versions

    def _folders(self, as_of: int | None) -> list[str]:
        versions = [
            version for version in self._versions() if as_of is None or version <= as_of
        ]
        if not versions:
            return []
        return json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{max(versions)}.json")
        )

    def _written_folders(self, version: int) -> list[str]:
        paths = files.glob_paths(
            self.spark, f"{self.path}/data/version-{version}/month=*"
        )
        return sorted(path.rpartition("/data/")[2] for path in paths)

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        paths = [
            f"{self.path}/data/{partition_dir}" for partition_dir in partition_dirs
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return df if paths else df.limit(0)


def _parse_partition_month(partition_dir: str) -> int:
    return int(partition_dir.rpartition("=")[2])

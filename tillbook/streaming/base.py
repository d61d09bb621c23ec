"""Shared streaming utilities: file source, deduplication and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import SHUFFLE_PARTITIONS_KEY, default_settings, get_parallelism
from tillbook.sources import files

# RocksDB keeps state on executor disks rather than on the heap, and changelog checkpointing
# uploads only the state changes of each micro-batch.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read the Parquet files at a path as a stream, in micro-batches of about ``batch_bytes``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source accepts only directories and globs, so use a glob to support single files too.
    pattern = f"{parent or '.'}/{{{name}}}"
    # By default Spark ignores new files with a timestamp over a week older than the latest file's.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(pattern)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if all its occurrences are in one micro-batch.
    State is unbounded: every distinct row is retained to detect arbitrarily late duplicates.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one,
    it processes the available data and terminates, which suits scheduled runs. In both cases,
    restarting with the same ``folder`` resumes from the checkpoint. Writes are keyed by
    micro-batch id, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its output tables."""

    def _last_finished_batch(self) -> int:
        """Return the id of the last micro-batch committed to the checkpoint, or -1 if none."""
        commits = files.glob_paths(
            self.spark, f"{self.folder}/checkpoint/commits/[0-9]*"
        )
        return max((int(path.rpartition("/")[2]) for path in commits), default=-1)

    def _run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows and id to ``write_batch``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. Once the batch is materialized, the rest is
            # regular batch processing, where joins need AQE to split skewed partitions.
            batch_conf = batch_df.sparkSession.conf
            original_aqe_setting = batch_conf.get(_AQE_ENABLED_KEY)
            try:
                batch_df.persist().count()
                batch_conf.set(_AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY))
                write_batch(batch_df, batch_id)
            finally:
                batch_conf.set(_AQE_ENABLED_KEY, original_aqe_setting)
                batch_df.unpersist()

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        shuffle_config = {SHUFFLE_PARTITIONS_KEY: str(get_parallelism(self.spark))}
        with default_settings(self.spark, STATE_STORE_CONFIG | shuffle_config):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

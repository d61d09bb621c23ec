"""Intermediate tables in the cluster's shared directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import ConfigurationError
from tillbook.session import is_local_mode
from tillbook.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets a temporary folder for the life of the
    process. On a cluster no other machine could see such a folder, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by Spark application id."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/tillbook/{app_id}/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory via ``generate_temp_path``, to be deleted when the Spark process exits."""
    temp_dir = generate_temp_path(spark, purpose)
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a directory from ``create_temp_dir`` and delete it when the block exits."""
    temp_dir = create_temp_dir(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, purpose: str, scratch_dir: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet under ``scratch_dir`` or a new temporary directory and read it back.

    This truncates lineage like ``checkpoint``, but also allows column pruning downstream and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir or create_temp_dir(spark, purpose)}/{purpose}-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

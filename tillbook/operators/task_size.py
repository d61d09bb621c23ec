"""Task size limits for stages that buffer all their rows in a sort or hash table.

Spark sizes tasks by compressed bytes, but a sales line is ten times larger in memory. A
``repartition`` would give enough tasks, but it would stop AQE from splitting a hot product's skewed
partition and add a shuffle where the catalog is broadcast. Spark's own limits are lowered instead.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.session import SHUFFLE_PARTITIONS_KEY

# This many sales lines take about 200 MB in a sort, and about BYTES_PER_TASK on disk or shuffled.
LINES_PER_TASK = 600_000
BYTES_PER_TASK = 16 * 2**20

# A join partition is split once it exceeds both BYTES_PER_TASK and this multiple of the median.
_SKEW_TOLERANCE = 1.2

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_BYTE_LIMIT_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


@contextmanager
def bounded_tasks(spark: SparkSession, line_count: int) -> Iterator[None]:
    """Temporarily configure the session to use enough tasks for ``line_count`` sales lines.

    Settings that already give smaller tasks are kept. The original settings are restored on exit;
    until then the overrides also apply to other threads using the session.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    overrides = {
        _INITIAL_PARTITIONS_KEY: max(
            num_partitions, math.ceil(line_count / LINES_PER_TASK)
        ),
        _SKEW_FACTOR_KEY: min(float(spark.conf.get(_SKEW_FACTOR_KEY)), _SKEW_TOLERANCE),
        **{
            key: min(parse_bytes(spark.conf.get(key)), BYTES_PER_TASK)
            for key in _BYTE_LIMIT_KEYS
        },
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

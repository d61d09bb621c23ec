"""Deterministic, bounded-memory robust statistics for positive values.

Spark's exact percentile keeps a count per distinct value, and its approximate percentile depends
on row order. Quantizing log values first keeps cardinality low even in the largest group, so the
exact percentile is safe to use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS_PER_UNIT = 200

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def quantize_log(log_value: Column) -> Column:
    """Map a log value to its nearest bucket, so rows can be pre-aggregated into bucket counts."""
    return F.rint(log_value * _STEPS_PER_UNIT)


def dequantize_log(bucket: Column) -> Column:
    """Convert a ``quantize_log`` bucket back to a log value."""
    return bucket / _STEPS_PER_UNIT


def _quartiles(log_value: Column, frequency: Column | int) -> Column:
    return F.percentile(quantize_log(log_value), [0.25, 0.5, 0.75], frequency)


def quantized_median(log_value: Column, frequency: Column | int = 1) -> Column:
    """Aggregate log values to their median, accurate to 0.25% on the original scale."""
    return _quartiles(log_value, frequency)[1] / _STEPS_PER_UNIT


def quantized_robust_stddev(log_value: Column, frequency: Column | int = 1) -> Column:
    """Aggregate log values to an IQR-based standard deviation that is robust to outliers."""
    quartiles = _quartiles(log_value, frequency)
    return (quartiles[2] - quartiles[0]) / (_STEPS_PER_UNIT * _NORMAL_IQR)

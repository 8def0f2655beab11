"""Mergeable relative-error quantile sketches, based on DDSketch (Masson et al., 2019).

A sketch counts values in geometrically growing buckets and is stored as one row per bucket. Merging
sums the counts, so it is lossless and order-independent, and the buckets of a very large group are
aggregated across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, floor, log1p, when

# The error of a quantile x is at most about ``RELATIVE_ERROR * (x + UNIT)``. Values up to 2^31 need
# no more than 5,300 buckets.
RELATIVE_ERROR = 0.0025
UNIT = 0.01


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` of values per ``keys`` and ``bucket``, ignoring nulls and negatives."""
    bucket = floor(log1p(value / UNIT) / (2 * RELATIVE_ERROR) + 0.5)
    return df.filter(value >= 0).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the ``count`` and ``quantiles`` of each sketch.

    Each quantile is the smallest value at which the CDF reaches the requested probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = UNIT * expm1(2 * RELATIVE_ERROR * col("bucket"))
    estimates = (F.min(when(col("reached") >= p, value)) for p in probabilities)
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), array(*estimates).alias("quantiles"))
    )

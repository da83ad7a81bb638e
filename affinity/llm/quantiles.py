"""Mergeable quantile sketches with bounded relative error, stored as rows (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically, so it has a few hundred rows regardless of input
size. Merging sums the bucket counts, so it is lossless and independent of partitioning and row order. Spark's
partial aggregation keeps a hot group as cheap as any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, percentile

# Maximum relative error of a quantile estimate.
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sketch the non-negative ``value`` column as ``(*keys, bucket, n)``. Nulls are skipped; 0 uses the null bucket."""
    bucket = ceil(log(_BUCKET_GROWTH_FACTOR, "value")).alias("bucket")
    return df.dropna(subset="value").groupBy(*keys, bucket).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, either to roll up finer-grained groups or to combine batches of data."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's value count ``n`` and a linearly interpolated quantile for each ``name=probability``."""
    bucket_value = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    estimates = percentile(bucket_value, list(probabilities.values()), col("n")).alias(
        "found"
    )
    aggregated = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), estimates)
    return aggregated.select(
        *keys,
        "n",
        *(col("found")[i].alias(name) for i, name in enumerate(probabilities))
    )

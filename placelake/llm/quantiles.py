"""A mergeable quantile sketch stored as a DataFrame (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts non-negative values in buckets of geometrically increasing width. Sketches are merged by summing their
counts, so the result does not depend on partitioning, task order or retries, and sketches of separate batches
can be stored and merged later. Every estimated quantile is within :data:`RELATIVE_ERROR` of the exact value.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_THRESHOLD = 1e-9


def sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sketch of the ``value`` column per key, as ``(*keys, bucket, n)`` rows. Null values are ignored."""
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(_ZERO_THRESHOLD)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.dropna(subset="value")
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one named quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(
                F.when(F.col("reached") >= probability * F.col("total"), bucket_value)
            ).alias(name)
            for name, probability in probabilities.items()
        ),
    )

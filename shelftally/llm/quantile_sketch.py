"""A mergeable quantile sketch stored as a table of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019) for non-negative values, accurate to within
``RELATIVE_ERROR``. Sketches merge by summing counts, so unlike a randomised sketch the result is
deterministic regardless of partitioning, merge order or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count non-null values per key and ``bucket``. Zeros go in the null bucket."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or unioned batches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the ``count`` and named quantiles per key. Windows hold only one row per bucket."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantiles = [
        F.min(when(col("_reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    ranked = sketches.withColumn("_reached", cumulative_fraction)
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)

"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmically spaced buckets (DDSketch: Masson, Rim and Lee, 2019). Every quantile is
accurate to within ``RELATIVE_ERROR``, and twenty orders of magnitude need only 2,300 buckets. Sketches are merged by
summing their counts, so results do not depend on partitioning or row order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# log(0) is undefined, so zero gets a sentinel bucket low enough that its representative value underflows to zero.
_ZERO_BUCKET = -1_000_000


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null ``value_col`` values per ``keys`` group, as ``bucket`` and ``count`` rows."""
    log_index = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = when(col(value_col) > 0, log_index).otherwise(_ZERO_BUCKET).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is identical to a sketch built from the combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and one quantile column per name in ``probabilities`` for each sketch.

    A quantile is the smallest value whose cumulative fraction of the count reaches the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy("bucket"))
    total_count = F.sum("count").over(window)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    cumulative_df = sketches.select(
        *keys,
        bucket_value.alias("value"),
        cumulative_count.alias("so_far"),
        total_count.alias("n_values"),
    )
    quantiles = (
        F.min(when(col("so_far") >= col("n_values") * probability, col("value"))).alias(
            name
        )
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*keys, "n_values").agg(*quantiles)

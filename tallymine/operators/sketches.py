"""Approximate aggregations using fixed-size sketches, for when shuffling every distinct value is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
)

from tallymine.functions.columns import is_finite, named

HLL_LOG_REGISTERS = 14
KLL_SIZE = 4_096
MERGE_BUCKETS = 256


def _merge_bucket_id() -> Column:
    """Return the bucket for a two-stage merge, so that no task receives a sketch from every input partition."""
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def build_vocabulary_sketches(words: DataFrame, group_column: str) -> DataFrame:
    """Aggregate ``word`` occurrences by ``group_column`` into an exact ``n_words`` and a HyperLogLog ``sketch``.

    Each sketch takes at most 16 kB, has a standard error of 0.8%, and can be merged with sketches from other runs.
    """
    partial_sketches = (
        words.select(group_column, "word", _merge_bucket_id())
        .groupBy(group_column, "lane")
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return partial_sketches.groupBy(group_column).agg(
        F.sum("n_words").alias("n_words"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``build_vocabulary_sketches`` output by the given columns into ``n_words`` and ``distinct_estimate``."""
    return sketches.groupBy(*by).agg(
        coalesce(F.sum("n_words"), lit(0)).alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_heavy_hitters(words: DataFrame, min_share: float) -> DataFrame:
    """Find the words that make up at least ``min_share`` of all ``word`` occurrences, in one pass.

    Returns ``word``, ``count_estimate`` and the exact ``total_words``. A Misra-Gries sketch with m counters
    has an error below 3.5 / m of the total, here a quarter of ``min_share``. A cutoff at three quarters of
    ``min_share`` therefore has no false negatives above ``min_share`` and no false positives below half of it.
    """
    n_counters = lit(math.ceil(14 / min_share))
    partial_sketches = (
        words.select("word", _merge_bucket_id())
        .groupBy("lane")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", "word", n_counters).alias(
                "sketch"
            ),
        )
    )
    # Grouping by a constant returns no rows for empty input; a global aggregate would fail to combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("total_words"),
        call_function("approx_top_k_combine", "sketch", n_counters).alias("sketch"),
    )
    top_words = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(
        inline(top_words).alias("word", "count_estimate"), "total_words"
    )
    return estimates.filter(
        col("count_estimate") >= 0.75 * min_share * col("total_words")
    )


def compute_quantile_splits(
    df: DataFrame, columns: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Compute the split points that divide each numeric column into ``n_bins`` bins of about equal size, in one pass.

    Returns ``column_name``, a 1-based ``cut_no``, the exact number of finite values ``n_values``, and
    ``cut_value``, which is one of those values. The KLL sketch has a rank error of about 0.1%.
    """
    sketch_size = lit(KLL_SIZE)
    numeric_df = df.select(
        *(named(column).cast("double").alias(column) for column in columns),
        _merge_bucket_id(),
    )
    finite_values = numeric_df.unpivot("lane", None, "column_name", "value").filter(
        is_finite(col("value"))
    )
    partial_sketches = finite_values.groupBy("column_name", "lane").agg(
        kll_sketch_agg_double("value", sketch_size).alias("sketch")
    )
    merged = partial_sketches.groupBy("column_name").agg(
        kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([i / n_bins for i in range(1, n_bins)])
    )
    n_values = kll_sketch_get_n_double("sketch").alias("n_values")
    splits = merged.select(
        "column_name", n_values, posexplode(quantiles).alias("at", "cut_value")
    )
    return splits.select(
        "column_name", (col("at") + 1).alias("cut_no"), "n_values", "cut_value"
    )

"""Data skew handling: detecting hot keys and processing them separately."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rand, when, xxhash64

from tallymine.plans.bounds import collect_if_small, join_lookup, create_local_dataframe
from tallymine.plans.scratch import materialize

#: Approximate row count at which a key is considered hot.
HOT_ROWS = 100_000
_HOT_KEY_SAMPLE_ROWS = 400
#: Approximate maximum number of hot keys collected to the driver. Above this, a second pass materializes them.
MAX_LISTED_KEYS = 10_000


class SkewStats(NamedTuple):
    """A table's row count and its precomputed hot keys, or None if it has no hot keys."""

    n_rows: int
    hot_keys: DataFrame | None


def _get_sample_fraction() -> float:
    return min(_HOT_KEY_SAMPLE_ROWS / HOT_ROWS, 1.0)


def _is_hot(sample_count: Column) -> Column:
    return sample_count >= HOT_ROWS * _get_sample_fraction()


def _find_hot_keys(sample_df: DataFrame, key: str) -> DataFrame | None:
    hot_keys = (
        sample_df.select(key)
        .dropna()
        .groupBy(key)
        .count()
        .filter(_is_hot(col("count")))
        .select(key)
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def _split_on_keys(
    rows: DataFrame, key: str, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot_keys is None:
        return rows, None
    return join_lookup(rows, hot_keys, key, "left_anti"), join_lookup(
        rows, hot_keys, key, "left_semi"
    )


def measure_skew(rows: DataFrame, key: str) -> SkewStats:
    """Count ``rows`` and sample them for hot keys in the same pass, for callers that need both."""
    # Rows outside the sample are counted under the null key, which is never hot.
    counts = (
        rows.select(when(rand(seed=0) < _get_sample_fraction(), col(key)).alias(key))
        .groupBy(key)
        .count()
    )
    totals = counts.groupBy(when(_is_hot(col("count")), col(key)).alias(key)).agg(
        F.sum("count").alias("count")
    )
    collected_totals = collect_if_small(totals, MAX_LISTED_KEYS)
    if collected_totals is None:
        totals = materialize(totals)
        return SkewStats(
            totals.agg(F.sum("count")).first()[0], totals.select(key).dropna()
        )
    hot_key_rows = [(value,) for value, _ in collected_totals if value is not None]
    hot_keys = (
        create_local_dataframe(
            rows.sparkSession, hot_key_rows, totals.select(key).schema
        )
        if hot_key_rows
        else None
    )
    return SkewStats(sum(count for _, count in collected_totals), hot_keys)


def split_hot_keys(
    rows: DataFrame, key: str, skew_stats: SkewStats | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular and hot-key rows (None without hot keys), using ``skew_stats`` or else a sample."""
    hot_keys = (
        skew_stats.hot_keys
        if skew_stats
        else _find_hot_keys(
            rows.select(key).sample(_get_sample_fraction(), seed=0), key
        )
    )
    return _split_on_keys(rows, key, hot_keys)


def deduplicate_hot_keys(
    rows: DataFrame, key: str, skew_stats: SkewStats | None = None
) -> DataFrame:
    """Deduplicate the rows of hot keys before ``rows`` is aggregated into a set per ``key``.

    Partial aggregation alone would send a hot key's nearly complete set from every input partition to one task.
    Deduplicating first distributes those rows across all tasks by value, so the final task receives each value once.
    The resulting sets are the same regardless of which keys are detected as hot.

    Sampling is based on a row hash, which Spark evaluates during the scan. It can miss a key with few distinct
    values, but the partial sets of such a key are small. Sampling is skipped if ``skew_stats`` is provided.
    """
    normalized_hash = pmod(xxhash64(*rows.columns), lit(2**32)) / 2**32
    hot_keys = (
        skew_stats.hot_keys
        if skew_stats
        else _find_hot_keys(rows.filter(normalized_hash < _get_sample_fraction()), key)
    )
    regular_df, hot_df = _split_on_keys(rows, key, hot_keys)
    return regular_df if hot_df is None else regular_df.union(hot_df.distinct())

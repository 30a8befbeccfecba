"""Shared DataFrame helpers for building document keys and materializing intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tallymine.plans.scratch import new_scratch_path, scratch_scope, store
from tallymine.session import unless_configured

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# 134 million bits, stored in at most 32 MiB of rows. Ten million keys set about 7% of the bits.
MAX_BITMAP_WORDS = 2**21

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM and the Python worker hold several copies of each batch, and no operator here needs larger batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the ``key`` used to join results back to their document, even if its ID is null or duplicated."""
    # Cast to the exact type the key has in a materialized table, so that joins can reuse a partitioning on it.
    return struct(document_id(), xxhash64("text")).cast(KEY_TYPE).alias("key")


def pack_rows(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``key`` and nest all document columns in a ``row`` struct to avoid name collisions in joins."""
    return documents.select(document_key(), struct("*").alias("row"), *extra_columns)


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus. Spark could broadcast it based on compressed size."""
    return df.hint("merge")


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and release the upstream shuffle files, which retries no longer need."""
    spark = rows.sparkSession
    with unless_configured(spark, _STEP_SPARK_CONF):
        return store(rows, path or new_scratch_path(spark, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` with ``settle`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope():
        return settle(compute(), path)


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` may be in ``keys`` and those whose key is not.

    The keys are hashed into a broadcast bitmap of at most ``MAX_BITMAP_WORDS`` words. The false positive rate grows
    with the number of keys, so an exact join must follow, but only on the candidate rows.
    """
    word_index = pmod(shiftright(xxhash64("key"), 6), lit(MAX_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap = broadcast(
        keys.groupBy(word_index.alias("bitmap_word")).agg(
            bit_or(bit_mask).alias("bitmap_bits")
        )
    )
    is_bit_set = (word_index == col("bitmap_word")) & (
        bit_mask.bitwiseAND(col("bitmap_bits")) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )

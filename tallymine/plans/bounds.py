"""Size-checked broadcast and collect helpers. All broadcasts and collects in this library go through them."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymine.plans.layout import repartition_for_grouping
from tallymine.plans.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 16
_ROW_OVERHEAD_BYTES = 48
#: Number of 64-bit words in a Bloom filter. Stored as one row per word, the filter fits within ``BROADCAST_BYTES``.
FILTER_WORDS = 2**20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of ``table`` is within ``BROADCAST_BYTES``."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a much smaller lookup table.

    If its measured size allows, the lookup is broadcast to avoid shuffling the fact table. Otherwise the join is
    salted: the lookup is replicated ``SALT_BUCKETS`` times and each fact partition joins one replica. This spreads
    a hot key even in streaming queries; in batch queries, adaptive query execution splits any remaining skew.
    ``how`` must be a join type that drops unmatched lookup rows: inner, left, semi or anti.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), key, how)
    replicated_df = lookup_df.withColumn(
        "_copy", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted_df = fact_df.withColumn("_copy", spark_partition_id() % SALT_BUCKETS)
    return salted_df.join(replicated_df.hint("merge"), [key, "_copy"], how).drop(
        "_copy"
    )


def join_for_grouping(
    fact_df: DataFrame, n_fact_rows: int, lookup_df: DataFrame, key: str, group: str
) -> DataFrame:
    """Inner-join up to about ``n_fact_rows`` rows to a lookup table and repartition for grouping by column ``group``.

    If the lookup can be broadcast, the fact table is repartitioned first, so the lookup columns are never shuffled.
    """
    if fits_broadcast(lookup_df):
        return repartition_for_grouping(fact_df, n_fact_rows, group).join(
            broadcast(lookup_df), key
        )
    return repartition_for_grouping(
        join_lookup(fact_df, lookup_df, key), n_fact_rows, group
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys``, comparing on the columns of ``keys``.

    ``rows`` is not shuffled. The Bloom filter has a bounded size, so its false positive rate grows with the key count.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        # Equal values of different types hash differently, so treat every row as a possible match.
        return rows, rows.limit(0)
    key_hash = xxhash64(*keys.columns)
    word_index = shiftrightunsigned(key_hash, 12).bitwiseAND(FILTER_WORDS - 1)
    bit_offsets = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_filter_df, might_contain, "left_semi"), rows.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def collect_if_small(table: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``table`` to the driver, or return None if it has more than ``max_rows`` rows."""
    rows = table.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(table: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table that defines a schema or model and must be small, raising ``ValueError`` above ``max_rows``."""
    rows = collect_if_small(table, max_rows)
    if rows is None:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return rows


def collect_in_pieces(table: DataFrame, piece_rows: int) -> Iterator[pa.Table]:
    """Collect a model table, such as itemsets or centroids, in non-empty chunks of up to about ``piece_rows`` rows.

    Rows must be distinct because they are assigned to chunks by hash. Chunks are fetched lazily.
    """
    head = table.limit(piece_rows + 1).toArrow()
    if len(head) <= piece_rows:
        return filter(len, [head])
    materialized_df = materialize(table)
    n_chunks = math.ceil(materialized_df.count() / piece_rows)
    chunk_id = pmod(xxhash64("*"), lit(n_chunks))
    return filter(
        len, (materialized_df.where(chunk_id == i).toArrow() for i in range(n_chunks))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame stored in the JVM, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

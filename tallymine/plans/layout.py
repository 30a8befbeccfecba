"""Repartitioning strategies that scale the partition count with the data to keep partition sizes bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallymine.functions import parcels

#: Target rows per partition, subject to a minimum of ``MIN_PARTITIONS`` partitions.
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8
#: Maximum vector slots per partition, which lowers the row count for wide vectors.
SLOTS_PER_PARTITION = 25_000_000
#: Approximate number of rows that one task aggregates in memory.
ROWS_PER_TASK = 1_000_000


def repartition_deterministically(
    rows: DataFrame,
    n_rows: int,
    columns: Sequence[str],
    keys: Sequence[Column] = (),
    slots_per_row: int = 1,
) -> DataFrame:
    """Select ``columns`` from ``n_rows`` rows, partitioned and sorted by a hash of ``keys`` and those columns.

    The result is independent of the input file layout and the number of cores. ``slots_per_row`` is the
    number of vector slots that a learner stores per row.
    """
    hashed_df = rows.select(*columns, xxhash64(*keys, *columns).alias("_place"))
    n_partitions = math.ceil(
        max(
            n_rows / ROWS_PER_PARTITION,
            n_rows * slots_per_row / SLOTS_PER_PARTITION,
            MIN_PARTITIONS,
        )
    )
    return (
        hashed_df.repartition(n_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def repartition_for_grouping(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition up to about ``n_rows`` rows so that any grouping that includes ``key`` needs no further shuffle.

    Intended for small groups, where partial aggregation saves little and buffers or spills an entire input split.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), key)


def repartition_packed(
    rows: DataFrame, n_partitions: int, partition: Column
) -> DataFrame:
    """Apply ``repartitionById`` to packed batches, which are several times smaller than rows when sets share items."""
    # ``mapInArrow`` does not support dots in column names.
    temp_names = [f"_{i}" for i in range(len(rows.columns))]
    packed_df = (
        rows.select(partition, "*")
        .toDF("partition", *temp_names)
        .mapInArrow(parcels.pack, parcels.SCHEMA)
    )
    repartitioned_df = packed_df.repartitionById(n_partitions, col("partition"))
    return repartitioned_df.mapInArrow(
        parcels.unpack, rows.toDF(*temp_names).schema
    ).toDF(*rows.columns)

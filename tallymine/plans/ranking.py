"""Ranking helpers that never send an unbounded number of rows to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, spark_partition_id

from tallymine.plans.scratch import materialize

ONE_TASK_ROWS = 500_000

Ordering = Sequence[Column | str]


def top_n(rows: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with their 1-based rank in a leading ``place`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def top_n_per_group(
    rows: DataFrame, group: str, order_by: Ordering, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every partition before the shuffle (``WindowGroupLimit``), so even a
    heavily skewed group shuffles only a few rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= limit)


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order_by: Ordering, name: str
) -> DataFrame:
    """Add a 0-based row number within each group as column ``name``. ``order_by`` must not produce ties.

    Up to ``ONE_TASK_ROWS`` rows, this uses a plain window. Larger inputs are range-partitioned, and each
    partition is numbered independently and offset by the group's row count in the preceding partitions.
    """
    rows = materialize(rows)
    if rows.count() <= ONE_TASK_ROWS:
        return rows.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)) - 1,
        )
    partitioned_df = materialize(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("_start"))
    )
    row_number = (
        col("_start")
        + F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by))
        - 1
    )
    return partitioned_df.join(offsets_df, range_keys).select(
        *rows.columns, row_number.cast("int").alias(name)
    )


def with_running_totals(
    rows: DataFrame, order_by: Ordering, totals: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum for each output-to-input column pair in ``totals``. ``order_by`` must not produce ties.

    Rows are range-partitioned, and each partition is summed independently and offset by the preceding partitions' sums.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets = (
        F.sum(F.sum(column)).over(Window.orderBy("_range")) - F.sum(column)
        for column in totals.values()
    )
    offsets_df = partitioned_df.groupBy("_range").agg(array(*offsets).alias("_before"))
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: get("_before", i) + F.sum(column).over(range_window)
        for i, (name, column) in enumerate(totals.items())
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before")
    )

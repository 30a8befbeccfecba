"""Readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from tallymine.sources.filesystem import literal

_ROWS_PER_BLOCK = 256


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at ``path`` without glob expansion. Passing a ``schema`` skips schema inference."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        literal(path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if the scan would leave most cores idle.

    Large tables are therefore never shuffled. Small tables are repartitioned in short blocks of consecutive rows,
    which avoids skew regardless of key distribution and keeps partial aggregation effective on clustered data.
    """
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    if _scan_uses_half_of_cores(df, n_cores):
        return df
    return df.repartition(n_cores, expr(f"_metadata.row_index div {_ROWS_PER_BLOCK}"))


def _scan_uses_half_of_cores(df: DataFrame, n_cores: int) -> bool:
    """Return whether scanning ``df`` is expected to keep at least half of the cores busy.

    Spark splits files by size but cannot split a row group, so a mid-sized table may have empty partitions.
    """
    partition_ids = df.select(spark_partition_id())
    n_partitions = partition_ids.rdd.getNumPartitions()
    return n_partitions > 2 * n_cores or (
        n_partitions >= n_cores / 2 and partition_ids.distinct().count() >= n_cores / 2
    )

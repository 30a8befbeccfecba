"""Import CSV files into a typed table using schema inference."""

from pyspark.sql import DataFrame, SparkSession

from tallymine.operators.profiling import profile_columns
from tallymine.plans.scratch import store
from tallymine.sources.delimited import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    infer_types,
    read_csv,
)
from tallymine.sources.filesystem import require_path_absent


def import_csv(
    spark: SparkSession,
    source: str,
    output: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Write ``source`` with inferred types to the new Parquet table ``output``, and return its column profile."""
    require_path_absent(spark, output)
    return profile_columns(
        store(infer_types(read_csv(spark, source, csv_format)), output)
    )

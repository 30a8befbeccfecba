"""Pivot helpers for wide tables whose columns are derived from the data."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymine.functions.columns import named, quoted
from tallymine.plans.bounds import collect_bounded, join_lookup, create_local_dataframe

_PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"
_TOO_MANY_COLUMNS_MESSAGE = (
    f"columns for a wide table; raise {_PIVOT_MAX_VALUES_KEY} to allow them"
)


def _get_max_pivot_columns(spark: SparkSession) -> int:
    return int(spark.conf.get(_PIVOT_MAX_VALUES_KEY))


def expand_array_to_columns(
    df: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Return ``key`` and the ``cells`` array expanded to one column per label, up to Spark's pivot limit.

    Spark and Parquet treat column names as case-insensitive, so each name combines a position and a sanitized label,
    such as ``c7_vo_w``. ``get_pivot_labels`` recovers the original labels, even after a Parquet round trip.
    """
    if len(labels) > _get_max_pivot_columns(df.sparkSession):
        raise ValueError(f"found {len(labels):,} {_TOO_MANY_COLUMNS_MESSAGE}")
    labels_by_column = {
        f"c{index}_{re.sub('[^A-Za-z0-9]', '_', label)}": label
        for index, label in enumerate(labels, 1)
    }
    wide_df = df.selectExpr(
        quoted(key),
        *(
            f"get(cells, {index}) AS {name}"
            for index, name in enumerate(labels_by_column)
        ),
    )
    cell_type = df.schema["cells"].dataType.elementType
    cell_fields = [
        StructField(name, cell_type, metadata={"item": label})
        for name, label in labels_by_column.items()
    ]
    return wide_df.to(StructType([df.schema[key], *cell_fields]))


def get_pivot_labels(wide_df: DataFrame) -> dict[str, str]:
    """Map each column created by ``expand_array_to_columns`` to its original label, in column order."""
    return {
        field.name: field.metadata["item"]
        for field in wide_df.schema
        if "item" in field.metadata
    }


def pivot_sums(
    df: DataFrame, key: str, pivot_column: str, value_column: str
) -> DataFrame:
    """Sum ``value_column`` by ``key`` in the materialized ``df``, with one column per non-null ``pivot_column`` value.

    Columns are in code point order and named by ``expand_array_to_columns``. Cells with no matching rows are null.
    """
    cells = df.select(
        named(key),
        named(pivot_column).cast("string").alias("_heading"),
        named(value_column).alias("_value"),
    )
    label_rows = collect_bounded(
        cells.select("_heading").dropna().distinct(),
        _get_max_pivot_columns(df.sparkSession),
        _TOO_MANY_COLUMNS_MESSAGE,
    )
    labels = sorted(label for (label,) in label_rows)
    label_indices = create_local_dataframe(
        df.sparkSession, enumerate(labels), "_at int, _heading string"
    )
    grouped = (
        join_lookup(cells, label_indices, "_heading")
        .groupBy(named(key))
        .pivot("_at", list(range(len(labels))))
    )
    pivoted = grouped.agg(F.sum("_value"))
    columns_sql = ", ".join(map(quoted, pivoted.columns[1:]))
    return expand_array_to_columns(
        pivoted.selectExpr(quoted(key), f"array({columns_sql}) AS cells"), key, labels
    )

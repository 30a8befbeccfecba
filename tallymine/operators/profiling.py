"""Column profiling and summary statistics for exploring a table before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
)

from tallymine.functions.columns import is_finite, named, quoted
from tallymine.operators.encoding import Encoder, count_categories
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.scratch import materialize

_NUMERIC_SUMMARY_SCHEMA = (
    "struct<column_name: string, n_values: bigint, n_missing: bigint, "
    "mean: double, stddev: double, min_value: double, max_value: double>"
)


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """Return a single row with ``table_name``, ``n_rows`` and ``n_columns``."""
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: 1-based ``ordinal``, ``column_name``, ``kind``, non-null ``n_values``, exact ``n_distinct``."""
    column_info = [
        (ordinal, field.name, _classify_data_type(field.dataType))
        for ordinal, field in enumerate(df.schema, 1)
    ]
    string_df = df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in map(quoted, df.columns))
    )
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    totals = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_values"), count("*").alias("n_distinct")
    )
    columns_df = create_local_dataframe(
        df.sparkSession, column_info, "ordinal int, column_name string, kind string"
    )
    return (
        columns_df.join(totals, "column_name", "left")
        .fillna(0)
        .select(*columns_df.columns, "n_values", "n_distinct")
    )


def _classify_data_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return "integer"
        case FractionalType():
            return "double"
    return "string"


def describe_encoded_columns(encoder: Encoder) -> DataFrame:
    """Return the count, mean, sample standard deviation and range of each encoded column over the training rows.

    All statistics are derived from the counts in the encoder's dictionary, so those rows are not scanned again.
    """
    index = col("category_index")
    n_rows = col("n_rows")
    n_values = F.sum(n_rows)
    total, sum_squares = (F.sum(n_rows * F.pow(index, power)) for power in (1, 2))
    summary = encoder.dictionary.groupBy("column_name").agg(
        n_values.alias("n_values"),
        (total / n_values).alias("mean"),
        sqrt(try_divide(sum_squares - total * total / n_values, n_values - 1)).alias(
            "stddev"
        ),
        F.min(index).alias("min_value"),
        F.max(index).alias("max_value"),
        (count("*") == 1).alias("is_constant"),
    )
    columns_df = create_local_dataframe(
        encoder.dictionary.sparkSession, zip(encoder.sizes), "column_name string"
    )
    return columns_df.join(summary, "column_name", "left").fillna(
        {"n_values": 0, "is_constant": False}
    )


def describe_numbers(df: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, ``mean``, sample ``stddev`` and range per numeric ``column_name`` in one pass.

    Null, NaN and infinite values count as missing and do not affect the statistics of their own or any other column.
    """

    def summarize_column(name: str) -> Column:
        value = when(is_finite(named(name).cast("double")), named(name).cast("double"))
        statistics = (agg_fn(value) for agg_fn in (avg, stddev_samp, F.min, F.max))
        return struct(
            lit(name), count(value), count_if(value.isNull()), *statistics
        ).cast(_NUMERIC_SUMMARY_SCHEMA)

    summaries = [
        summarize_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return df.agg(
        array(*summaries).cast(f"array<{_NUMERIC_SUMMARY_SCHEMA}>").alias("all")
    ).select(inline("all"))


def compute_split_impurities(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Measure how well each ``category`` of each feature separates the classes of the labelled rows, in one pass.

    ``gini_before`` is the Gini impurity of all rows, ``gini_split`` the impurity after a one-vs-rest split on
    that category's ``n_rows``, and ``gini_feature`` the impurity after a multiway split on all categories.
    """
    labelled_df = df.withColumn("_class", named(label)).dropna(subset="_class")
    counts = materialize(count_categories(labelled_df, features, by=["_class"]))
    # Decimals keep the squares of large counts exact; doubles would round away the small side of a split.
    counts = counts.withColumn("n", col("n_rows").cast("decimal(18)"))
    class_sizes = counts.groupBy("column_name", "_class").agg(
        F.sum("n").cast("decimal(18)").alias("size")
    )
    n, class_size = col("n"), col("size")
    category_stats = (
        counts.join(class_sizes, ["column_name", "_class"])
        .groupBy("column_name", "category")
        .agg(
            F.sum(n).cast("bigint").alias("n_rows"),
            F.sum(n * n).alias("squares"),
            F.sum(n * class_size).alias("overlap"),
        )
    )
    feature_totals = class_sizes.groupBy("column_name").agg(
        F.sum(class_size).cast("double").alias("all_rows"),
        F.sum(class_size * class_size).alias("all_squares"),
    )
    # For each side of a split, weighted purity = row count * (1 - Gini) = sum of squared class counts / row count.
    category_purity = col("squares").cast("double") / col("n_rows")
    rest_squares = col("all_squares") - col("overlap") - col("overlap") + col("squares")
    total_rows = col("all_rows")
    rest_purity = coalesce(
        try_divide(rest_squares.cast("double"), total_rows - col("n_rows")), lit(0.0)
    )
    feature_purities = category_stats.groupBy("column_name").agg(
        F.sum(category_purity).alias("all_inside")
    )
    return category_stats.join(
        feature_totals.join(feature_purities, "column_name"), "column_name"
    ).select(
        "column_name",
        "category",
        "n_rows",
        (1 - col("all_squares").cast("double") / total_rows / total_rows).alias(
            "gini_before"
        ),
        (1 - (category_purity + rest_purity) / total_rows).alias("gini_split"),
        (1 - col("all_inside") / total_rows).alias("gini_feature"),
    )

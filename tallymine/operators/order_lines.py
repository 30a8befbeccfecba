"""Data quality checks and reports on order lines, before they are aggregated into baskets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tallymine.functions.columns import UNKNOWN_CATEGORY, named
from tallymine.plans.bounds import (
    join_for_grouping,
    join_lookup,
    create_local_dataframe,
)
from tallymine.plans.concurrency import union_all
from tallymine.plans.layout import repartition_for_grouping
from tallymine.plans.ranking import top_n_per_group
from tallymine.plans.scratch import materialize
from tallymine.plans.skew import deduplicate_hot_keys, split_hot_keys

STATUSES = (
    "missing_order",
    "missing_product",
    "unknown_product",
    "unnamed_product",
    "accepted",
    "repeated",
)


def classify_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``status`` column showing how basket building treats each line: the first match in ``STATUSES``.

    Among the valid lines for an order and product, one is ``accepted`` and the duplicates are ``repeated``. Valid
    lines are shuffled once. Invalid lines and lines whose ``order_id`` is a hot key are not shuffled.
    """
    catalogue = products.groupBy("product_id").agg(
        bool_or(col("product_name").isNotNull()).alias("_named")
    )
    rejection_reason = (
        when(col("order_id").isNull(), "missing_order")
        .when(col("product_id").isNull(), "missing_product")
        .when(col("_named").isNull(), "unknown_product")
        .when(~col("_named"), "unnamed_product")
    )
    columns = [named(name) for name in order_lines.columns]
    lines = join_lookup(order_lines, catalogue, "product_id", "left").select(
        *columns, rejection_reason.alias("status")
    )
    regular_lines, hot_key_lines = split_hot_keys(
        lines.filter(isnull("status")), "order_id"
    )
    is_first = (
        row_number().over(
            Window.partitionBy("order_id", "product_id").orderBy(*columns)
        )
        == 1
    )
    parts = [lines.dropna(subset="status"), _mark_duplicates(regular_lines, is_first)]
    if hot_key_lines is not None:
        # Materialize because the line IDs are nondeterministic and could change if a task is retried.
        dedup_cols = {
            "_pair": struct("order_id", "product_id"),
            "_line": monotonically_increasing_id(),
        }
        with_line_ids = materialize(hot_key_lines.withColumns(dedup_cols))
        first_line_ids = materialize(
            with_line_ids.groupBy("_pair").agg(F.min("_line").alias("_first"))
        )
        parts.append(
            _mark_duplicates(
                join_lookup(with_line_ids, first_line_ids, "_pair"),
                col("_line") == col("_first"),
            )
        )
    return union_all(part.select(*columns, "status") for part in parts)


def _mark_duplicates(valid_lines: DataFrame, is_first: Column) -> DataFrame:
    return valid_lines.withColumn(
        "status", when(is_first, "accepted").otherwise("repeated")
    )


def summarize_statuses(classified_lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` and distinct ``n_orders`` per ``status``, including statuses with no lines."""
    counts_per_order = classified_lines.groupBy("status", "order_id").count()
    placeholders = [(status, None, 0) for status in STATUSES]
    zero_counts = create_local_dataframe(
        classified_lines.sparkSession,
        placeholders,
        "status string, order_id string, count bigint",
    )
    return (
        counts_per_order.unionByName(zero_counts)
        .groupBy("status")
        .agg(F.sum("count").alias("n_lines"), count("order_id").alias("n_orders"))
    )


def get_top_products(
    order_lines: DataFrame, products: DataFrame, group_col: str, limit: int
) -> DataFrame:
    """Return the top product names by order count, with their reorder rate, per catalogue column ``group_col``."""
    catalogue = (
        products.select("product_id", group_col, "product_name").dropna().distinct()
    )
    is_reordered = col("reordered").eqNullSafe("1").alias("again")
    lines = order_lines.filter(col("order_id").isNotNull()).select(
        "order_id", "product_id", is_reordered
    )
    lines = deduplicate_hot_keys(lines, "order_id")
    product_stats = (
        join_for_grouping(
            lines, order_lines.count(), catalogue, "product_id", "order_id"
        )
        .groupBy(group_col, "product_name", "order_id")
        .agg(bool_or("again").alias("again"))
        .groupBy(group_col, "product_name")
        .agg(
            count("*").alias("n_orders"),
            (count_if("again") / count("*")).alias("reorder_share"),
        )
    )
    ranked = top_n_per_group(
        product_stats, group_col, [desc("n_orders"), "product_name"], limit
    )
    return ranked.select(
        group_col, "place", "product_name", "n_orders", "reorder_share"
    )


def pivot_lines_by_department(
    order_lines: DataFrame, products: DataFrame, departments: Sequence[str]
) -> DataFrame:
    """Count each order's catalogue matches in a ``dept_<id>`` column per department, and the rest in ``dept_other``.

    Departments with no matches are null. Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    pivot_values = [*departments, "other"]
    department_position = array_position(lit(list(departments)), col("department_id"))
    pivot_index = when(department_position > 0, department_position - 1).otherwise(
        len(departments)
    )
    catalogue = products.groupBy("product_id", pivot_index.alias("cell")).count()
    matched_lines = join_lookup(
        order_lines.filter(col("order_id").isNotNull()), catalogue, "product_id"
    )
    return matched_lines.groupBy("order_id").agg(
        *(
            F.sum(when(col("cell") == i, col("count"))).alias(f"dept_{name}")
            for i, name in enumerate(pivot_values)
        )
    )


def build_reorder_examples(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build one example per order and product with a ``reordered`` label of ``0`` or ``1``; ``1`` if both occur.

    ``order_size`` and ``popularity`` count the examples per order and per product. ``aisle_id`` and
    ``department_id`` are the product's minimum values, or ``?`` if missing. The result is a join of two
    materialized DataFrames.
    """
    labelled = order_lines.filter(col("reordered").isin("0", "1")).dropna(
        subset=["order_id", "product_id"]
    )
    lines = labelled.select(
        "order_id", "product_id", (col("reordered") == "1").alias("again")
    )
    order_products = materialize(
        repartition_for_grouping(
            deduplicate_hot_keys(lines, "order_id"), order_lines.count(), "order_id"
        )
        .groupBy("order_id", "product_id")
        .agg(when(bool_or("again"), "1").otherwise("0").alias("reordered"))
        .withColumn("order_size", count("*").over(Window.partitionBy("order_id")))
    )
    product_attributes = products.groupBy("product_id").agg(
        *(F.min(name).alias(name) for name in ("aisle_id", "department_id"))
    )
    popularity = order_products.groupBy("product_id").agg(
        count("*").alias("popularity")
    )
    product_features = materialize(
        popularity.join(product_attributes, "product_id", "left").fillna(
            UNKNOWN_CATEGORY
        )
    )
    return join_lookup(order_products, product_features, "product_id")

"""Build baskets from order lines.

A basket table has a key column and ``items``, the basket's distinct strings sorted by code point. Ids and
names are compared as exact strings, so ``007`` and ``7`` are different orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
)

from tallymine.functions.keys import numeric_key
from tallymine.plans.bounds import join_for_grouping, join_lookup
from tallymine.plans.ranking import Ordering
from tallymine.plans.skew import deduplicate_hot_keys, measure_skew


def join_order_items(
    order_lines: DataFrame, products: DataFrame, item_column: str = "product_name"
) -> DataFrame:
    """Return ``order_id`` and ``item`` for each order line and each distinct ``item_column`` value of its product.

    Lines with a null order id, an unknown product or no non-null item value are dropped.
    """
    lines = order_lines.select("order_id", "product_id").filter(
        col("order_id").isNotNull()
    )
    return join_lookup(
        lines, _build_item_lookup(products, item_column), "product_id"
    ).select("order_id", "item")


def _build_item_lookup(products: DataFrame, item_column: str) -> DataFrame:
    return (
        products.select("product_id", col(item_column).alias("item"))
        .dropna()
        .distinct()
    )


def _collect_item_sets(basket_items: DataFrame, key: str) -> DataFrame:
    return basket_items.groupBy(key).agg(sort_array(collect_set("item")).alias("items"))


def group_into_baskets(basket_items: DataFrame, key: str) -> DataFrame:
    """Group rows of ``key`` and ``item`` into one basket per ``key``.

    Duplicates are removed before the shuffle, so a hot key costs no more than its distinct items.
    """
    return _collect_item_sets(deduplicate_hot_keys(basket_items, key), key)


def build_baskets(
    order_lines: DataFrame, products: DataFrame, item_column: str = "product_name"
) -> DataFrame:
    """Build one basket of the products' ``item_column`` values for each order with at least one item.

    Hot order keys are detected before the join, in the same single-column scan that counts the lines.
    """
    skew_stats = measure_skew(order_lines, "order_id")
    lines = deduplicate_hot_keys(
        order_lines.select("order_id", "product_id"), "order_id", skew_stats
    )
    lines = lines.filter(col("order_id").isNotNull())
    order_items = join_for_grouping(
        lines,
        skew_stats.n_rows,
        _build_item_lookup(products, item_column),
        "product_id",
        "order_id",
    )
    return _collect_item_sets(order_items, "order_id")


def with_order_number(baskets: DataFrame) -> DataFrame:
    """Return ``order_id``, its numeric value as ``order_number``, and ``items``."""
    return baskets.select(
        "order_id", numeric_key(col("order_id")).alias("order_number"), "items"
    )


def by_order_number() -> Ordering:
    """Return sort keys that sort orders numerically, so that 9 precedes 10. Non-numeric ids sort last."""
    return [asc_nulls_last("order_number"), "order_id"]


def collect_order_entries(
    order_lines: DataFrame, products: DataFrame, separator: str = "|"
) -> DataFrame:
    """Return each order's sorted product names concatenated as ``entries``, with ``n_entries`` and ``n_distinct``.

    Duplicates are kept. They are shuffled as counts and expanded only in the final string.
    """
    catalogue = (
        products.dropna(subset="product_name")
        .groupBy("product_id", "product_name")
        .count()
    )
    lines = order_lines.select("order_id", "product_id").filter(
        col("order_id").isNotNull()
    )
    grouped = join_lookup(lines, catalogue, "product_id").groupBy(
        "order_id", "product_name"
    )
    name_counts = sort_array(collect_list(struct("product_name", "n")))

    def repeat_name(name_count: Column) -> Column:
        name = name_count["product_name"]
        n_repeats = (name_count["n"] - 1).cast("int")
        return concat(name, repeat(concat(lit(separator), name), n_repeats))

    entries = array_join(transform(name_counts, repeat_name), separator)
    return (
        grouped.agg(F.sum("count").alias("n"))
        .groupBy("order_id")
        .agg(
            entries.alias("entries"),
            F.sum("n").alias("n_entries"),
            count("*").alias("n_distinct"),
        )
    )


def compute_size_distribution(baskets: DataFrame) -> DataFrame:
    """Return ``n_baskets``, their ``share`` and the ``cumulative_share`` for each basket ``size``."""
    size_counts = baskets.groupBy(size("items").alias("size")).agg(
        count("*").alias("n_baskets")
    )
    # An unpartitioned window is safe with one row per size: n distinct sizes require n * n / 2 order lines.
    size_window = Window.orderBy("size")
    total = F.sum("n_baskets").over(
        size_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return size_counts.withColumns(
        {
            "share": col("n_baskets") / total,
            "cumulative_share": F.sum("n_baskets").over(size_window) / total,
        }
    )

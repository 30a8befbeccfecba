"""Sequential pattern mining on the order in which items are added to carts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, size, sort_array, struct

from tallymine.functions import kernels
from tallymine.operators import support
from tallymine.operators.itemsets import find_frequent_itemsets, compute_min_freq
from tallymine.plans.bounds import fits_broadcast, join_lookup
from tallymine.plans.layout import repartition_for_grouping
from tallymine.plans.skew import measure_skew, split_hot_keys


def build_carts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each ``order_id`` with its distinct product names as ``items`` and their first positions as ``places``.

    Lines whose ``add_to_cart_order`` is not a number of one to nine digits are dropped. If the catalogue can be
    broadcast, the lines are shuffled only once, before the product names are joined.
    """
    catalogue = (
        products.select("product_id", col("product_name").alias("item"))
        .dropna()
        .distinct()
    )
    valid_lines = order_lines.filter(
        col("order_id").isNotNull() & col("add_to_cart_order").rlike(r"\A[0-9]{1,9}\z")
    )
    lines = valid_lines.select(
        "order_id", "product_id", col("add_to_cart_order").cast("int").alias("place")
    )
    skew_stats = measure_skew(order_lines, "order_id")
    lines, hot_lines = split_hot_keys(lines, "order_id", skew_stats)
    if hot_lines is not None:
        # Pre-aggregating by product spreads a hot order across tasks and leaves one row per product for its final task.
        lines = lines.unionByName(
            hot_lines.groupBy("order_id", "product_id").agg(
                F.min("place").alias("place")
            )
        )
    if fits_broadcast(catalogue):
        lines = repartition_for_grouping(lines, skew_stats.n_rows, "order_id")
    entries = sort_array(collect_list(struct("item", "place"))).alias("entries")
    # Sorting puts each name's earliest position first. Grouping by name instead would hold a task's lines in memory.
    first_entries = F.filter(
        "entries",
        lambda entry, index: (index == 0)
        | (entry["item"] != get("entries", index - 1)["item"]),
    )
    carts = (
        join_lookup(lines, catalogue, "product_id")
        .groupBy("order_id")
        .agg(entries)
        .withColumn("entries", first_entries)
    )
    return carts.selectExpr(
        "order_id", "entries.item AS items", "entries.place AS places"
    )


def mine_frequent_sequences(carts: DataFrame, min_support: float) -> DataFrame:
    """Mine sequences of two or more ``items`` at strictly increasing positions that reach ``min_support``.

    ``carts`` should be materialized. Each sequence has ``n_items``, ``freq``, ``support``, ``set_freq`` (the carts
    with its items in any order) and ``order_share`` (the fraction of those that follow the sequence). Only a frequent
    itemset can have a frequent ordering, and a cart contains at most one ordering of an itemset, so the itemsets are
    mined first and one more pass counts the orderings that occur.
    """
    itemsets = find_frequent_itemsets(carts, min_support)
    schema = "items array<string>, set_freq bigint, freq bigint"

    def count_orderings(chunk: pa.Table) -> DataFrame:
        partial_counts = carts.select("items", "places").mapInArrow(
            lambda batches: kernels.count_item_orderings(batches, chunk), schema
        )
        totals = partial_counts.groupBy("items", "set_freq").agg(
            F.sum("freq").alias("freq")
        )
        return totals.filter(
            col("freq") >= compute_min_freq(min_support, itemsets.n_baskets)
        )

    freq = col("freq")
    return support.process_in_chunks(
        itemsets.sets.filter(size("items") > 1), count_orderings, schema
    ).select(
        "items",
        size("items").alias("n_items"),
        freq,
        (freq / itemsets.n_baskets).alias("support"),
        "set_freq",
        (freq / col("set_freq")).alias("order_share"),
    )

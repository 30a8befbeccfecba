"""Basket, itemset and association rule reports over ``order_lines`` and ``products``.

Sets of names are sorted by code point and joined with ``|``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, size

from tallymine.functions.columns import format_array
from tallymine.functions.keys import is_training
from tallymine.jobs.market_basket import (
    add_order_delivery,
    mine_orders,
    validate_orders,
)
from tallymine.operators import (
    baskets,
    itemsets,
    order_lines,
    partners,
    rules,
    sequences,
)
from tallymine.operators.top_itemsets import rank_itemsets
from tallymine.operators.words import drop_stop_words
from tallymine.plans.ranking import top_n
from tallymine.plans.scratch import materialize, new_scratch_path
from tallymine.queries.inputs import (
    DEPARTMENTS,
    LINE_KEY,
    load_corpus,
    load_orders_and_products,
    load_stop_words,
)


def _load_baskets(
    spark: SparkSession, sf_dir: str, item: str = "product_name"
) -> DataFrame:
    return baskets.build_baskets(*load_orders_and_products(spark, sf_dir), item)


def _mine_itemsets(sets: DataFrame, min_support: float) -> itemsets.Itemsets:
    return itemsets.find_frequent_itemsets(
        materialize(sets.select("items")), min_support
    )


def _format_array_column(table: DataFrame, col_name: str) -> DataFrame:
    return table.withColumn(col_name, format_array(col_name))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count itemsets and rules at four threshold levels, from 20% down to 0.5%."""
    return mine_orders(
        *load_orders_and_products(spark, sf_dir),
        new_scratch_path(spark, "market-basket")
    )


def build_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's distinct product names, sorted numerically by order ID."""
    sorted_df = baskets.with_order_number(_load_baskets(spark, sf_dir)).orderBy(
        *baskets.by_order_number()
    )
    return sorted_df.select(
        "order_id",
        "order_number",
        size("items").alias("n_products"),
        format_array("items").alias("products"),
    )


def basket_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 baskets with the lowest order numbers."""
    preview_df = top_n(
        baskets.with_order_number(_load_baskets(spark, sf_dir)),
        baskets.by_order_number(),
        20,
    )
    return preview_df.select(
        "place", "order_id", "order_number", format_array("items").alias("products")
    )


def collect_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order's product names, including the duplicates that baskets drop."""
    return baskets.collect_order_entries(
        *load_orders_and_products(spark, sf_dir)
    ).withColumnRenamed("entries", "products")


def basket_size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count baskets by size."""
    return baskets.compute_size_distribution(
        _load_baskets(spark, sf_dir)
    ).withColumnRenamed("size", "n_products")


def validate_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many order lines are included in baskets and why the rest are quarantined."""
    return validate_orders(
        *load_orders_and_products(spark, sf_dir), new_scratch_path(spark, "order-lines")
    )


def top_products_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each department's ten most ordered products with their reorder rates."""
    return order_lines.get_top_products(
        *load_orders_and_products(spark, sf_dir), "department_id", 10
    )


def pivot_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot order line counts into one row per order and one column per department."""
    return order_lines.pivot_lines_by_department(
        *load_orders_and_products(spark, sf_dir), DEPARTMENTS
    )


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product itemsets with at least 0.5% support."""
    return _format_array_column(
        _mine_itemsets(_load_baskets(spark, sf_dir), 0.005).with_support(), "items"
    )


def closed_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return closed itemsets at 0.5% support: those that have no superset with the same support."""
    return _format_array_column(
        itemsets.find_closed_itemsets(
            _mine_itemsets(_load_baskets(spark, sf_dir), 0.005)
        ),
        "items",
    )


def top_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent itemsets of two or more products, without a support threshold."""
    ranked_df = rank_itemsets(
        materialize(_load_baskets(spark, sf_dir).select("items")), 100
    )
    return _format_array_column(
        ranked_df.select("place", "items", size("items").alias("n_items"), "freq"),
        "items",
    )


def approx_frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the frequent itemsets at about 1% support from a sample of bounded size."""
    order_items_df = baskets.join_order_items(*load_orders_and_products(spark, sf_dir))
    estimates_df = itemsets.find_sampled_itemsets(
        order_items_df, "order_id", 0.01
    ).with_support()
    return _format_array_column(
        estimates_df.select(
            "items", "n_items", col("support").alias("support_estimate")
        ),
        "items",
    )


def itemsets_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how the stored itemsets for 80% of orders change when the remaining 20% are added incrementally."""
    baskets_df = materialize(_load_baskets(spark, sf_dir))
    state_dir = new_scratch_path(spark, "itemsets")
    is_initial_batch = is_training(col("order_id"))
    add_order_delivery(baskets_df.filter(is_initial_batch), state_dir, "earlier", 0.005)
    return _format_array_column(
        add_order_delivery(
            baskets_df.filter(~is_initial_batch), state_dir, "latest", 0.005
        ),
        "items",
    )


def frequent_word_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return word sets with at least 0.5% support among corpus lines that are non-empty after stop word removal."""
    lines_df = drop_stop_words(
        load_corpus(spark, sf_dir),
        "line_text",
        load_stop_words(spark, sf_dir),
        LINE_KEY,
    )
    word_sets_df = materialize(lines_df.select(array_distinct("words").alias("items")))
    mined_itemsets = itemsets.find_frequent_itemsets(
        word_sets_df.filter(array_size("items") > 0), 0.005
    )
    return _format_array_column(
        mined_itemsets.with_support(), "items"
    ).withColumnsRenamed({"items": "words", "n_items": "n_words"})


def association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product association rules at 1% support and 0.5% confidence."""
    return _format_array_column(
        rules.generate_association_rules(
            _mine_itemsets(_load_baskets(spark, sf_dir), 0.01), 0.005
        ),
        "antecedent",
    )


def multi_item_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rules with two or more products in the antecedent, at 0.5% support and 0.1% confidence."""
    rules_df = rules.generate_association_rules(
        _mine_itemsets(_load_baskets(spark, sf_dir), 0.005), 0.001
    )
    rules_with_size_df = rules_df.withColumn("n_antecedent", size("antecedent"))
    return _format_array_column(
        rules_with_size_df.filter(col("n_antecedent") >= 2), "antecedent"
    )


def aisle_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return aisle-level association rules, which pool products that are too rare to form rules individually."""
    return _format_array_column(
        rules.generate_association_rules(
            _mine_itemsets(_load_baskets(spark, sf_dir, "aisle_id"), 0.01), 0.005
        ),
        "antecedent",
    )


def non_redundant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return productive rules at 0.5% support: those with no redundant product in the antecedent."""
    return _format_array_column(
        rules.find_productive_rules(
            _mine_itemsets(_load_baskets(spark, sf_dir), 0.005), 0.001
        ),
        "antecedent",
    )


def rule_holdout_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules on 80% of orders and evaluate them on the 20% holdout set."""
    baskets_df = materialize(
        _load_baskets(spark, sf_dir).select(
            "items", is_training(col("order_id")).alias("trains")
        )
    )
    train_itemsets = itemsets.find_frequent_itemsets(baskets_df.filter("trains"), 0.01)
    evaluated_df = rules.evaluate_rules(
        train_itemsets, 0.005, baskets_df.filter("NOT trains")
    )
    return _format_array_column(evaluated_df.drop("lift", "support"), "antecedent")


def rule_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use association rules to recommend up to three products per order that are not already in its basket."""
    baskets_df = materialize(_load_baskets(spark, sf_dir))
    recommendations_df = rules.recommend(
        baskets_df,
        "order_id",
        itemsets.find_frequent_itemsets(baskets_df, 0.005),
        0.001,
        3,
    )
    return recommendations_df.withColumnRenamed("item", "product_name")


def product_companions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five co-occurring products for every product, however rare, with at least two shared baskets."""
    cooccurrences_df = partners.get_top_cooccurring_items(
        _load_baskets(spark, sf_dir), limit=5, min_freq=2
    )
    return cooccurrences_df.withColumnsRenamed(
        {"item": "product_name", "partner": "companion"}
    )


def cart_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return add-to-cart sequences with at least 0.5% support, and how common each ordering is for its products."""
    carts_df = materialize(
        sequences.build_carts(*load_orders_and_products(spark, sf_dir))
    )
    return _format_array_column(
        sequences.mine_frequent_sequences(carts_df, 0.005), "items"
    )

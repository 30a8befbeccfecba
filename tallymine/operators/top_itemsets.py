"""Top-k frequent itemset mining, which needs no minimum support threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size

from tallymine.functions.columns import format_array
from tallymine.operators import support
from tallymine.operators.itemsets import search_levelwise
from tallymine.operators.pairs import count_pairs_for_items, count_frequent_pairs
from tallymine.plans.ranking import Ordering, top_n
from tallymine.plans.scratch import materialize

#: Number of most frequent items searched first for the top pairs. All items are searched if others could qualify.
HEAD_ITEMS = 256


def rank_itemsets(baskets: DataFrame, limit: int) -> DataFrame:
    """Return ``place``, ``items`` and ``freq`` of the top sets of two or more items in the materialized ``baskets``.

    Ties are broken by ascending size, then by the ``|``-joined items. Every itemset therefore ranks below all
    its subsets, so only the current top itemsets need to be extended.
    """
    top_itemsets = _find_top_pairs(baskets, limit)

    def update_top_itemsets(candidates: DataFrame) -> DataFrame:
        nonlocal top_itemsets
        combined = top_itemsets.withColumn("is_open", lit(False)).unionByName(
            support.count_sets(baskets, candidates)
        )
        top_itemsets = _take_top_itemsets(combined, limit)
        return top_itemsets

    search_levelwise(top_itemsets, update_top_itemsets)
    return top_n(top_itemsets.select("items", "freq"), _itemset_ordering(), limit)


def _itemset_ordering() -> Ordering:
    return [desc("freq"), size("items"), format_array("items")]


def _take_top_itemsets(counts: DataFrame, limit: int) -> DataFrame:
    return materialize(counts.orderBy(*_itemset_ordering()).limit(limit))


def _find_top_pairs(baskets: DataFrame, limit: int) -> DataFrame:
    top_items = materialize(
        top_n(support.count_items(baskets), [desc("freq"), "item"], HEAD_ITEMS + 1)
    )
    top_pairs = _take_top_itemsets(
        count_pairs_for_items(baskets, top_items.filter(col("place") <= HEAD_ITEMS)),
        limit,
    )
    n_pairs, lowest_freq = top_pairs.agg(count("*"), F.min("freq")).first()
    min_freq = lowest_freq if n_pairs == limit else 1
    if top_items.filter(
        (col("place") > HEAD_ITEMS) & (col("freq") >= min_freq)
    ).isEmpty():
        return top_pairs
    return _take_top_itemsets(count_frequent_pairs(baskets, min_freq, limit), limit)

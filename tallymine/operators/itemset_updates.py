"""Incremental updates of frequent itemsets as baskets change (the FUP algorithm of Cheung et al., 1996).

An infrequent itemset can only become frequent if its count grows enough to reach the threshold. Historical
baskets are scanned only for those few candidates, and the scan is skipped when there are none.

A ``delta`` is a DataFrame of baskets with a ``weight``: 1 for a new or extended basket, and -1 for the previous
version that it replaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from tallymine.operators import support
from tallymine.operators.item_codes import ItemCodes
from tallymine.operators.itemsets import (
    RAREST_FIRST,
    Itemsets,
    compute_min_freq,
    search_levelwise,
)
from tallymine.operators.pairs import count_coded_pairs
from tallymine.plans.scratch import materialize


def update_itemsets(
    previous_itemsets: Itemsets,
    history: DataFrame,
    delta: DataFrame,
    item_counts: DataFrame,
    min_support: float,
) -> Itemsets:
    """Return the frequent itemsets after applying ``delta`` to the baskets in ``history``.

    ``previous_itemsets`` holds the frequent itemsets of ``history``. ``item_counts`` is the output of
    ``count_items_and_baskets`` for all baskets after the update.
    """
    n_baskets = support.get_basket_count(item_counts)
    min_freq = compute_min_freq(min_support, n_baskets)
    min_gain = min_freq - compute_min_freq(min_support, previous_itemsets.n_baskets) + 1
    frequent_items = item_counts.dropna().filter(col("freq") >= min_freq)
    codes = ItemCodes.of(frequent_items, RAREST_FIRST)
    encoded_delta = codes.condense(delta)
    encoded_history = codes.encode(history.select("items"))
    encoded_itemsets = codes.encode(
        previous_itemsets.sets.withColumn("n_items", size("items"))
    )
    previous_counts = materialize(
        encoded_itemsets.filter(size("items") == col("n_items")).select("items", "freq")
    )

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        delta_counts = support.count_sets(encoded_delta, candidates)
        new_candidates = (
            delta_counts.filter(col("freq") >= min_gain)
            .drop("freq")
            .join(previous_counts, "items", "left_anti")
        )
        partial_counts = delta_counts.unionByName(
            candidates.join(previous_counts, "items")
        ).unionByName(support.count_sets(encoded_history, new_candidates))
        totals = partial_counts.groupBy(*candidates.columns).agg(
            F.sum("freq").alias("freq")
        )
        return materialize(totals.filter(col("freq") >= min_freq))

    delta_pairs = count_coded_pairs(
        encoded_delta.filter(col("weight") > 0), codes.size, min_gain
    )
    frequent_pairs = filter_frequent(
        delta_pairs.unionByName(previous_counts.filter(size("items") == 2))
        .select("items")
        .distinct()
    )
    return Itemsets.of(
        frequent_items,
        codes.decode(search_levelwise(frequent_pairs, filter_frequent)),
        n_baskets,
    )


def diff_itemsets(before: DataFrame, after: DataFrame, delta: DataFrame) -> DataFrame:
    """Return ``items``, exact ``earlier_freq`` and ``freq``, and a ``status`` of ``kept``, ``lost`` or ``gained``.

    If an itemset is frequent on only one side, its count on the other side is derived from ``delta``.
    """
    joined = materialize(
        before.withColumnRenamed("freq", "earlier_freq").join(after, "items", "full")
    )
    delta_counts = support.count_sets(delta, joined.select("items")).withColumnRenamed(
        "freq", "gain"
    )
    earlier_freq = col("earlier_freq")
    freq = col("freq")
    gain = coalesce("gain", lit(0))
    status = (
        when(freq.isNull(), "lost")
        .when(earlier_freq.isNull(), "gained")
        .otherwise("kept")
    )
    return joined.join(delta_counts, "items", "left").select(
        "items",
        coalesce(earlier_freq, freq - gain).alias("earlier_freq"),
        coalesce(freq, earlier_freq + gain).alias("freq"),
        status.alias("status"),
    )

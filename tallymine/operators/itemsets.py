"""Frequent itemset mining.

The search is level-wise and uses count distribution (Agrawal and Shafer, 1996). Baskets are compacted once:
frequent items are encoded as integers, infrequent items and baskets left with fewer than two items are dropped,
and duplicate baskets are merged into one weighted row. They are not shuffled again. Each pass counts candidates
that Spark generates from the materialized result of the previous pass. The number of candidates depends on the
support threshold, not on the data volume.

MLlib's FP-growth is not used because it shuffles the baskets and holds all baskets containing a given item in one
task's memory. For a frequent item, that is a fixed fraction of the whole table.

Baskets are scanned twice, so callers should pass a stored table or a materialized DataFrame.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_remove,
    bit_get,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallymine.operators import support
from tallymine.operators.baskets import group_into_baskets
from tallymine.operators.item_codes import ItemCodes
from tallymine.operators.pairs import count_coded_pairs
from tallymine.plans.concurrency import union_all
from tallymine.plans.scratch import materialize

#: If an itemset has at most this many extension items, all their combinations are counted at once to save passes.
LOOKAHEAD_ITEMS = 7
#: Rare items occur in few frequent pairs, so giving them the lowest codes limits the extensions per itemset.
RAREST_FIRST = ("freq", "item")
#: Probability that the sampled support of a given itemset is off by more than the accepted error.
SAMPLE_FAILURE_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets mined from ``n_baskets`` baskets.

    ``sets`` holds sorted ``items`` and their ``freq``. It is downward closed: it includes each itemset's subsets.
    """

    sets: DataFrame
    n_baskets: int

    @classmethod
    def of(
        cls, frequent_items: DataFrame, larger_itemsets: DataFrame, n_baskets: int
    ) -> Self:
        """Combine single items (``item``, ``freq``) with larger itemsets (``items``, ``freq``)."""
        return cls(
            frequent_items.select(array("item").alias("items"), "freq").unionByName(
                larger_itemsets
            ),
            n_baskets,
        )

    def with_support(self) -> DataFrame:
        """Return ``items``, ``n_items``, ``freq`` and ``support``, the fraction of baskets containing the itemset."""
        support_ratio = col("freq") / self.n_baskets
        return self.sets.select(
            "items",
            F.size("items").alias("n_items"),
            "freq",
            support_ratio.alias("support"),
        )

    def singles(self) -> DataFrame:
        """Return ``item`` and ``item_freq`` for the single-item itemsets."""
        singletons = self.sets.filter(F.size("items") == 1)
        return singletons.select(
            get("items", 0).alias("item"), col("freq").alias("item_freq")
        )


def compute_min_freq(min_support: float, n_baskets: int) -> int:
    """Return the minimum basket count for an itemset to be frequent.

    Uses exact arithmetic to avoid floating-point rounding errors, such as 0.01 * 700 exceeding 7.
    """
    if not 0 <= min_support <= 1:
        raise ValueError(f"min_support is a share between 0 and 1, not {min_support}")
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def find_frequent_itemsets(baskets: DataFrame, min_support: float) -> Itemsets:
    """Find all itemsets, of any size, whose support in ``baskets`` is at least ``min_support``."""
    n_baskets = baskets.count()
    min_freq = compute_min_freq(min_support, n_baskets)
    frequent_items = materialize(
        support.count_items(baskets).filter(col("freq") >= min_freq)
    )
    codes = ItemCodes.of(frequent_items, RAREST_FIRST)
    encoded_baskets = codes.condense(baskets)
    frequent_pairs = count_coded_pairs(encoded_baskets, codes.size, min_freq)
    encoded_itemsets = search_levelwise(
        frequent_pairs,
        lambda candidates: support.count_sets(encoded_baskets, candidates, min_freq),
    )
    return Itemsets.of(frequent_items, codes.decode(encoded_itemsets), n_baskets)


def search_levelwise(
    frequent_pairs: DataFrame, filter_frequent: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``items`` and ``freq`` for the materialized ``frequent_pairs`` and all their frequent supersets.

    ``filter_frequent`` makes one pass over the data and materializes the frequent candidates with their ``freq``.
    """
    results, level = [frequent_pairs], frequent_pairs
    while not level.isEmpty():
        results.append(filter_frequent(_generate_candidates(level)))
        level = results[-1].filter("is_open")
    return union_all(df.select("items", "freq") for df in results)


def _generate_candidates(level: DataFrame) -> DataFrame:
    """Generate candidate ``items`` from ``level``, whose itemsets must be sorted and of equal size.

    An itemset can be extended with the last item of any later itemset that shares its prefix (all but the last
    item). ``is_open`` marks the candidates to extend further in the next pass.
    """
    size = F.size("items")
    suffixes = sort_array(collect_list(get("items", size - 1))).alias("endings")
    prefix_groups = level.groupBy(F.slice("items", 1, size - 1).alias("stem")).agg(
        suffixes
    )
    with_extensions = prefix_groups.select(
        "*", posexplode("endings").alias("at", "ending")
    ).select(
        array_append("stem", col("ending")).alias("items"),
        F.slice("endings", col("at") + 2, F.size("endings")).alias("options"),
    )
    is_open = F.size("options") > LOOKAHEAD_ITEMS
    # For an open itemset, "pick" is a 1-based index into "options"; otherwise it is a bitmask selecting a subset.
    n_candidates = when(is_open, F.size("options")).otherwise(
        expr("shiftleft(1, size(options)) - 1")
    )
    exploded = with_extensions.filter(n_candidates > 0).withColumn(
        "pick", explode(sequence(lit(1), n_candidates))
    )
    selected_items = F.filter("options", lambda _, i: bit_get("pick", i) == 1)
    extension = when(is_open, F.slice("options", "pick", 1)).otherwise(selected_items)
    return exploded.select(
        concat("items", extension).alias("items"), is_open.alias("is_open")
    )


def find_closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return the itemsets that have no superset of equal frequency; ``is_maximal`` if no superset is frequent."""
    immediate_subsets = transform("items", lambda item: array_remove("items", item))
    max_superset_freqs = (
        itemsets.sets.select(explode(immediate_subsets).alias("items"), "freq")
        .groupBy("items")
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.sets.join(max_superset_freqs, "items", "left")
        .filter(~col("superset_freq").eqNullSafe(col("freq")))
        .select(
            "items",
            F.size("items").alias("n_items"),
            "freq",
            isnull("superset_freq").alias("is_maximal"),
        )
    )


def find_sampled_itemsets(
    basket_items: DataFrame,
    key: str,
    min_support: float,
    error: float = 0.25,
    seed: int = 0,
) -> Itemsets:
    """Find the frequent itemsets in a sample of whole baskets, given rows of ``key`` and ``item``.

    The sample is sized with the Chernoff bound to estimate a support of ``min_support`` to within the relative
    ``error``. Its size is independent of the input size, and sampling happens before any shuffle.
    """
    sample_size = (
        3 * math.log(2 / SAMPLE_FAILURE_PROBABILITY) / (error**2 * min_support)
    )
    approx_n_baskets = basket_items.agg(approx_count_distinct(key)).first()[0]
    if approx_n_baskets > sample_size:
        normalized_hash = pmod(xxhash64(lit(seed), key), lit(2**52)) / 2**52
        basket_items = basket_items.filter(
            normalized_hash < sample_size / approx_n_baskets
        )
    return find_frequent_itemsets(
        materialize(group_into_baskets(basket_items, key).select("items")), min_support
    )

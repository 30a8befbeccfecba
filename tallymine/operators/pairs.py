"""Item pair counts over a materialized basket table, using bitmaps for few items and co-occurrence counts otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, lit, sequence, size

from tallymine.operators import support
from tallymine.operators.item_codes import ItemCodes
from tallymine.operators.partners import count_partners
from tallymine.plans.scratch import materialize


def generate_candidate_pairs(
    spark: SparkSession, n_first_codes: int, n_codes: int
) -> DataFrame:
    """Return candidate pairs as ``items``, pairing each of the lowest ``n_first_codes`` codes with every higher one."""
    first_codes = spark.range(min(n_first_codes, n_codes - 1), numPartitions=1)
    pairs = first_codes.select(
        "id", explode(sequence(col("id") + 1, lit(n_codes - 1))).alias("second")
    )
    return pairs.select(array("id", "second").cast("array<int>").alias("items"))


def count_coded_pairs(baskets: DataFrame, n_codes: int, min_freq: int = 1) -> DataFrame:
    """Return the materialized ``items`` and ``freq`` of pairs that occur in at least ``min_freq`` encoded baskets."""
    if n_codes <= support.MAX_PAIRED_ITEMS:
        return support.count_sets(
            baskets,
            generate_candidate_pairs(baskets.sparkSession, n_codes, n_codes),
            min_freq,
        )
    return materialize(count_frequent_pairs(baskets, min_freq))


def count_pairs_for_items(
    baskets: DataFrame, items: DataFrame, min_freq: int = 1
) -> DataFrame:
    """Return ``items`` and ``freq`` of pairs reaching ``min_freq`` among the ``item`` values of a table of any size."""
    codes = ItemCodes.of(items, ["item"])
    return codes.decode(
        count_coded_pairs(codes.condense(baskets), codes.size, min_freq)
    )


def count_pairs(baskets: DataFrame, min_freq: int = 1) -> DataFrame:
    """Return ``items`` and ``freq`` of all single items and pairs that occur in at least ``min_freq`` baskets."""
    item_counts = materialize(
        support.count_items(baskets).filter(col("freq") >= min_freq)
    )
    return item_counts.select(array("item").alias("items"), "freq").union(
        count_pairs_for_items(baskets, item_counts, min_freq)
    )


def count_frequent_pairs(
    baskets: DataFrame, min_freq: int, limit: int | None = None
) -> DataFrame:
    """Return ``items`` and ``freq`` of pairs reaching ``min_freq``, optionally only the top ``limit`` per first item."""
    cooccurrences = count_partners(baskets, limit, min_freq, later_only=True)
    return cooccurrences.select(array("item", "partner").alias("items"), "freq")


def compute_jaccard_similarities(baskets: DataFrame) -> DataFrame:
    """Return each co-occurring pair ``item_a``, ``item_b`` with its basket counts ``n_a``, ``n_b`` and ``n_both``.

    ``jaccard`` is the number of baskets containing both items divided by the number containing either.
    """
    counts = count_pairs(baskets)
    item_counts = counts.filter(size("items") == 1).select(get("items", 0), "freq")
    pair_counts = counts.filter(size("items") == 2).select(
        get("items", 0), get("items", 1), "freq"
    )
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    return (
        pair_counts.toDF("item_a", "item_b", "n_both")
        .join(item_counts.toDF("item_a", "n_a"), "item_a")
        .join(item_counts.toDF("item_b", "n_b"), "item_b")
        .select("item_a", "item_b", "n_a", "n_b", "n_both", jaccard.alias("jaccard"))
    )

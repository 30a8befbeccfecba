"""Streaming jobs that build baskets and pairwise association rules from order lines.

Orders are never finalized: an order line is merged into its basket no matter how late it arrives. The stored table
is the only copy of the baskets, and each micro-batch reads only the partitions that contain its orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymine.operators import support
from tallymine.operators.baskets import build_baskets
from tallymine.operators.itemsets import Itemsets, compute_min_freq
from tallymine.operators.pairs import count_pairs_for_items
from tallymine.operators.revisions import UpsertResult
from tallymine.operators.rules import generate_association_rules
from tallymine.plans.scratch import materialize
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.streaming.job import StreamJob, build_foreach_batch_job

#: Fraction of the support threshold at which an item's pairs start being counted, before it becomes frequent.
TRACKING_THRESHOLD_RATIO = 0.5
_ANY_CHANGE_SENTINEL = -(2**62)


def build_baskets_job(
    order_lines: DataFrame, products: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that maintains ``order_id`` and ``items`` for all orders in the ``baskets`` table."""
    baskets_table = KeyedTable(
        order_lines.sparkSession, f"{output_dir}/baskets", ["order_id"]
    )

    def upsert_baskets(batch_df: DataFrame, batch_label: str) -> None:
        UpsertResult.merge(
            baskets_table, build_baskets(batch_df, products), batch_label
        )

    return build_foreach_batch_job(
        order_lines, output_dir, upsert_baskets, baskets_table.read
    )


def build_pair_rules_job(
    order_lines: DataFrame,
    products: DataFrame,
    output_dir: str,
    min_support: float,
    min_confidence: float,
) -> StreamJob:
    """Build a job that maintains ``baskets`` and, as its result, the exact pairwise association ``rules``.

    The ``items`` table stores counts for all items. The ``pairs`` table only covers the tracked items listed in
    ``watched``: those near or above the support threshold, with no cap on their number. Each micro-batch updates
    both counts incrementally from the baskets it changed. The tracked list is rebuilt, and all baskets are
    recounted, only when an untracked item becomes frequent.
    """
    spark = order_lines.sparkSession
    baskets_table = KeyedTable(spark, f"{output_dir}/baskets", ["order_id"])
    table_names = ("items", "watched", "pairs", "rules")
    items_table, tracked_table, pairs_table, rules_table = (
        VersionedTable(spark, f"{output_dir}/{name}") for name in table_names
    )

    def update_rules(batch_df: DataFrame, batch_label: str) -> None:
        upsert_result = UpsertResult.merge(
            baskets_table, build_baskets(batch_df, products), batch_label
        )
        item_counts = upsert_result.carry_into(
            items_table, support.count_items_and_baskets
        )
        n_baskets = support.get_basket_count(item_counts)
        min_freq = compute_min_freq(min_support, n_baskets)
        frequent_items = item_counts.dropna().filter(col("freq") >= min_freq)
        if (
            not tracked_table.exists()
            or not frequent_items.join(
                tracked_table.read(), "item", "left_anti"
            ).isEmpty()
        ):
            tracked_table.replace(
                item_counts.dropna()
                .filter(col("freq") >= TRACKING_THRESHOLD_RATIO * min_freq)
                .select("item"),
                batch_label,
            )
        if tracked_table.has(batch_label):
            upsert_result = UpsertResult(batch_label, baskets_table.read(), None)
        pair_counts = upsert_result.carry_into(
            pairs_table,
            lambda baskets: count_pairs_for_items(
                baskets, tracked_table.read(), _ANY_CHANGE_SENTINEL
            ),
        )
        frequent_itemsets = Itemsets.of(
            frequent_items, pair_counts.filter(col("freq") >= min_freq), n_baskets
        )
        # Materialize the itemsets: rule generation reads them three times, and they are far smaller than the counts.
        rules_table.replace(
            generate_association_rules(
                Itemsets(materialize(frequent_itemsets.sets), n_baskets), min_confidence
            ),
            batch_label,
        )

    return build_foreach_batch_job(
        order_lines, output_dir, update_rules, rules_table.read
    )

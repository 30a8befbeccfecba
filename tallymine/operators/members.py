"""Itemset clusters represented by per-cluster item counts.

Unlike means, counts can be incremented and decremented exactly, so they can be maintained over a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull

from tallymine.functions.columns import string_array_literal
from tallymine.operators.centres import nearest_centre
from tallymine.operators.kmeans import FeatureSpace
from tallymine.operators.presence import collect_distinct_items, with_presence_vector
from tallymine.operators.support import count_items_and_baskets
from tallymine.plans.bounds import collect_bounded

#: The smallest k that MLlib's KMeans accepts.
MIN_CLUSTERS = 2


def count_members(assigned: DataFrame) -> DataFrame:
    """Count the itemsets per ``cluster`` and ``item`` as ``n_present``. The null item row holds the cluster size."""
    return count_items_and_baskets(assigned, by=["cluster"]).withColumnRenamed(
        "freq", "n_present"
    )


def build_cluster_profiles(member_counts: DataFrame) -> DataFrame:
    """Expand materialized ``count_members`` output into cluster centres, with a row per ``cluster`` and ``item``.

    ``share`` is ``n_present`` divided by ``cluster_size``, and ``item_total`` sums ``n_present`` across clusters.
    """
    items = collect_distinct_items(member_counts)
    cluster_sizes = member_counts.filter(isnull("item")).select(
        "cluster", col("n_present").alias("cluster_size")
    )
    item_totals = member_counts.groupBy("item").agg(
        F.sum("n_present").alias("item_total")
    )
    cluster_items = cluster_sizes.withColumn(
        "item", explode(string_array_literal(items))
    ).join(member_counts, ["cluster", "item"], "left")
    share = col("n_present") / col("cluster_size")
    return (
        cluster_items.join(item_totals, "item", "left")
        .fillna(0)
        .select(
            "cluster",
            "item",
            "cluster_size",
            "n_present",
            share.alias("share"),
            "item_total",
        )
    )


def assign_clusters(
    itemsets: DataFrame, member_counts: DataFrame | None, k: int, seed: int = 0
) -> DataFrame:
    """Assign each row of the materialized ``itemsets`` to its nearest ``cluster`` in ``member_counts``.

    If there are fewer than ``k`` clusters, the missing ones are initialized by running k-means on the itemsets
    that do not coincide with an existing centre.
    """
    item_rows = itemsets.select(explode("items").alias("item"))
    if member_counts is not None:
        item_rows = item_rows.union(member_counts.select("item"))
    items = collect_distinct_items(item_rows)
    centres = (
        {} if member_counts is None else _centres_from_counts(member_counts, items, k)
    )
    points = with_presence_vector(itemsets, items)
    if missing_clusters := sorted(set(range(k)) - centres.keys()):
        space = FeatureSpace.of_sets(
            points.filter(~nearest_centre(centres)["distance"].eqNullSafe(0.0)), items
        )
        if space.n_points:
            new_centres = space.cluster(
                max(len(missing_clusters), MIN_CLUSTERS), seed
            ).model.clusterCenters()
            centres |= zip(missing_clusters, new_centres, strict=False)
    return points.select(
        *itemsets.columns, nearest_centre(centres)["label"].cast("int").alias("cluster")
    )


def _centres_from_counts(
    member_counts: DataFrame, items: Sequence[str], k: int
) -> dict[int, list[float]]:
    rows = collect_bounded(
        member_counts, k * (len(items) + 1), f"member counts for {k} clusters"
    )
    counts = {(row.cluster, row.item): row.n_present for row in rows}
    cluster_sizes = {row.cluster: row.n_present for row in rows if row.item is None}
    return {
        cluster: [counts.get((cluster, item), 0) / size for item in items]
        for cluster, size in cluster_sizes.items()
    }

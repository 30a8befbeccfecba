"""Item co-occurrence counts, computed without exploding each basket into one row per pair.

Items are partitioned into groups. A group receives one copy of each basket that contains any of its items, as
packed integers, and processes one item at a time, so only qualifying pairs become rows. An item's *load* is the
total size of its baskets, which bounds both its memory use and its run time. Groups are sized by load, and a
skewed item that is too large for one group is split across several, whose partial counts are then summed.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tallymine.functions import kernels
from tallymine.operators.item_codes import ItemCodes
from tallymine.operators.support import get_weight_column
from tallymine.plans.bounds import collect_bounded
from tallymine.plans.ranking import with_row_number, top_n_per_group
from tallymine.plans.scratch import materialize

#: Approximate number of item codes that one task holds in memory at a time.
LOAD_PER_GROUP = 8_000_000


def count_partners(
    baskets: DataFrame,
    limit: int | None = None,
    min_freq: int = 1,
    later_only: bool = False,
) -> DataFrame:
    """For each item, count the co-occurrences with every partner item that shares at least ``min_freq`` baskets.

    Returns ``item``, ``partner``, their co-occurrence count ``freq``, their individual basket counts ``item_freq``
    and ``partner_freq``, and ``n_baskets``. With ``limit``, only each item's most frequent partners are kept and
    ranked in ``place``, with ties broken by code point order. With ``later_only``, only partners that sort after
    the item in code point order are counted.
    """
    baskets_with_id = materialize(
        baskets.select(
            monotonically_increasing_id().alias("id"),
            "items",
            get_weight_column(baskets),
        )
    )
    basket_items = baskets_with_id.select(
        "weight", size("items").alias("size"), explode("items").alias("item")
    )
    item_loads = basket_items.groupBy("item").agg(
        F.sum("weight").alias("n_holders"), F.sum("size").alias("load")
    )
    frequent_items = item_loads.filter(
        col("item").isNotNull() & (col("n_holders") >= min_freq)
    )
    items = materialize(with_row_number(frequent_items, [], ["item"], "code"))
    codes = ItemCodes.of(items.drop("code"), ["item"])
    entry_type = np.min_scalar_type(2 * codes.size)
    partial_counts = (
        _replicate_to_groups(codes.encode(baskets_with_id), items, entry_type)
        .groupBy("group")
        .applyInArrow(
            lambda group: kernels.count_cooccurrences(
                group, entry_type, limit, min_freq, later_only
            ),
            "code int, partner_code int, freq bigint",
        )
    )
    pairs = (
        partial_counts.groupBy("code", "partner_code")
        .agg(F.sum("freq").alias("freq"))
        .filter(col("freq") >= min_freq)
    )
    if limit is not None:
        pairs = top_n_per_group(pairs, "code", [desc("freq"), "partner_code"], limit)
    item_lookup = items.select("code", "item", "n_holders")
    return (
        pairs.join(item_lookup.toDF("code", "item", "item_freq"), "code")
        .join(
            item_lookup.toDF("partner_code", "partner", "partner_freq"), "partner_code"
        )
        .drop("code", "partner_code")
        .withColumn("n_baskets", baskets_with_id.agg(F.sum("weight")).scalar())
    )


def get_top_cooccurring_items(
    baskets: DataFrame, limit: int, min_freq: int
) -> DataFrame:
    """Return each item's top partners as ``item``, ``place``, ``partner``, ``freq``, ``confidence`` and ``lift``."""
    confidence = col("freq") / col("item_freq")
    lift = confidence / (col("partner_freq") / col("n_baskets"))
    top_partners = count_partners(baskets, limit, min_freq)
    return top_partners.select(
        "item",
        "place",
        "partner",
        "freq",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _replicate_to_groups(
    encoded_baskets: DataFrame, items: DataFrame, entry_type: np.dtype
) -> DataFrame:
    """Replicate baskets to each ``group`` that needs them, packed many per row so row overhead does not dominate."""
    total_load = items.agg(F.sum("load")).first()[0] or 1
    n_groups = max(
        math.ceil(total_load / LOAD_PER_GROUP),
        2 * items.sparkSession.sparkContext.defaultParallelism,
    )
    n_splits = ceil(col("load") / (total_load / n_groups / 2))
    splits_by_code = dict(
        collect_bounded(
            items.filter(n_splits > 1).select("code", n_splits),
            2 * n_groups,
            "items to split",
        )
    )
    baskets = encoded_baskets.filter(size("items") > 1).select(
        "items", "weight", xxhash64("id").alias("draw")
    )
    return baskets.withColumn("weight", col("weight").cast("bigint")).mapInArrow(
        partial(
            kernels.copy_to_groups,
            n_groups=n_groups,
            pieces=splits_by_code,
            entry_type=entry_type,
        ),
        "group bigint, weights array<bigint>, sizes array<int>, entries binary",
    )

"""Dictionary-encode items as small integers, so repeated basket scans skip item names and irrelevant items."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
)

from tallymine.functions import kernels
from tallymine.functions.columns import string_array_literal
from tallymine.operators import support
from tallymine.plans.bounds import join_lookup
from tallymine.plans.ranking import Ordering, with_row_number
from tallymine.plans.scratch import materialize


@dataclass(frozen=True)
class ItemCodes:
    """A mapping of ``size`` items to zero-based integer codes.

    Small mappings are Arrow arrays serialized with each task; larger ones are lookup DataFrames.
    """

    size: int
    entries: pa.Array | DataFrame

    @classmethod
    def of(cls, items: DataFrame, order: Ordering) -> Self:
        """Assign codes to a DataFrame with one row per ``item``, following ``order``, which must have no ties."""
        head = (
            items.orderBy(*order)
            .limit(support.MAX_LISTED_SETS + 1)
            .select("item")
            .toArrow()
        )
        if len(head) <= support.MAX_LISTED_SETS:
            return cls(len(head), head["item"].combine_chunks())
        lookup = materialize(
            with_row_number(items, [], order, "code").select("item", "code")
        )
        return cls(lookup.count(), lookup)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``items`` with their sorted codes, dropping items that have no code."""
        if isinstance(self.entries, DataFrame):
            return _map_items(df, self.entries)
        schema = df.withColumn("items", lit(None).cast("array<int>")).schema
        return df.mapInArrow(partial(kernels.code_items, items=self.entries), schema)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the codes in ``items`` with item names, sorted by code point."""
        if isinstance(self.entries, DataFrame):
            return _map_items(df, self.entries.select("code", "item"))
        item_names = string_array_literal(self.entries.to_pylist())
        return df.withColumn(
            "items", sort_array(transform("items", lambda code: get(item_names, code)))
        )

    def condense(self, baskets: DataFrame) -> DataFrame:
        """Encode baskets, drop those left with fewer than two items, and deduplicate the rest, summing ``weight``.

        The result is materialized.
        """
        encoded = self.encode(
            baskets.select("items", support.get_weight_column(baskets))
        ).filter(F.size("items") > 1)
        return materialize(
            encoded.groupBy("items").agg(F.sum("weight").alias("weight"))
        )


def _map_items(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each element of ``items`` by joining to ``mapping``, a lookup table of old and new values."""
    # Materialize because the row IDs are nondeterministic and could change if a task is retried.
    with_row_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    group_cols = [name for name in with_row_ids.columns if name != "items"]
    exploded = with_row_ids.select(*group_cols, explode_outer("items").alias("_old"))
    joined = join_lookup(exploded, mapping.toDF("_old", "_new"), "_old", "left")
    return (
        joined.groupBy(*group_cols)
        .agg(sort_array(collect_list("_new")).alias("items"))
        .select(*df.columns)
    )

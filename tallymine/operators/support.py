"""Support counting: the number of baskets that contain given items and itemsets.

A basket table may have a ``weight`` column: the number of baskets that a row represents, negative for retractions.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, isnull, lit
from pyspark.sql.types import StructType

from tallymine.functions import kernels
from tallymine.plans.bounds import collect_in_pieces, create_local_dataframe
from tallymine.plans.concurrency import union_all
from tallymine.plans.scratch import materialize

#: Maximum number of items or itemsets sent to the tasks in one chunk. Every caller has a fallback for larger inputs.
MAX_LISTED_SETS = 600_000
#: Maximum number of items whose pairs all fit in one chunk.
MAX_PAIRED_ITEMS = 1_000


def get_weight_column(baskets: DataFrame) -> Column:
    """Return the ``weight`` column, or a constant 1 if the table is unweighted."""
    return (
        col("weight")
        if "weight" in baskets.columns
        else lit(1).cast("bigint").alias("weight")
    )


def count_items(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets that contain each item, returning the ``by`` columns, ``item`` and ``freq``."""
    basket_items = baskets.select(
        *by, get_weight_column(baskets), explode("items").alias("item")
    )
    return basket_items.groupBy(*by, "item").agg(F.sum("weight").alias("freq"))


def count_items_and_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``count_items`` with a null sentinel ``item`` in every basket, which counts the baskets in the same pass."""
    return count_items(
        baskets.withColumn("items", array_append("items", lit(None).cast("string"))), by
    )


def get_basket_count(item_counts: DataFrame) -> int:
    """Return the total number of baskets from a materialized ``count_items_and_baskets`` result."""
    total_row = item_counts.filter(isnull("item")).first()
    return total_row.freq if total_row else 0


def encode_sets(sets: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the non-empty ``sets``, returning the distinct items and one row of indices per set.

    Shorter sets are padded by repeating their first item, which does not change which baskets contain them.
    """
    encoded_items = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy()[:, None]
    positions = sizes.cumsum(axis=0) - np.minimum(sizes, np.arange(sizes.max(), 0, -1))
    return encoded_items.dictionary, encoded_items.indices.to_numpy()[positions]


def process_in_chunks(
    sets: DataFrame,
    process_chunk: Callable[[pa.Table], DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Union the materialized results of ``process_chunk`` over ``sets``, releasing each chunk before fetching the next."""
    results = list(
        map(materialize, map(process_chunk, collect_in_pieces(sets, MAX_LISTED_SETS)))
    )
    return (
        union_all(results)
        if results
        else create_local_dataframe(sets.sparkSession, [], schema)
    )


def count_sets(
    baskets: DataFrame, sets: DataFrame, min_freq: int | None = None
) -> DataFrame:
    """Return a materialized table of the rows of ``sets`` that occur in any basket, with the ``freq`` of their ``items``.

    Each task counts all itemsets in its own baskets by intersecting item bitmaps, and only the partial counts are
    shuffled. Baskets are never shuffled or exploded, so neither a popular item nor a huge basket causes a straggler.
    """
    weighted_baskets = baskets.select("items", get_weight_column(baskets))
    schema = sets.schema.toNullable().add("freq", "long")

    def count_chunk(chunk: pa.Table) -> DataFrame:
        items, encoded_sets = encode_sets(chunk["items"].combine_chunks())
        partial_counts = weighted_baskets.mapInArrow(
            lambda batches: kernels.count_itemsets(batches, items, encoded_sets, chunk),
            schema,
        )
        totals = partial_counts.groupBy(*sets.columns).agg(F.sum("freq").alias("freq"))
        return totals if min_freq is None else totals.filter(col("freq") >= min_freq)

    return process_in_chunks(sets, count_chunk, schema)

"""Upsert items into a stored table of sets and incrementally update its aggregates, without a full table scan."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, coalesce, col, lit, sort_array

from tallymine.plans.bounds import split_by_bloom_filter
from tallymine.plans.scratch import materialize
from tallymine.sources.stored import KeyedTable, VersionedTable


@dataclass(frozen=True)
class UpsertResult:
    """The rows ``written`` by one upsert and the previous versions it ``replaced`` (``None`` for the initial load)."""

    label: str
    written: DataFrame
    replaced: DataFrame | None

    @classmethod
    def merge(
        cls,
        table: KeyedTable,
        sets: DataFrame,
        label: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Union the ``items`` of each row of ``sets`` with those stored under its key. Idempotent per ``label``.

        ``transform`` may add columns to the merged sets. Only the parts of the table containing these keys are read.
        """
        replaced = None
        if table.exists(before=label):
            sets = table.written(label) if table.has(label) else materialize(sets)
            replaced = materialize(table.read(before=label, among=sets))
            possible_matches, new_rows = split_by_bloom_filter(
                sets, replaced.select(*table.keys)
            )
            combined = possible_matches.join(
                replaced.select(*table.keys, col("items").alias("known")),
                table.keys,
                "left",
            )
            combined = combined.unionByName(new_rows, allowMissingColumns=True)
            merged_items = sort_array(array_union("items", coalesce("known", "items")))
            sets = combined.select(*table.keys, merged_items.alias("items"))
        if not table.has(label):
            table.upsert(transform(sets), label)
        return cls(label, table.written(label), replaced)

    def change(self) -> DataFrame:
        """Return the changelog: written rows with a ``weight`` of 1 and replaced rows with a ``weight`` of -1."""
        added = self.written.withColumn("weight", lit(1).cast("bigint"))
        return (
            added
            if self.replaced is None
            else added.unionByName(self.replaced.withColumn("weight", lit(-1)))
        )

    def carry_into(
        self, totals: VersionedTable, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Update and return ``totals``, the whole table's ``aggregate``: grouping keys followed by a sum of weights."""
        if not totals.has(self.label):
            counts = aggregate(self.change())
            *keys, count_column = counts.columns
            if self.replaced is not None:
                combined = totals.read().unionByName(counts)
                counts = (
                    combined.groupBy(*keys)
                    .agg(F.sum(count_column).alias(count_column))
                    .filter(col(count_column) > 0)
                )
            totals.replace(counts, self.label)
        return totals.written(self.label)

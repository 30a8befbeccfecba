"""Streaming jobs for species ranges, cluster assignments and k-means centroids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymine.functions.columns import named
from tallymine.operators import presence
from tallymine.operators.centres import Centres, measured_vector, nearest_centre
from tallymine.operators.members import (
    build_cluster_profiles,
    count_members,
    assign_clusters,
)
from tallymine.operators.revisions import UpsertResult
from tallymine.plans.scratch import materialize
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.streaming.job import (
    StreamJob,
    build_append_job,
    build_foreach_batch_job,
    build_upsert_job,
)


def build_species_ranges_job(records: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains ``species``, ``items`` (its regions) and ``n_records`` in the ``ranges`` table."""
    ranges_table = KeyedTable(records.sparkSession, f"{output_dir}/ranges", ["species"])
    return build_upsert_job(
        presence.collect_species_ranges(records), output_dir, ranges_table
    )


def build_cluster_assignments_job(
    stream_df: DataFrame,
    key_column: str,
    feature_columns: Sequence[str],
    centroids: Centres,
    output_dir: str,
) -> StreamJob:
    """Build a job that appends ``key_column``, the nearest ``centre`` and ``squared_distance`` to ``assignments``.

    ``centre`` and ``squared_distance`` are null for rows with a missing or infinite feature value.
    """
    points = stream_df.withColumn("vector", measured_vector(feature_columns))
    assignments = points.withColumn("_nearest", nearest_centre(centroids)).select(
        named(key_column),
        col("_nearest.label").alias("centre"),
        col("_nearest.distance").alias("squared_distance"),
    )
    return build_append_job(assignments, output_dir, "assignments")


def build_species_clusters_job(
    records: DataFrame, output_dir: str, k: int = 30, seed: int = 0
) -> StreamJob:
    """Build a job that runs sequential k-means on the species' binary region vectors, maintaining ``k`` centroids.

    When a micro-batch changes a species' range, the species is assigned to its nearest cluster in the ``members``
    table and its old range is subtracted from its previous cluster. Each centroid therefore remains the exact mean
    of its members, and no other species is reassigned. The job's result is the cluster profiles.
    """
    spark = records.sparkSession
    members_table = KeyedTable(spark, f"{output_dir}/members", ["species"])
    centroids_table = VersionedTable(spark, f"{output_dir}/centres")

    def assign_species(ranges: DataFrame) -> DataFrame:
        return assign_clusters(
            materialize(ranges),
            centroids_table.read() if centroids_table.exists() else None,
            k,
            seed,
        )

    def update_clusters(batch_df: DataFrame, batch_label: str) -> None:
        batch_ranges = presence.collect_species_ranges(batch_df).drop("n_records")
        UpsertResult.merge(
            members_table, batch_ranges, batch_label, assign_species
        ).carry_into(centroids_table, count_members)

    return build_foreach_batch_job(
        records,
        output_dir,
        update_clusters,
        lambda: build_cluster_profiles(centroids_table.read()),
    )

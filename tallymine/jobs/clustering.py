"""K-means jobs that cluster species by region, rows by numeric features, and text files by frequent words."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from tallymine.functions.columns import named
from tallymine.operators import pivot, presence
from tallymine.operators.baskets import group_into_baskets
from tallymine.operators.centres import measured_vector, summarize_clusters
from tallymine.operators.kmeans import FeatureSpace
from tallymine.operators.members import build_cluster_profiles, count_members
from tallymine.operators.vocabulary import get_most_frequent
from tallymine.operators.words import count_words, explode_words
from tallymine.plans.bounds import join_lookup, create_local_dataframe
from tallymine.plans.concurrency import run_concurrently, union_all
from tallymine.plans.scratch import materialize, scratch_scope, store
from tallymine.sources.delimited import write_csv
from tallymine.sources.filesystem import require_path_absent
from tallymine.sources.text import read_lines

# Default number of clusters, and the values of k compared in a parameter sweep.
DEFAULT_K = 30
SWEEP_K_VALUES = (5, 100, 150, 200)


def read_species_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of headerless ``species,region,region,...`` files, unparsed, into ``record_text``."""
    return read_lines(spark, path, "record_text")


def _materialize_species_ranges(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize each species with its regions, and return that DataFrame with the list of all regions."""
    ranges = materialize(
        presence.collect_species_ranges(records).select("species", "items")
    )
    return ranges, presence.collect_items_from_sets(ranges)


def _export_matrix(
    ranges: DataFrame, regions: Sequence[str], output: str, header: bool
) -> int:
    """Write the presence matrix and its column-to-region mapping, and return the matrix's column count."""
    matrix = presence.build_presence_matrix(ranges, "species", regions)
    write_csv(matrix, f"{output}/matrix", header)
    mapping_rows = [
        (ordinal, *entry)
        for ordinal, entry in enumerate(pivot.get_pivot_labels(matrix).items(), 2)
    ]
    mapping_df = create_local_dataframe(
        ranges.sparkSession,
        mapping_rows,
        "ordinal int, column_name string, region_code string",
    )
    mapping_df.coalesce(1).write.parquet(f"{output}/regions")
    return len(matrix.columns)


def _cluster_and_score(
    ranges: DataFrame, space: FeatureSpace, k: int, seed: int
) -> tuple[DataFrame, float | None]:
    """Return ``ranges`` with ``cluster`` and overall ``silhouette`` columns, along with the silhouette score."""
    clustering = space.cluster(k, seed)
    silhouette = clustering.silhouette()
    return (
        clustering.assign(ranges).withColumn(
            "silhouette", lit(silhouette).cast("double")
        ),
        silhouette,
    )


@scratch_scope()
def cluster_species(
    records: DataFrame,
    output: str,
    k: int = DEFAULT_K,
    seed: int = 0,
    header: bool = False,
) -> DataFrame:
    """Cluster the species in ``record_text`` and return ``species``, ``n_regions``, ``cluster`` and ``silhouette``.

    Writes the presence ``matrix`` as CSV and three Parquet tables to the new directory ``output``: ``regions`` (the
    region code of each matrix column), ``clusters`` (the returned rows) and, last, ``summary`` (with the column count).
    """
    spark = records.sparkSession
    require_path_absent(spark, output)
    ranges, regions = _materialize_species_ranges(records)

    def cluster_and_write() -> tuple[DataFrame, float | None]:
        scored_df, silhouette = _cluster_and_score(
            ranges, FeatureSpace.of_sets(ranges, regions), k, seed
        )
        clusters = scored_df.select(
            "species", size("items").alias("n_regions"), "cluster", "silhouette"
        )
        return store(clusters, f"{output}/clusters"), silhouette

    export_matrix = partial(_export_matrix, ranges, regions, output, header)
    (clusters, silhouette), n_columns = run_concurrently(
        spark, [cluster_and_write, export_matrix]
    )
    summary = create_local_dataframe(
        spark, [(n_columns, k, silhouette)], "n_columns int, k int, silhouette double"
    )
    summary.write.parquet(f"{output}/summary")
    return clusters


@scratch_scope()
def sweep_cluster_counts(
    records: DataFrame, output: str, ks: Sequence[int] = SWEEP_K_VALUES, seed: int = 0
) -> DataFrame:
    """Cluster the species once per k and return ``k``, ``species``, ``cluster`` and that k's ``silhouette``.

    Writes these rows to ``clusters`` in the new directory ``output``, followed by a ``summary`` with one row per k.
    """
    spark = records.sparkSession
    require_path_absent(spark, output)
    ranges, regions = _materialize_species_ranges(records)
    space = FeatureSpace.of_sets(ranges, regions)
    results = run_concurrently(
        spark, [partial(_cluster_and_score, ranges, space, k, seed) for k in ks]
    )
    cluster_dfs, summary_rows = [], []
    for k, (scored_df, silhouette) in zip(ks, results, strict=True):
        cluster_dfs.append(
            scored_df.select(lit(k).alias("k"), "species", "cluster", "silhouette")
        )
        summary_rows.append((k, silhouette))
    clusters = store(union_all(cluster_dfs), f"{output}/clusters")
    create_local_dataframe(spark, summary_rows, "k int, silhouette double").coalesce(
        1
    ).write.parquet(f"{output}/summary")
    return clusters


def profile_species_clusters(
    records: DataFrame, output: str, k: int = DEFAULT_K, seed: int = 0
) -> DataFrame:
    """Write species clusters to the new Parquet table ``output`` and return region frequencies per cluster."""
    require_path_absent(records.sparkSession, output)
    ranges, regions = _materialize_species_ranges(records)
    assignments = store(
        FeatureSpace.of_sets(ranges, regions).cluster(k, seed).assign(ranges), output
    )
    profiles = build_cluster_profiles(materialize(count_members(assignments)))
    return profiles.withColumnsRenamed(
        {"item": "region_code", "item_total": "region_species"}
    )


@scratch_scope()
def cluster_measurements(
    table: DataFrame,
    columns: Sequence[str],
    output: str,
    k: int = DEFAULT_K,
    seed: int = 0,
) -> DataFrame:
    """Fit a new clustering, without feature scaling, on the rows whose numeric ``columns`` are all finite.

    Returns those rows with their ``cluster``, ``squared_distance`` to its centroid and the overall ``silhouette``.
    Writes ``centres`` (centroids and cluster sizes) and ``clusters`` (these rows) to the new directory ``output``.
    """
    require_path_absent(table.sparkSession, output)
    features_df = table.withColumn("vector", measured_vector(columns)).dropna(
        subset="vector"
    )
    clustering = FeatureSpace.of_vectors(features_df).cluster(k, seed)
    centroids = materialize(summarize_clusters(clustering.assigned_points()))
    coordinates = (get("centre", axis).alias(name) for axis, name in enumerate(columns))
    centroids.select(
        "cluster", col("size").alias("n_points"), *coordinates
    ).write.parquet(f"{output}/centres")
    deltas = [get("vector", axis) - get("centre", axis) for axis in range(len(columns))]
    clusters = join_lookup(
        clustering.assign(features_df), centroids.select("cluster", "centre"), "cluster"
    ).select(
        *map(named, table.columns),
        "cluster",
        sum(delta * delta for delta in deltas).alias("squared_distance"),
        lit(clustering.silhouette()).cast("double").alias("silhouette"),
    )
    return store(clusters, f"{output}/clusters")


def cluster_files(
    lines: DataFrame,
    stop_words: DataFrame | None = None,
    n_words: int = 200,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster files by which top words they contain, and return ``file_path``, ``n_present`` and ``cluster``.

    Scanning the text twice, for the vocabulary and then its occurrences, is cheaper than shuffling per-file counts.
    """
    top_words = get_most_frequent(
        count_words(lines, "line_text", stop_words=stop_words), n_words
    )
    vocabulary = sorted(row.word for row in top_words.collect())
    tokens = explode_words(lines, "line_text", keep=["file_path"])
    file_words = (
        tokens.filter(col("word").isin(vocabulary))
        .distinct()
        .withColumnRenamed("word", "item")
    )
    all_files = lines.select("file_path").distinct()
    file_baskets = materialize(
        group_into_baskets(
            file_words.unionByName(all_files, allowMissingColumns=True), "file_path"
        )
    )
    assignments = (
        FeatureSpace.of_sets(file_baskets, vocabulary)
        .cluster(k, seed)
        .assign(file_baskets)
    )
    return assignments.select("file_path", size("items").alias("n_present"), "cluster")

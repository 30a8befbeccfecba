"""Convert ragged ``species,region,region,...`` records into region sets and a binary presence matrix.

A range table has the same structure as a basket table: one row per ``species``, with its regions in ``items``.
"""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    sort_array,
    substring_index,
    trim,
    when,
)

from tallymine.operators.pivot import expand_array_to_columns
from tallymine.operators.support import count_items
from tallymine.plans.layout import repartition_for_grouping
from tallymine.plans.skew import split_hot_keys
from tallymine.sources.delimited import parse_ragged_lines


def explode_region_mentions(records: DataFrame) -> DataFrame:
    """Explode ``record_text`` to one row per region field: ``species``, the region as ``item`` and its index ``at``.

    Records with no species or no regions are dropped.
    """
    parsed = parse_ragged_lines(records.select("record_text"), "record_text")
    regions = when(col("name").isNotNull(), col("members"))
    return parsed.select(
        col("name").alias("species"), posexplode(regions).alias("at", "item")
    )


def count_mentions(records: DataFrame) -> DataFrame:
    """Count the occurrences of each ``species`` and ``region_code`` combination in the records as ``n_mentions``.

    Records are repartitioned by species before they are parsed. Hot keys are pre-aggregated in their input partitions.
    """
    text = col("record_text")
    n_commas = octet_length(text) - octet_length(replace(text, lit(","), lit("")))
    species = nullif(trim(substring_index(text, ",", 1)), lit(""))
    keyed_records = records.select(species.alias("species"), text).dropna()
    regular_records, hot_records = split_hot_keys(keyed_records, "species")

    def aggregate_mentions(df: DataFrame) -> DataFrame:
        # A plain explode would make Spark parse each record a second time to filter out those without regions.
        regions = explode_outer("members").alias("region_code")
        mentions = (
            parse_ragged_lines(df, "record_text")
            .select("species", regions)
            .dropna(subset="region_code")
        )
        return mentions.groupBy("species", "region_code").agg(
            count("*").alias("n_mentions")
        )

    counts = aggregate_mentions(
        repartition_for_grouping(
            regular_records, records.agg(F.sum(n_commas)).first()[0] or 0, "species"
        )
    )
    return (
        counts if hot_records is None else counts.union(aggregate_mentions(hot_records))
    )


def collect_species_ranges(records: DataFrame) -> DataFrame:
    """Aggregate batch or streaming records by ``species`` into sorted regions (``items``) and ``n_records``."""
    regions = sort_array(collect_set("item"))
    n_records = count_if(col("at") == 0)
    return (
        explode_region_mentions(records)
        .groupBy("species")
        .agg(regions.alias("items"), n_records.alias("n_records"))
    )


def collect_distinct_items(memberships: DataFrame) -> list[str]:
    """Collect the distinct ``item`` values in code point order, for use as matrix columns or vector dimensions."""
    return sorted(
        memberships.select("item").dropna().distinct().toArrow()["item"].to_pylist()
    )


def collect_items_from_sets(sets: DataFrame) -> list[str]:
    """Apply ``collect_distinct_items`` to the elements of all arrays in the ``items`` column."""
    return collect_distinct_items(sets.select(explode("items").alias("item")))


def build_item_vectorizer(items: Sequence[str]) -> CountVectorizerModel:
    """Build a model that encodes the ``items`` column as ``features``, a sparse binary vector over the given items."""
    # MLlib needs at least one dimension, even if every set is empty.
    return CountVectorizerModel.from_vocabulary(
        list(items) or [""], "items", "features", binary=True
    )


def with_presence_vector(sets: DataFrame, items: Sequence[str]) -> DataFrame:
    """Add the binary presence vector of each set as the dense array column ``vector``."""
    return (
        build_item_vectorizer(items)
        .transform(sets)
        .withColumn("vector", vector_to_array("features"))
        .drop("features")
    )


def build_presence_matrix(sets: DataFrame, key: str, items: Sequence[str]) -> DataFrame:
    """Return ``key`` and a 0/1 presence column for each of ``items``, named by ``expand_array_to_columns``."""
    indicators = with_presence_vector(sets, items).selectExpr(
        key, "CAST(vector AS ARRAY<INT>) AS cells"
    )
    return expand_array_to_columns(indicators, key, items)


def compute_matrix_shape(records: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_columns`` of the records' presence matrix without building it."""
    n_columns = (count_distinct("item") + 1).cast("int")
    return explode_region_mentions(records).agg(
        count_distinct("species").alias("n_rows"), n_columns.alias("n_columns")
    )


def reconcile_regions(records: DataFrame, region_list: DataFrame) -> DataFrame:
    """Return every ``region_code`` in the records or the list, with ``region_name``, ``n_species`` and ``status``.

    The status is ``listed`` if the code is in both, ``unlisted`` if only in the records, ``unused`` if only in the list.
    """
    used_regions = count_items(collect_species_ranges(records)).toDF(
        "region_code", "n_species"
    )
    listed_regions = region_list.groupBy("region_code").agg(
        F.min("region_name").alias("region_name"), count("*").alias("n")
    )
    status = (
        when(isnull("n"), "unlisted")
        .when(isnull("n_species"), "unused")
        .otherwise("listed")
    )
    return (
        used_regions.join(listed_regions, "region_code", "full")
        .select("region_code", "region_name", "n_species", status.alias("status"))
        .fillna({"n_species": 0})
    )

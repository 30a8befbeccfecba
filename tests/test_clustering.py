"""Test presence matrices, centroids, k-means and silhouette scores on small synthetic datasets."""

import numpy as np
import pytest

from tallymine.jobs import clustering as jobs
from tallymine.operators import kmeans, pivot, presence
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.scratch import materialize
from tests.geometry import pairwise_silhouettes
from tests.support import read_part_file_lines, rows_of

POINTS_SCHEMA = "id int, cluster int, vector array<double>, weight bigint"
RECORDS = [
    "fern,a, B",
    "moss,b",
    "reed,a,b,B,c.d",
    "sedge,c.d,,c.d",
    " fern ,a",
    "bare",
    ",a,lost",
    "",
    None,
]


def make_records_df(spark, texts):
    return create_local_dataframe(spark, zip(texts), "record_text string")


def test_presence_matrix_has_one_labelled_column_per_region(spark):
    ranges_df = presence.collect_species_ranges(make_records_df(spark, RECORDS))
    matrix_df = materialize(
        presence.build_presence_matrix(
            ranges_df, "species", presence.collect_items_from_sets(ranges_df)
        )
    )
    assert list(pivot.get_pivot_labels(matrix_df).values()) == ["B", "a", "b", "c.d"]
    assert rows_of(matrix_df) == [
        ("fern", 1, 1, 0, 0),
        ("moss", 0, 0, 1, 0),
        ("reed", 1, 1, 1, 1),
        ("sedge", 0, 0, 0, 1),
    ]


def test_pivot_sums_infers_columns_from_data(spark):
    rows = [
        ("x", "a.b", 1),
        ("x", "a.b", 2),
        ("x", "A.B", 4),
        ("y", "`", 8),
        ("y", None, 16),
        (None, "`", 32),
    ]
    df = create_local_dataframe(spark, rows, "word string, folder string, n int")
    pivoted_df = materialize(pivot.pivot_sums(df, "word", "folder", "n"))
    assert list(pivot.get_pivot_labels(pivoted_df).values()) == ["A.B", "`", "a.b"]
    assert rows_of(pivoted_df) == [
        (None, None, 32, None),
        ("x", 4, None, 3),
        ("y", None, 8, None),
    ]
    assert rows_of(pivot.pivot_sums(df.limit(0), "word", "folder", "n")) == []


def test_pivot_max_values_limits_only_the_presence_matrix(spark):
    regions = [f"r{n}" for n in range(10_001)]
    records_df = make_records_df(
        spark,
        [
            f"weed,{','.join(regions)}",
            f"grass,{','.join(regions[1:])}",
            "fern,r1",
            "moss,r2",
        ],
    )
    ranges_df = materialize(presence.collect_species_ranges(records_df))
    assert rows_of(presence.compute_matrix_shape(records_df)) == [(4, 10_002)]
    assignments_df = (
        kmeans.FeatureSpace.of_sets(
            ranges_df, presence.collect_items_from_sets(ranges_df)
        )
        .cluster(2)
        .assign(ranges_df)
    )
    assert [row[-1] for row in rows_of(assignments_df)] in ([0, 1, 0, 1], [1, 0, 1, 0])
    with pytest.raises(ValueError, match="spark.sql.pivotMaxValues"):
        presence.build_presence_matrix(ranges_df, "species", regions)


def test_regions_are_reconciled_with_reference_table(spark):
    reference_rows = [
        ("a", "Zed"),
        ("a", "Ash"),
        ("a", None),
        ("b", None),
        ("c.d ", "Padded"),
    ]
    reference_df = create_local_dataframe(
        spark, reference_rows, "region_code string, region_name string"
    )
    assert rows_of(
        presence.reconcile_regions(make_records_df(spark, RECORDS), reference_df)
    ) == [
        ("B", None, 2, "unlisted"),
        ("a", "Ash", 2, "listed"),
        ("b", None, 2, "listed"),
        ("c.d", None, 2, "unlisted"),
        ("c.d ", "Padded", 0, "unused"),
    ]


def test_clustering_is_deterministic_across_partitionings(spark, request):
    vectors = (
        np.random.default_rng(2).integers(40, size=(600, 3)).astype(float).tolist()
    )
    df = create_local_dataframe(
        spark, enumerate(vectors), "id int, vector array<double>"
    )
    single_partition_result = rows_of(
        kmeans.FeatureSpace.of_vectors(df.coalesce(1)).cluster(12).assign(df)
    )
    request.getfixturevalue("uncoalesced")
    assert (
        rows_of(
            kmeans.FeatureSpace.of_vectors(df.repartition(5)).cluster(12).assign(df)
        )
        == single_partition_result
    )


def test_empty_cluster_keeps_its_centroid(spark):
    points_df = create_local_dataframe(
        spark, [(0, 0, [0.0], 3), (0, 0, [4.0], 1), (0, 0, [10.0], 1)], POINTS_SCHEMA
    )
    centroids = kmeans.refine_centres(points_df, {0: [3.0], 1: [6.0], 2: [99.0]})
    assert centroids == {0: [1.0], 1: [10.0], 2: [99.0]}


def test_clustering_job_writes_matrix_and_separates_two_species_groups(spark, tmp_path):
    texts = [f"north {n},a,b,c{',d' * (n % 2)}" for n in range(6)] + [
        f"south {n},x,y,z" for n in range(3)
    ]
    assignments = rows_of(
        jobs.cluster_species(make_records_df(spark, texts), str(tmp_path / "out"), k=2)
    )
    assert [row[2] for row in assignments] in ([0] * 6 + [1] * 3, [1] * 6 + [0] * 3)
    lines = sorted(
        line
        for part in read_part_file_lines(tmp_path / "out" / "matrix")
        for line in part
    )
    assert (len(lines), lines[0]) == (9, "north 0,1,1,1,0,0,0,0")
    expected_silhouette = pairwise_silhouettes(
        [line.split(",")[1:] for line in lines], [row[2] for row in assignments]
    ).mean()
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/summary")) == [
        (8, 2, pytest.approx(expected_silhouette))
    ]
    with pytest.raises(FileExistsError):
        jobs.cluster_species(make_records_df(spark, texts), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("texts", "expected"),
    [(["bare", None], []), (["a,x", "b,x"], [("a", 1, 0, None), ("b", 1, 0, None)])],
)
def test_silhouette_is_undefined_with_too_few_distinct_ranges(
    spark, tmp_path, texts, expected
):
    assert (
        rows_of(
            jobs.cluster_species(make_records_df(spark, texts), str(tmp_path / "out"))
        )
        == expected
    )

"""Test streaming jobs with restarts, late-arriving data and interrupted micro-batches."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from tallymine.operators import support
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.streaming import baskets, classification, clustering, words
from tallymine.streaming.job import STATE_STORE_CONFIG
from tests.support import (
    rows_of,
    compute_rule_confidences,
    collect_stage_metrics,
    count_subsets,
)

ORDER_LINES_SCHEMA = "order_id string, product_id string"


class FileStreamSource:
    """Manage a source directory with one Parquet file per input batch, and the consuming job's directory."""

    def __init__(self, spark, tmp_path, schema):
        self.spark = spark
        self.schema = schema
        self.source = tmp_path / "feed"
        self.job = tmp_path / "job"
        self.source.mkdir()
        self.folder = str(self.job)

    def deliver(self, rows):
        create_local_dataframe(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.source))
        return self.stream()

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.source))

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash after the write but before the commit."""
        for commit_file in (self.job / "progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.unset("spark.sql.session.timeZone")


def make_products_df(spark, names):
    return create_local_dataframe(
        spark, zip(names, names), "product_id string, product_name string"
    )


def test_word_counts_resume_and_count_replayed_batch_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "line_text string")
    stop_words_df = create_local_dataframe(spark, [("the",)], "word string")

    def run_batch(*texts):
        return rows_of(
            words.build_word_counts_job(
                source.deliver(zip(texts)), source.folder, stop_words=stop_words_df
            ).catch_up()
        )

    assert run_batch("The cat", None, "cat") == [("cat", 2)]
    source.forget_commit(0)
    assert run_batch("the dog cat") == [("cat", 3), ("dog", 1)]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_running_query_processes_new_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_text string")
    job = clustering.build_species_ranges_job(
        source.deliver([("fern,b",), ("bare",)]), source.folder
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver([("fern, a,b",), ("fern,b",), ("moss,new",)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result()) == [("fern", ["a", "b"], 3), ("moss", ["new"], 1)]


def test_late_data_updates_daily_top_words_after_failure(
    spark, tmp_path, monkeypatch, far_from_utc
):
    source = FileStreamSource(spark, tmp_path, "line_text string, written_at timestamp")
    first_ts = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)
    last_ts = datetime(2024, 3, 28, tzinfo=UTC)
    stream_df = source.deliver(
        [("a a a b b c", first_ts), ("z", last_ts), ("undated", None)]
    )
    words.build_daily_top_words_job(stream_df, source.folder, 2).catch_up()
    source.deliver([("c c d", first_ts)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "replace")
        words.build_daily_top_words_job(source.stream(), source.folder, 2).catch_up()
    assert rows_of(
        words.build_daily_top_words_job(source.stream(), source.folder, 2).catch_up()
    ) == [
        (date(2024, 3, 1), 1, "a", 3),
        (date(2024, 3, 1), 2, "c", 3),
        (date(2024, 3, 28), 1, "z", 1),
    ]


def test_late_and_duplicate_order_lines_merge_into_baskets(
    spark, tmp_path, either_join
):
    source = FileStreamSource(spark, tmp_path, ORDER_LINES_SCHEMA)
    products_df = make_products_df(spark, "abc")
    baskets.build_baskets_job(
        source.deliver([("1", "b"), ("2", "c"), ("3", "?"), (None, "a")]),
        products_df,
        source.folder,
    ).catch_up()
    baskets_df = baskets.build_baskets_job(
        source.deliver([("1", "a"), ("1", "b"), ("4", "a")]), products_df, source.folder
    ).catch_up()
    assert rows_of(baskets_df) == [("1", ["a", "b"]), ("2", ["c"]), ("4", ["a"])]


@pytest.mark.parametrize("max_paired", [1_000, 3], ids=["on bitmaps", "by partners"])
def test_pair_rules_are_exact_after_every_batch(
    spark, tmp_path, monkeypatch, max_paired
):
    monkeypatch.setattr(support, "MAX_PAIRED_ITEMS", max_paired)
    source, products_df, orders = (
        FileStreamSource(spark, tmp_path, ORDER_LINES_SCHEMA),
        make_products_df(spark, "abcxy"),
        {},
    )
    # The second batch updates existing orders. In the third, x and y (first seen in the first batch) become frequent.
    batches = [
        {
            **dict.fromkeys(range(6), "ab"),
            **dict.fromkeys(range(6, 11), "ac"),
            11: "xy",
        },
        {**dict.fromkeys(range(4), "bc"), 12: "a"},
        dict.fromkeys(range(10, 16), "xy"),
    ]
    for batch_id, batch in enumerate(batches):
        stream_df = source.deliver(
            (str(order), item) for order, items in batch.items() for item in items
        )
        rules_df = baskets.build_pair_rules_job(
            stream_df, products_df, source.folder, 0.25, 0.5
        ).catch_up()
        orders |= {
            order: sorted({*orders.get(order, ()), *items})
            for order, items in batch.items()
        }
        confidences = compute_rule_confidences(
            count_subsets(orders.values(), len(orders) / 4)
        )
        expected = [
            (list(antecedent), item, c)
            for (antecedent, item), c in confidences.items()
            if len(antecedent) == 1 and c >= 0.5
        ]
        assert rows_of(
            rules_df.select("antecedent", "consequent", "confidence")
        ) == sorted(expected)
        if batch_id == 1:
            source.forget_commit(batch_id)


def test_pair_rules_scan_batch_twice_and_join_only_frequent_counts(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, ORDER_LINES_SCHEMA)
    rare_items = [f"rare {n}" for n in range(50)]
    order_lines = [
        (str(order), item)
        for order, rare_item in enumerate(rare_items)
        for item in ("a", "a", "b", rare_item, None)
    ]
    stream_df = source.deliver([*order_lines, (None, "a")])
    original_replace = VersionedTable.replace
    input_files = {}

    def spy_replace(table, df, label):
        input_files[table.folder] = df.inputFiles()
        original_replace(table, df, label)

    monkeypatch.setattr(VersionedTable, "replace", spy_replace)
    job = baskets.build_pair_rules_job(
        stream_df,
        make_products_df(spark, ["a", "b", *rare_items]),
        source.folder,
        0.5,
        0.5,
    )
    assert [stage.read for stage in collect_stage_metrics(spark, job.catch_up)].count(
        251
    ) == 2
    assert not any(
        source.folder in file for file in input_files[f"{source.folder}/rules"]
    )
    assert rows_of(job.result()) == [
        (["a"], "b", 50, 1.0, 1.0, 1.0),
        (["b"], "a", 50, 1.0, 1.0, 1.0),
    ]


def test_cluster_assignments_are_not_duplicated_on_replay(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "id int, x double")
    centroids = {"low": [0.0], "high": [10.0]}
    clustering.build_cluster_assignments_job(
        source.deliver([(1, 1.0), (2, None)]), "id", ["x"], centroids, source.folder
    ).catch_up()
    source.forget_commit(0)
    assignments_df = clustering.build_cluster_assignments_job(
        source.deliver([(3, 5.0)]), "id", ["x"], centroids, source.folder
    ).catch_up()
    assert rows_of(assignments_df) == [
        (1, "low", 1.0),
        (2, None, None),
        (3, "high", 25.0),
    ]


def test_centroids_are_initialized_incrementally_and_equal_member_means(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "record_text string")

    def run_batch(*texts):
        return clustering.build_species_clusters_job(
            source.deliver(zip(texts)), source.folder, k=2
        ).catch_up()

    assert run_batch("bare").isEmpty()
    assert {
        row.cluster_size for row in run_batch("fern,a", "moss,a", "reed,a").collect()
    } == {3}
    run_batch("palm,x,y,z")
    source.forget_commit(2)
    profiles = run_batch("reed,x,y,z", "ivy,a,b").collect()
    members_df = KeyedTable(spark, f"{source.folder}/members", ["species"]).read()
    assignments = {row.species: row.cluster for row in members_df.collect()}
    fern_cluster = assignments["fern"]
    palm_cluster = assignments["palm"]
    assert assignments == {
        "fern": fern_cluster,
        "moss": fern_cluster,
        "ivy": fern_cluster,
        "palm": palm_cluster,
        "reed": palm_cluster,
    }
    shares = {(row.cluster, row.item): row.share for row in profiles if row.share}
    assert shares == {
        (fern_cluster, "a"): 1,
        (fern_cluster, "b"): 1 / 3,
        (palm_cluster, "a"): 0.5,
    } | {(palm_cluster, r): 1 for r in "xyz"}

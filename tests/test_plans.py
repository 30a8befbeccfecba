"""Test the scalability helpers above and below their size thresholds, and the resulting physical plans."""

import os
import re
from itertools import chain
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, repeat

from tallymine.jobs.market_basket import mine_orders
from tallymine.operators import support
from tallymine.operators.baskets import group_into_baskets
from tallymine.operators.order_lines import classify_lines
from tallymine.plans import bounds, ranking, skew
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.scratch import materialize, new_scratch_path, scratch_scope
from tallymine.queries import baskets, words
from tallymine.sources.filesystem import list_child_names
from tallymine.sources.tables import read_table
from tests.support import get_final_plan, rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    facts_df = create_local_dataframe(
        spark, enumerate(["hot"] * 30 + ["cold", "unknown", None]), "id int, key string"
    )
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, n int",
    )
    assert rows_of(bounds.join_lookup(facts_df, lookup_df, "key", how)) == rows_of(
        facts_df.join(lookup_df, "key", how)
    )


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", 100_000)
    facts_df = spark.range(10)
    lookup_df = materialize(
        spark.range(200).withColumn("text", repeat(lit("x"), 1_000))
    )
    assert "Broadcast" not in get_final_plan(
        bounds.join_lookup(facts_df, lookup_df, "id")
    )
    assert "Broadcast" in get_final_plan(
        bounds.join_lookup(facts_df, lookup_df.drop("text"), "id")
    )


@pytest.mark.parametrize("n_repeats", [1, 30], ids=["no hot key", "hot key"])
def test_only_hot_keys_are_deduplicated_before_grouping(spark, monkeypatch, n_repeats):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    cold_rows = [(None, "a"), ("cold", "a"), ("cold", "a")]
    hot_rows = [("hot", "a"), ("hot", "b")]
    df = create_local_dataframe(
        spark, cold_rows + hot_rows * n_repeats, "key string, item string"
    )
    assert rows_of(skew.deduplicate_hot_keys(df, "key")) == cold_rows + hot_rows
    assert rows_of(group_into_baskets(df, "key")) == [
        (None, ["a"]),
        ("cold", ["a"]),
        ("hot", ["a", "b"]),
    ]


def test_collect_helpers_never_truncate(spark):
    df = spark.range(5)
    assert len(bounds.collect_if_small(df, 5)) == 5
    assert bounds.collect_if_small(df, 4) is None
    chunks = [
        chunk["id"].to_pylist()
        for chunk in bounds.collect_in_pieces(spark.range(2_500), 1_000)
    ]
    assert sorted(chain(*chunks)) == list(range(2_500))
    assert max(map(len, chunks)) <= 1_000
    with pytest.raises(ValueError, match="more than 4 things"):
        bounds.collect_bounded(df, 4, "things")


@pytest.mark.parametrize("one_task_rows", [1_000, 0], ids=["window", "ranges"])
def test_row_numbers_are_assigned_per_group(
    spark, monkeypatch, uncoalesced, one_task_rows
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", one_task_rows)
    df = spark.range(300).withColumn("group", col("id") >= 290)
    expected = [(n, n >= 290, 299 - n if n >= 290 else 289 - n) for n in range(300)]
    assert (
        rows_of(ranking.with_row_number(df, ["group"], [desc("id")], "number"))
        == expected
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "step").startswith(checkpoint_dir)
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = (
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert os.path.exists(scoped_file)
    assert not os.path.exists(scoped_file)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "step")


def test_word_count_reads_one_column_and_shuffles_only_partial_counts(spark, sf_dir):
    plan = get_final_plan(words.word_count_documents(spark, sf_dir))
    assert "ReadSchema: struct<text:string" in plan
    assert len(re.findall("Exchange hashpartitioning.*ENSURE_REQUIREMENTS", plan)) == 1
    assert (
        plan.index("ENSURE_REQUIREMENTS")
        < plan.index("partial_count")
        < plan.index("LeftAnti")
    )
    assert "Python" not in plan


def test_top_n_limits_are_applied_before_shuffle(spark, sf_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(words.top_words_per_file(spark, sf_dir)),
    )
    assert "TakeOrderedAndProject" in get_final_plan(
        baskets.basket_preview(spark, sf_dir)
    )


def test_recommendations_do_not_shuffle_baskets(spark, sf_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        support,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert "Exchange" not in get_final_plan(baskets.rule_recommendations(spark, sf_dir))
    assert "place" in materialized_dfs[-1].columns and "Exchange" not in get_final_plan(
        materialized_dfs[-1]
    )


def test_hot_key_is_isolated_with_default_settings(spark):
    lines_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS order_id", "id % 20000 AS item"
    )
    cold_df, hot_df = skew.split_hot_keys(lines_df, "order_id")
    assert rows_of(hot_df.groupBy("order_id").count()) == [(-1, 300_000)]
    assert cold_df.count() == 600_000
    assert skew.deduplicate_hot_keys(lines_df, "order_id").count() == 600_000 + 20_000


@pytest.mark.parametrize(
    "max_listed", [skew.MAX_LISTED_KEYS, 1], ids=["listed", "stored"]
)
def test_measure_skew_counts_all_rows_and_excludes_null_from_hot_keys(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    lines_df = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 9 END AS order_id"
    )
    skew_stats = skew.measure_skew(lines_df, "order_id")
    assert (skew_stats.n_rows, rows_of(skew_stats.hot_keys)) == (900_000, [(-1,)])
    assert (
        skew.deduplicate_hot_keys(lines_df, "order_id", skew_stats).count()
        == 600_000 + 1
    )
    assert skew.measure_skew(lines_df.filter("order_id IS NULL"), "order_id") == (
        300_000,
        None,
    )
    assert skew.measure_skew(lines_df.limit(0), "order_id") == (0, None)


def test_classify_lines_uses_one_shuffle_for_valid_lines_only(spark, sf_dir):
    plan = get_final_plan(
        classify_lines(
            *(read_table(spark, sf_dir, name) for name in ("order_lines", "products"))
        )
    )
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert (
        plan.index("Union")
        < plan.index("FileScan")
        < plan.index("Exchange hashpartitioning(order_id")
    )


def test_completed_job_cleans_up_scratch_tables(spark, sf_dir, tmp_path):
    input_dfs = (
        read_table(spark, sf_dir, name) for name in ("order_lines", "products")
    )
    scratch_dir = new_scratch_path(spark, "step").rpartition("/")[0]
    entries_before = list_child_names(spark, scratch_dir)
    summary_df = mine_orders(*input_dfs, str(tmp_path / "out[1]"))
    assert list_child_names(spark, scratch_dir) == entries_before
    assert summary_df.count() == 4

"""Test shuffle volume and partition counts for large aggregations and merges."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tallymine.functions import kernels
from tallymine.jobs.market_basket import Thresholds, mine_orders
from tallymine.operators import baskets, order_lines, presence, sequences
from tallymine.operators.revisions import UpsertResult
from tallymine.plans import bounds, layout, skew
from tallymine.sources.delimited import read_csv, write_csv
from tallymine.sources.stored import KeyedTable
from tests.support import (
    make_baskets_df,
    get_final_plan,
    rows_of,
    collect_stage_metrics,
)


@pytest.fixture
def orders(spark):
    id_exprs = "string(id div 4) AS order_id", "string(id % 8) AS product_id"
    lines_df = spark.range(6_400).selectExpr(*id_exprs, "'1' AS reordered")
    products_df = spark.range(8).selectExpr(
        "string(id) AS product_id", "'name ' || id AS product_name", "'1' AS shelf"
    )
    return lines_df, products_df


def test_order_lines_are_shuffled_before_product_join(orders, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    baskets_df = baskets.build_baskets(*orders)
    plan = get_final_plan(baskets_df)
    assert (
        plan.index("BroadcastHashJoin")
        < re.search(r"Exchange hashpartitioning\(order_id#\d+, 128\)", plan).start()
    )
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1


def test_cart_lines_are_shuffled_once_before_product_join(orders, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    lines_df, products_df = orders
    plan = get_final_plan(
        sequences.build_carts(
            lines_df.withColumn("add_to_cart_order", lines_df.product_id), products_df
        )
    )
    assert re.findall(r"Exchange hashpartitioning\(order_id[^)]*, (\d+)\)", plan) == [
        "128"
    ]
    assert plan.index("BroadcastHashJoin") < plan.index(
        "Exchange hashpartitioning(order_id"
    )


def test_hot_cart_is_deduplicated_before_shuffle(spark, orders):
    id_exprs = (
        "if(id < 300000, 'hot', string(id)) AS order_id",
        "string(id % 8) AS product_id",
    )
    lines_df = spark.range(301_000).selectExpr(
        *id_exprs, "string(id) AS add_to_cart_order"
    )
    carts = []
    stages = collect_stage_metrics(
        spark, lambda: carts.extend(rows_of(sequences.build_carts(lines_df, orders[1])))
    )
    assert max(stage.sent for stage in stages) == 1_000 + 8
    assert carts[-1] == ("hot", [f"name {n}" for n in range(8)], list(range(8)))


def test_hot_key_detection_scans_input_once(spark):
    lines_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS order_id"
    )
    stages = collect_stage_metrics(
        spark, lambda: rows_of(skew.measure_skew(lines_df, "order_id").hot_keys)
    )
    assert sum(stage.read for stage in stages) == 400_000


def test_mining_scans_order_lines_twice_and_shuffles_them_once(spark, orders, tmp_path):
    write_csv(orders[0], f"{tmp_path}/lines", header=True)
    lines_df = read_csv(spark, f"{tmp_path}/lines")
    stages = collect_stage_metrics(
        spark,
        lambda: mine_orders(
            lines_df, orders[1], f"{tmp_path}/out", [Thresholds(0.9, 0.9)]
        ),
    )
    assert [stage.read for stage in stages].count(6_400) == 2
    assert [stage.fetched for stage in stages].count(6_400) == 1


@pytest.mark.parametrize(
    ("n_words", "most_suspects"),
    [(bounds.FILTER_WORDS, 510), (1, 5_000)],
    ids=["roomy", "full"],
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, n_words, most_suspects
):
    monkeypatch.setattr(bounds, "FILTER_WORDS", n_words)
    candidates, non_matches = map(
        rows_of,
        bounds.split_by_bloom_filter(spark.range(5_000), spark.range(0, 5_000, 10)),
    )
    assert sorted(candidates + non_matches) == list(zip(range(5_000)))
    assert all(key % 10 for (key,) in non_matches)
    assert len(candidates) <= most_suspects


def test_upsert_keeps_latest_array_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for version in range(3):
        table.upsert(
            spark.range(40 * version, 40 * version + 50).selectExpr(
                "id", f"array({version}) AS items"
            ),
            f"s{version}",
        )
        expected |= {key: [version] for key in range(40 * version, 40 * version + 50)}
    assert rows_of(table.read()) == sorted(expected.items())
    assert "bit_or" in get_final_plan(table.read())


def test_key_lookup_scans_each_stored_row_once(spark, tmp_path, either_join):
    table = KeyedTable(spark, str(tmp_path), ["id"], 1)
    actual = []
    for version in range(3):
        table.upsert(
            spark.range(version, version + 1_000).selectExpr(
                "id", f"array({version}) AS items"
            ),
            f"s{version}",
        )
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rows_of(table.read(among=spark.range(4))))
    )
    assert actual == [(0, [0]), (1, [1]), (2, [2]), (3, [2])]
    assert sum(stage.read for stage in stages if stage.read >= 1_000) == 3_000


def test_baskets_are_packed_into_one_row_per_group():
    items = pa.array([[n % 50, 50 + n % 7] for n in range(1_000)], pa.list_(pa.int32()))
    batch = pa.record_batch(
        {"items": items, "weight": [1] * 1_000, "draw": range(1_000)}
    )
    entry_dtype = np.dtype("u1")
    packed = pa.Table.from_batches(
        kernels.copy_to_groups([batch], 4, {50: 3}, entry_dtype)
    )
    assert len(packed) == 4 + 3
    assert sum(map(len, packed["entries"].to_pylist())) <= 4_000
    group_counts = (
        kernels.count_cooccurrences(packed.slice(i, 1), entry_dtype, None, 1, False)
        for i in range(len(packed))
    )
    assert sum(sum(pairs["freq"].to_pylist()) for pairs in group_counts) == 2_000


def test_batch_too_large_to_broadcast_uses_bloom_filter_and_merges_correctly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", -1)
    table = KeyedTable(spark, str(tmp_path), ["order_id"])
    UpsertResult.merge(table, make_baskets_df(spark, [["tea"]] * 30), "earlier")
    batch_df = make_baskets_df(spark, [["milk"]] * 4, first_id=28)
    assert "bit_or" in get_final_plan(table.read(among=batch_df))
    result = UpsertResult.merge(table, batch_df, "latest")
    assert rows_of(result.replaced) == [("28", ["tea"]), ("29", ["tea"])]
    assert [items for _, items in rows_of(result.written)] == [["milk", "tea"]] * 2 + [
        ["milk"]
    ] * 2


def test_product_order_counts_use_bounded_partition_size(orders, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    top_products_df = order_lines.get_top_products(*orders, "shelf", 1)
    assert re.findall(
        r"Exchange hashpartitioning\(.*order_id#\d+, (\d+)\)",
        get_final_plan(top_products_df),
    ) == ["128"]
    assert rows_of(top_products_df) == [("1", 1, "name 0", 800, 1.0)]


@pytest.mark.parametrize(
    "hot_rows", [skew.HOT_ROWS, 20], ids=["no hot species", "hot species"]
)
def test_mention_counts_use_bounded_partition_size(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    texts = [*["oak,n,s"] * 61, " oak , n,,n", "Oak,n", "elm", "fir,", " ,n", "", None]
    counts_df = presence.count_mentions(
        bounds.create_local_dataframe(spark, zip(texts), "record_text string")
    )
    assert re.search(
        r"Exchange hashpartitioning\(species#\d+, 128\)", get_final_plan(counts_df)
    )
    assert rows_of(counts_df) == [("Oak", "n", 1), ("oak", "n", 63), ("oak", "s", 61)]

"""Test itemset mining and pair counting against brute-force enumeration of basket subsets."""

import gc
import random
import weakref
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, explode

from tallymine.jobs.market_basket import add_order_delivery
from tallymine.operators import (
    itemsets,
    pairs,
    partners,
    sequences,
    support,
    top_itemsets,
)
from tallymine.operators.baskets import group_into_baskets
from tallymine.operators.item_codes import ItemCodes
from tallymine.plans import skew
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources.stored import VersionedTable
from tests.support import (
    make_baskets_df,
    collect_itemset_counts,
    make_random_baskets,
    rows_of,
    count_subsets,
)

BASKETS = make_random_baskets(seed=1, n_baskets=120)


@pytest.mark.parametrize(
    ("lookahead", "max_listed", "max_paired"),
    [(7, 600_000, 1_000), (0, 600_000, 1_000), (2, 20, 1_000), (0, 8, 2)],
    ids=["one pass", "size by size", "too many candidates", "too many items"],
)
def test_frequent_itemsets(spark, monkeypatch, lookahead, max_listed, max_paired):
    monkeypatch.setattr(itemsets, "LOOKAHEAD_ITEMS", lookahead)
    monkeypatch.setattr(support, "MAX_LISTED_SETS", max_listed)
    monkeypatch.setattr(support, "MAX_PAIRED_ITEMS", max_paired)
    result = itemsets.find_frequent_itemsets(make_baskets_df(spark, BASKETS), 0.03)
    assert result.n_baskets == len(BASKETS)
    assert collect_itemset_counts(result.sets) == count_subsets(
        BASKETS, 0.03 * len(BASKETS)
    )


@pytest.mark.parametrize("max_listed", [600_000, 1], ids=["listed", "joined"])
def test_condense_encodes_prunes_and_merges_baskets(spark, monkeypatch, max_listed):
    monkeypatch.setattr(support, "MAX_LISTED_SETS", max_listed)
    item_codes = ItemCodes.of(
        create_local_dataframe(spark, zip("abc"), "item string"), [desc("item")]
    )
    condensed_df = item_codes.condense(
        make_baskets_df(spark, map(list, ["ab", "abx", "ax", "xy", "abc"]))
    )
    assert rows_of(condensed_df) == [([0, 1, 2], 1), ([1, 2], 2)]
    assert rows_of(item_codes.decode(condensed_df)) == [
        (["a", "b"], 2),
        (["a", "b", "c"], 1),
    ]


def test_driver_holds_one_candidate_chunk_at_a_time(spark, monkeypatch):
    original_collect = support.collect_in_pieces
    chunk_refs = []
    live_counts = []

    def track_chunk(chunk):
        gc.collect()
        chunk_refs.append(weakref.ref(chunk))
        live_counts.append(sum(ref() is not None for ref in chunk_refs))
        return chunk

    monkeypatch.setattr(support, "MAX_LISTED_SETS", 150)
    monkeypatch.setattr(
        support,
        "collect_in_pieces",
        lambda *args: map(track_chunk, original_collect(*args)),
    )
    expected = count_subsets(BASKETS)
    candidates_df = create_local_dataframe(spark, zip(expected), "items array<string>")
    assert (
        collect_itemset_counts(
            support.count_sets(make_baskets_df(spark, BASKETS), candidates_df)
        )
        == expected
    )
    assert live_counts == [1] * 4


def test_empty_input_returns_no_itemsets(spark):
    empty_df = make_baskets_df(spark, [])
    assert itemsets.find_frequent_itemsets(empty_df, 0.5).with_support().collect() == []
    assert top_itemsets.rank_itemsets(empty_df, 5).collect() == []


def test_min_freq_is_exact_and_rejects_invalid_support():
    assert [itemsets.compute_min_freq(0.07, n) for n in (0, 100, 101)] == [1, 7, 8]
    with pytest.raises(ValueError, match="between 0 and 1"):
        itemsets.compute_min_freq(5, 100)


def test_closed_and_maximal_itemsets(spark):
    counts = count_subsets(BASKETS, 0.03 * len(BASKETS))
    expected = []
    for items, freq in counts.items():
        superset_freqs = [n for other, n in counts.items() if set(other) > set(items)]
        if freq not in superset_freqs:
            expected.append((list(items), len(items), freq, not superset_freqs))
    closed_df = itemsets.find_closed_itemsets(
        itemsets.find_frequent_itemsets(make_baskets_df(spark, BASKETS), 0.03)
    )
    assert rows_of(closed_df) == sorted(expected)


@pytest.mark.parametrize(
    ("head_items", "limit"), [(256, 25), (3, 25), (3, 2), (256, 1_000)]
)
def test_top_itemsets(spark, monkeypatch, head_items, limit):
    monkeypatch.setattr(top_itemsets, "HEAD_ITEMS", head_items)
    counts = count_subsets(BASKETS)
    ranked = sorted(
        (s for s in counts if len(s) > 1),
        key=lambda s: (-counts[s], len(s), "|".join(s)),
    )
    expected = [
        (rank, list(items), counts[items])
        for rank, items in enumerate(ranked[:limit], 1)
    ]
    assert (
        rows_of(top_itemsets.rank_itemsets(make_baskets_df(spark, BASKETS), limit))
        == expected
    )


@pytest.mark.parametrize("max_paired", [1_000, 2], ids=["listed", "grouped"])
def test_pair_counts(spark, monkeypatch, max_paired):
    monkeypatch.setattr(support, "MAX_PAIRED_ITEMS", max_paired)
    expected = {
        items: freq
        for items, freq in count_subsets(BASKETS, 3).items()
        if len(items) <= 2
    }
    assert (
        collect_itemset_counts(pairs.count_pairs(make_baskets_df(spark, BASKETS), 3))
        == expected
    )


@pytest.mark.parametrize(
    "load", [8_000_000, 40], ids=["few groups", "baskets larger than a group"]
)
def test_top_cooccurring_items_are_independent_of_group_size(spark, monkeypatch, load):
    monkeypatch.setattr(partners, "LOAD_PER_GROUP", load)
    rare_items = [f"rare {n:02}" for n in range(60)]
    baskets = [
        *BASKETS,
        *(["milk", item, rare_items[n // 3]] for n, item in enumerate(rare_items)),
        rare_items,
        rare_items[:40],
        rare_items[30:],
    ]
    baskets += [["only once"], ["milk", "once too"]]
    inverted_index = {
        item: {n for n, basket in enumerate(baskets) if item in basket}
        for item in set().union(*baskets)
    }
    expected = []
    for item, basket_ids in inverted_index.items():
        ranked = sorted(
            (-len(basket_ids & other_ids), other)
            for other, other_ids in inverted_index.items()
            if other != item
        )
        top_items = [
            (other, -neg_freq) for neg_freq, other in ranked[:3] if -neg_freq >= 2
        ]
        expected += [
            (item, rank, other, n, len(basket_ids), len(inverted_index[other]))
            for rank, (other, n) in enumerate(top_items, 1)
        ]
    order_items_df = make_baskets_df(spark, baskets).select(
        "order_id", explode("items").alias("item")
    )
    result_df = partners.count_partners(
        group_into_baskets(order_items_df, "order_id"), limit=3, min_freq=2
    )
    assert rows_of(
        result_df.select(
            "item", "place", "partner", "freq", "item_freq", "partner_freq"
        )
    ) == sorted(expected)
    assert result_df.first().n_baskets == len(baskets)


@pytest.mark.parametrize(
    "max_listed", [600_000, 12], ids=["one piece", "several pieces"]
)
def test_incremental_batch_updates_itemsets_idempotently(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(support, "MAX_LISTED_SETS", max_listed)
    new_baskets = [["cake", "jam", "tea"]] * 30 + [["Milk", "milk"]] * 10
    add_order_delivery(make_baskets_df(spark, BASKETS), str(tmp_path), "first", 0.1)
    for _ in range(2):
        report_df = add_order_delivery(
            make_baskets_df(spark, new_baskets, 1_000), str(tmp_path), "second", 0.1
        )
    all_baskets = BASKETS + new_baskets
    frequent_before, frequent_after = (
        count_subsets(baskets, len(baskets) / 10) for baskets in (BASKETS, all_baskets)
    )
    counts_before = count_subsets(BASKETS)
    counts_after = count_subsets(all_baskets)
    statuses = dict.fromkeys(frequent_before, "lost") | {
        items: "kept" if items in frequent_before else "gained"
        for items in frequent_after
    }
    assert set(statuses.values()) == {"kept", "lost", "gained"}
    assert rows_of(report_df) == sorted(
        (list(s), counts_before[s], counts_after[s], status)
        for s, status in statuses.items()
    )
    assert (
        collect_itemset_counts(VersionedTable(spark, f"{tmp_path}/itemsets-0.1").read())
        == frequent_after
    )
    with pytest.raises(ValueError, match="not mined at support 0.2"):
        add_order_delivery(
            make_baskets_df(spark, new_baskets, 2_000), str(tmp_path), "third", 0.2
        )


def test_order_spanning_two_batches_is_counted_once(spark, tmp_path):
    add_order_delivery(
        make_baskets_df(spark, [["a"], ["a", "c"], ["b", "c"]]),
        str(tmp_path),
        "first",
        0.5,
    )
    report_df = add_order_delivery(
        make_baskets_df(spark, [["a", "b"], ["b"]]), str(tmp_path), "second", 0.5
    )
    assert rows_of(report_df) == [
        (["a"], 2, 2, "kept"),
        (["a", "b"], 0, 2, "gained"),
        (["b"], 1, 3, "gained"),
        (["b", "c"], 1, 2, "gained"),
        (["c"], 2, 2, "kept"),
    ]


def test_sequences_require_strictly_increasing_positions(spark):
    rng = random.Random(6)
    carts = [(basket, [rng.randrange(4) for _ in basket]) for basket in BASKETS]
    subsequences = (
        subseq
        for cart in carts
        for n in (2, 3, 4)
        for subseq in combinations(sorted(zip(*cart[::-1])), n)
    )
    sequence_counts = Counter(
        tuple(item for _, item in subseq)
        for subseq in subsequences
        if len(dict(subseq)) == len(subseq)
    )
    itemset_counts = count_subsets(BASKETS)
    expected = [
        (list(seq), n, itemset_counts[tuple(sorted(seq))])
        for seq, n in sequence_counts.items()
        if n >= 0.01 * len(carts)
    ]
    result_df = sequences.mine_frequent_sequences(
        create_local_dataframe(spark, carts, "items array<string>, places array<int>"),
        0.01,
    )
    assert max(len(seq) for seq, _, _ in expected) > 2
    assert rows_of(result_df.select("items", "freq", "set_freq")) == sorted(expected)


@pytest.mark.parametrize(
    "hot_rows", [skew.HOT_ROWS, 5], ids=["no hot order", "hot order"]
)
def test_carts_deduplicate_product_names_keeping_first_valid_position(
    spark, monkeypatch, either_join, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    # The invalid order lines and products are synthetic test data.
    lines = [
        ("1", "milk", "10"),
        ("1", "milk", "9"),
        ("1", "milk", "9"),
        ("1", "alias", "007"),
        ("1", "twin", "0"),
    ]
    lines += [
        ("01", "milk", "999999999"),
        ("01", "blank", "2"),
        (None, "milk", "1"),
        (None, None, None),
    ]
    lines += [("2", None, "1"), ("2", "unknown", "1"), ("2", "unnamed", "1")]
    lines += [
        (order_id, "milk", position)
        for order_id in "12"
        for position in (None, "", "-1", " 1", "1\n", "n/a", "9999999999")
    ]
    product_rows = [
        *[("milk", "Milk")] * 2,
        ("alias", "Milk"),
        ("twin", "Tea"),
        ("twin", "tea"),
        ("blank", ""),
    ]
    products_df = create_local_dataframe(
        spark,
        [*product_rows, ("unnamed", None), (None, "Lost")],
        "product_id string, product_name string",
    )
    lines_df = create_local_dataframe(
        spark, lines, "order_id string, product_id string, add_to_cart_order string"
    )
    carts = rows_of(sequences.build_carts(lines_df, products_df))
    assert [
        (order_id, sorted(zip(items, positions, strict=True)))
        for order_id, items, positions in carts
    ] == [
        ("01", [("", 2), ("Milk", 999_999_999)]),
        ("1", [("Milk", 7), ("Tea", 0), ("tea", 0)]),
    ]
    assert rows_of(sequences.build_carts(lines_df.limit(0), products_df)) == []

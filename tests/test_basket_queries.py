"""Tests for the basket, itemset and association rule reports on the sample tables."""

import pytest

from tallymine.queries import baskets, baskets_sql
from tests.support import assert_matches_sql, query_name, run_sql

SQL_REFERENCE_CASES = [
    (baskets.threshold_sweep, baskets_sql.THRESHOLD_SUMMARY),
    (baskets.build_baskets, baskets_sql.BASKETS),
    (baskets.basket_preview, baskets_sql.FIRST_BASKETS),
    (baskets.collect_items, baskets_sql.ORDER_ENTRIES),
    (baskets.basket_size_distribution, baskets_sql.BASKET_SIZES),
    (baskets.validate_order_lines, baskets_sql.ORDER_LINE_STATUSES),
    (baskets.top_products_per_department, baskets_sql.TOP_PRODUCTS_PER_DEPARTMENT),
    (baskets.pivot_sum, baskets_sql.LINES_BY_DEPARTMENT),
    (baskets.frequent_itemsets, baskets_sql.FREQUENT_ITEMSETS),
    (baskets.closed_itemsets, baskets_sql.CLOSED_ITEMSETS),
    (baskets.top_itemsets, baskets_sql.TOP_ITEMSETS),
    (baskets.itemsets_incremental, baskets_sql.ITEMSET_CHANGES),
    (baskets.frequent_word_sets, baskets_sql.FREQUENT_WORD_SETS),
    (baskets.association_rules, baskets_sql.PRODUCT_RULES),
    (baskets.multi_item_rules, baskets_sql.MULTI_ITEM_RULES),
    (baskets.aisle_rules, baskets_sql.AISLE_RULES),
    (baskets.non_redundant_rules, baskets_sql.IMPROVING_RULES),
    (baskets.rule_holdout_check, baskets_sql.HELD_OUT_RULES),
    (baskets.rule_recommendations, baskets_sql.RECOMMENDATIONS),
    (baskets.product_companions, baskets_sql.PRODUCT_COOCCURRENCES),
    (baskets.cart_sequences, baskets_sql.CART_SEQUENCES),
]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES, ids=query_name)
def test_report_matches_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_baskets_are_sorted_by_order_number_with_non_numeric_ids_last(spark, sf_dir):
    order_numbers = [
        row.order_number for row in baskets.build_baskets(spark, sf_dir).collect()
    ]
    assert None in order_numbers
    assert order_numbers == sorted(
        order_numbers, key=lambda number: (number is None, number)
    )


def test_support_estimates_are_within_error_bounds(spark, large_dir):
    exact = {
        row["items"]: row["support"]
        for row in run_sql(baskets_sql.FREQUENT_ITEMSETS, large_dir).to_pylist()
    }
    estimates = {
        row["items"]: row.support_estimate
        for row in baskets.approx_frequent_itemsets(spark, large_dir).collect()
    }
    assert estimates.keys() >= {
        items for items, support in exact.items() if support >= 0.0125
    }
    for items, estimate in estimates.items():
        assert exact[items] >= 0.0075
        assert estimate == pytest.approx(exact[items], rel=0.25)

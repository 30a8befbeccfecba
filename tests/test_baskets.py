"""Tests for building baskets from dirty order lines and quarantining rejected lines."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallymine.functions.keys import numeric_key
from tallymine.jobs.market_basket import Thresholds, mine_orders, validate_orders
from tallymine.operators import baskets, order_lines
from tallymine.plans import skew
from tallymine.plans.bounds import create_local_dataframe
from tests.support import rows_of

LINES = [
    *[("10", "milk", "0")] * 20,
    ("10", "milk", "1"),
    ("10", "twin", None),
    ("9", "milk", "0"),
    ("09", "milk", "yes"),
    ("T-1", "twin", "1"),
    ("8", "unnamed", "0"),
    ("8", " milk", "0"),
    ("8", None, "0"),
    (None, "milk", "0"),
    (None, None, None),
]
PRODUCTS = [
    *[("milk", "Milk", "1")] * 2,
    ("twin", "Tea", "1"),
    ("twin", "tea", "7"),
    ("unnamed", None, None),
]


@pytest.fixture
def tables(spark):
    return (
        create_local_dataframe(
            spark, LINES, "order_id string, product_id string, reordered string"
        ),
        create_local_dataframe(
            spark,
            PRODUCTS,
            "product_id string, product_name string, department_id string",
        ),
    )


def test_baskets_deduplicate_items_and_sort_by_order_number(tables, either_join):
    sorted_df = baskets.with_order_number(baskets.build_baskets(*tables)).orderBy(
        *baskets.by_order_number()
    )
    assert sorted_df.collect() == [
        ("09", 9.0, ["Milk"]),
        ("9", 9.0, ["Milk"]),
        ("10", 10.0, ["Milk", "Tea", "tea"]),
        ("T-1", None, ["Tea", "tea"]),
    ]


def test_numeric_key_parses_only_decimal_numbers(spark):
    expected = {"007": 7.0, " 7 ": 7.0, "-7.5": -7.5, ".5": 0.5, "5000000000": 5e9}
    expected |= dict.fromkeys(
        ["", "12d", "NaN", "Infinity", "0x1p3", "7\n", "1 2", None]
    )
    keys_df = create_local_dataframe(spark, zip(expected), "key string")
    assert dict(keys_df.select("key", numeric_key(col("key"))).collect()) == expected


def test_order_entries_preserve_duplicates_from_both_tables(tables):
    entries = {
        row.order_id: row[1:]
        for row in baskets.collect_order_entries(*tables).collect()
    }
    assert entries["10"] == ("Milk|" * 42 + "Tea|tea", 44, 3)
    assert entries.keys() == {"10", "9", "09", "T-1"}


@pytest.mark.parametrize(
    "hot_rows", [skew.HOT_ROWS, 20], ids=["no hot order", "hot order"]
)
def test_every_line_is_accepted_or_quarantined_unchanged(
    spark, tables, tmp_path, monkeypatch, either_join, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    assert rows_of(validate_orders(*tables, str(tmp_path / "out"))) == [
        ("accepted", 5, 4),
        ("missing_order", 2, 0),
        ("missing_product", 1, 1),
        ("repeated", 20, 1),
        ("unknown_product", 1, 1),
        ("unnamed_product", 1, 1),
    ]
    accepted = rows_of(spark.read.parquet(f"{tmp_path}/out/outcome=accepted"))
    quarantined = rows_of(spark.read.parquet(f"{tmp_path}/out/outcome=quarantine"))
    assert [row[-1] for row in accepted] == ["accepted"] * 5
    assert Counter(row[:-1] for row in accepted + quarantined) == Counter(LINES)


def test_summary_reports_zero_counts_for_absent_statuses(tables, tmp_path):
    summary = validate_orders(tables[0].limit(0), tables[1], str(tmp_path / "out"))
    assert rows_of(summary) == [
        (status, 0, 0) for status in sorted(order_lines.STATUSES)
    ]


def test_department_reports(tables):
    top_products_df = order_lines.get_top_products(*tables, "department_id", 1)
    assert rows_of(top_products_df) == [
        ("1", 1, "Milk", 3, 1 / 3),
        ("7", 1, "tea", 2, 0.5),
    ]
    assert rows_of(order_lines.pivot_lines_by_department(*tables, ["1", "2"])) == [
        ("09", 2, None, None),
        ("10", 43, None, 1),
        ("8", None, None, 1),
        ("9", 2, None, None),
        ("T-1", 1, None, 1),
    ]


def test_mine_orders_reports_every_setting_including_empty_results(
    spark, tables, tmp_path
):
    settings = [Thresholds(1.0, 1.0), Thresholds(0.5, 0.9), Thresholds(0.25, 0.6)]
    summary = mine_orders(*tables, str(tmp_path / "out"), settings)
    assert rows_of(summary) == [
        (1, 1.0, 1.0, 4, 0, 0, 0),
        (2, 0.5, 0.9, 4, 4, 2, 1),
        (3, 0.25, 0.6, 4, 7, 4, 2),
    ]
    rules = spark.read.parquet(f"{tmp_path}/out/rules").filter("setting = 2")
    assert rows_of(rules) == [
        (2, ["Tea"], "tea", 2, 1.0, 2.0, 0.5),
        (2, ["tea"], "Tea", 2, 1.0, 2.0, 0.5),
    ]
    assert [
        row.order_id for row in spark.read.parquet(f"{tmp_path}/out/baskets").collect()
    ] == ["09", "9", "10", "T-1"]


def test_rules_are_complete_with_hot_key_and_unsorted_or_duplicate_thresholds(
    tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    settings = [
        Thresholds(0.5, 0.9),
        Thresholds(0.25, 0.6),
        Thresholds(0.25, 0.0),
        Thresholds(1.0, 1.0),
    ]
    summary = mine_orders(*tables, str(tmp_path / "out"), settings)
    assert [row[3:] for row in rows_of(summary)] == [
        (4, 4, 2, 1),
        (4, 7, 4, 2),
        (4, 7, 9, 2),
        (4, 0, 0, 0),
    ]

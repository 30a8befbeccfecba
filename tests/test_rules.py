"""Test association rules against brute-force reference results and MLlib."""

import random
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tallymine.operators import rules, support
from tallymine.operators.itemsets import find_frequent_itemsets
from tallymine.plans.bounds import create_local_dataframe
from tests.support import (
    make_baskets_df,
    make_random_baskets,
    rows_of,
    compute_rule_confidences,
    count_subsets,
)

BASKETS = make_random_baskets(seed=2, n_baskets=150)
COUNTS = count_subsets(BASKETS, 0.03 * len(BASKETS))
CONFIDENCES = compute_rule_confidences(COUNTS)


@pytest.fixture(scope="module")
def mined(spark):
    return find_frequent_itemsets(make_baskets_df(spark, BASKETS), 0.03)


def test_association_rules_match_mllib(spark, mined):
    model = FPGrowth(minSupport=0.03, minConfidence=0.3).fit(
        make_baskets_df(spark, BASKETS)
    )
    expected = sorted(
        (sorted(rule[0]), *rule.consequent, *rule[2:])
        for rule in model.associationRules.collect()
    )
    actual = rows_of(rules.generate_association_rules(mined, 0.3).drop("freq"))
    assert [rule[:2] for rule in actual] == [rule[:2] for rule in expected]
    assert [rule[2:] for rule in actual] == [
        pytest.approx(rule[2:]) for rule in expected
    ]


def test_productive_rules_have_higher_confidence_than_all_subrules(mined):
    expected = []
    for (antecedent, consequent), confidence in CONFIDENCES.items():
        subsets = [
            subset
            for n in range(1, len(antecedent))
            for subset in combinations(antecedent, n)
        ]
        baseline = max(
            [
                COUNTS[(consequent,)] / len(BASKETS),
                *(CONFIDENCES[subset, consequent] for subset in subsets),
            ]
        )
        if confidence > baseline and confidence >= 0.2:
            expected.append((list(antecedent), consequent, confidence, baseline))
    assert rows_of(rules.find_productive_rules(mined, 0.2).drop("freq")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "max_listed", [600_000, 25], ids=["one pass", "several passes"]
)
def test_evaluate_rules_computes_holdout_confidence(
    spark, monkeypatch, mined, max_listed
):
    monkeypatch.setattr(support, "MAX_LISTED_SETS", max_listed)
    holdout = make_random_baskets(seed=3, n_baskets=12)[:-1]
    counts, expected = count_subsets(holdout), []
    for antecedent, consequent in CONFIDENCES:
        freq = counts[tuple(sorted([*antecedent, consequent]))]
        expected.append(
            (
                list(antecedent),
                consequent,
                freq,
                freq / counts[antecedent] if counts[antecedent] else None,
            )
        )
    evaluated_df = rules.evaluate_rules(mined, 0.0, make_baskets_df(spark, holdout))
    assert rows_of(
        evaluated_df.drop("freq", "confidence", "lift", "support")
    ) == sorted(expected)


@pytest.mark.parametrize(
    "max_listed", [600_000, 25], ids=["one pass", "several passes"]
)
def test_recommendations_match_reference_including_large_basket(
    spark, monkeypatch, mined, max_listed
):
    monkeypatch.setattr(support, "MAX_LISTED_SETS", max_listed)
    baskets = [*BASKETS, ["tea", *map(str, range(50_000))]]
    expected = []
    ranked_rules = sorted(
        (-confidence, item, set(antecedent))
        for (antecedent, item), confidence in CONFIDENCES.items()
    )
    for order_id, basket in enumerate(map(set, baskets)):
        candidates = {}
        for neg_confidence, item, antecedent in ranked_rules:
            if -neg_confidence >= 0.2 and antecedent <= basket and item not in basket:
                candidates.setdefault(item, -neg_confidence)
        expected += [
            (str(order_id), rank, *candidate)
            for rank, candidate in enumerate(candidates.items(), 1)
            if rank <= 2
        ]
    assert rows_of(
        rules.recommend(make_baskets_df(spark, baskets), "order_id", mined, 0.2, 2)
    ) == sorted(expected)


def test_recommend_returns_empty_without_rules(spark, mined):
    assert (
        rules.recommend(
            make_baskets_df(spark, BASKETS), "order_id", mined, 1.5, 2
        ).collect()
        == []
    )


def test_class_rules_have_only_label_consequents(spark):
    rows = [
        ("p", "foul", None),
        ("p", "foul", "?"),
        ("e", "none", None),
        ("e", "foul", "club"),
        (None, "foul", None),
    ]
    df = create_local_dataframe(
        spark, rows, "class string, odor string, `stalk-root` string"
    )
    rules_df = rules.mine_class_rules(df, ["odor", "stalk-root"], "class", 0.5, 0.7)
    assert rows_of(rules_df) == [(["odor=foul", "stalk-root=?"], "p", 2, 1.0, 2.0, 0.5)]


def test_perfectly_correlated_items_yield_only_pairwise_productive_rules(spark):
    products = [f"product {n:02}" for n in range(15)]
    itemsets = find_frequent_itemsets(
        make_baskets_df(spark, [products, ["other"]]), 0.5
    )
    expected = [
        ([antecedent], item, 1, 1.0, 0.5)
        for antecedent in products
        for item in products
        if item != antecedent
    ]
    assert itemsets.sets.count() == 2**15
    assert rows_of(rules.find_productive_rules(itemsets, 0.1)) == expected


def test_class_rules_match_reference_rules_with_class_consequent(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("eepx"), *(rng.choice("001") for _ in "abcd")) for _ in range(200)
    ]
    baskets = [
        sorted(
            f"{name}={value}"
            for name, value in zip(["class", *"abcd"], row, strict=True)
        )
        for row in rows
    ]
    expected = [
        (list(antecedent), item.removeprefix("class="), confidence)
        for (antecedent, item), confidence in compute_rule_confidences(
            count_subsets(baskets, 8)
        ).items()
        if item.startswith("class=") and confidence >= 0.25
    ]
    df = create_local_dataframe(
        spark, rows, "class string, a string, b string, c string, d string"
    )
    rules_df = rules.mine_class_rules(df, list("abcd"), "class", 0.04, 0.25)
    assert rows_of(rules_df.select("antecedent", "consequent", "confidence")) == sorted(
        expected
    )
